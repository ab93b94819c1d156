"""DataFrame -> DataFrame operators of the contact-center model."""
