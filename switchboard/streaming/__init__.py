"""Streaming and incremental ingestion of the contact feeds."""
