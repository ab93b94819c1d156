"""switchboard: contact-center analytics on Spark.

The package turns raw contact-center feeds (a day calendar, two lookups, an
agent roster, attendance punches, quality audits and the chat, phone and email
contact feeds) into validated tables, weekly and daily rollups, KPI measures
with period comparisons, dashboard datasets and simulated schedules.

Layout:

* ``functions``  -- column expressions (duration parsing, label formatting,
  repeatable hashed draws, accent folding).
* ``sources``    -- table readers, CSV import/export, snapshot publishing.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- one ``(spark, root)`` function per named query or job.
* ``streaming``  -- Structured Streaming ingestion of the contact feeds.
"""

__version__ = "0.1.0"
