"""Streaming and incremental ingestion as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.plans import common
from switchboard.session import new_run_dir
from switchboard.sources.tables import Tables
from switchboard.streaming.deliveries import current_contacts, take_deliveries
from switchboard.streaming.ingest import run_contact_stream
from switchboard.streaming.weeks import refresh_weeks


def contact_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily satisfaction summary kept current from the feeds read as streams,
    redeliveries replacing earlier deliveries."""
    return run_contact_stream(spark, root, out or new_run_dir(spark, "contact_stream_ingest"))


def incremental_contact_load(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """The contact table, loaded from the feed files that no earlier load under
    ``out`` has taken, ``max_files`` of each feed at a time."""
    base = out or new_run_dir(spark, "incremental_contact_load")
    take_deliveries(spark, root, base, max_files)
    return current_contacts(spark, base)


def refresh_affected_weeks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly rollups of current contacts, refreshed month by month of arrival
    in the weeks that each month's deliveries touch."""
    t = Tables(spark, root)
    return refresh_weeks(spark, common.feeds(t), t.calendar, out or new_run_dir(spark, "refresh_affected_weeks"))
