"""Structured Streaming ingestion of the contact feeds into the daily summary.

Each contact (channel, contact_id) counts once, with the values of its latest
delivery.  A stateful operator keeps the latest delivery seen of every
contact (Spark's fault-tolerant state store, grouped in buckets of
consecutive contact ids, see ``latest``) and emits signed change rows: when
a later delivery arrives it retracts the old delivery's contribution and
adds the new one.  No row is dropped for arriving
late, so there is no watermark.

The summary itself (department x day x category, bounded by the calendar)
is kept by ``foreachBatch``: each micro-batch adds its change rows to the
previous summary and writes the result as a new version, recording the batch
id in an append-only log.  A batch that is replayed after a failure finds its
id in the log and is skipped, so together with the checkpointed offsets and
state no delivery is lost or counted twice across restarts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from switchboard import schema as S
from switchboard.streaming.deliveries import feed_stream
from switchboard.streaming.latest import BUCKET_SIZE, COUNTS, latest_delivery_changes

SUMMARY_KEYS = ["department", "date_idx", "catg_id"]
CHANGE_SCHEMA = ("department string, date_idx bigint, catg_id bigint, contacts bigint, "
                 "yes_rate bigint, no_rate bigint, rates bigint")
STATE_SCHEMA = ("contact_id array<bigint>, received_us array<bigint>, date_idx array<bigint>, "
                "catg_id array<bigint>, rating array<bigint>")


def counted_stream(spark: SparkSession, root: str, channel: S.Channel,
                   max_files: int | None = None) -> DataFrame:
    """One feed read as a file stream, tagged with its department.

    Arrival times stay wall-clock times: microseconds since 1970 without a zone.
    """
    since = F.col("received_at") - F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return feed_stream(spark, root, channel, max_files).select(
        F.lit(channel.department).alias("department"),
        F.col("contact_id").cast("bigint").alias("contact_id"),
        (since.cast("interval second").cast("decimal(18, 6)") * 1_000_000).cast("bigint").alias("received_us"),
        F.col("date_idx").cast("bigint").alias("date_idx"),
        F.col("catg_id").cast("bigint").alias("catg_id"),
        F.col("rating").cast("int").alias("rating"))


class SummarySink:
    """Versioned daily summary with an append-only log of applied batch ids."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/_batches")
        except AnalysisException:
            return None

    def _latest_before(self, batch_id: int | None):
        log = self._log()
        if log is None:
            return None
        if batch_id is not None:
            log = log.filter(F.col("batch_id") < batch_id)
        return log.orderBy(F.col("batch_id").desc()).first()

    def applied(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def current(self, batch_id: int | None = None) -> DataFrame | None:
        row = self._latest_before(batch_id)
        if row is None:
            return None
        return self.spark.read.parquet(f"{self.base}/summary/{row['version']}")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if self.applied(batch_id):
            return
        delta = changes.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
        prev = self.current(batch_id)
        merged = delta if prev is None else prev.unionByName(delta)
        summary = (merged.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
                   .filter(F.col("contacts") > 0))
        version = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        summary.write.mode("errorifexists").parquet(f"{self.base}/summary/{version}")
        self.spark.createDataFrame(
            [(batch_id, version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            "batch_id bigint, version string, applied_at timestamp_ntz") \
            .write.mode("append").parquet(f"{self.base}/_batches")


def _changes(spark: SparkSession, root: str, channels, max_files: int | None) -> DataFrame:
    stream = None
    for channel in channels:
        part = counted_stream(spark, root, channel, max_files)
        stream = part if stream is None else stream.unionByName(part)
    bucketed = stream.withColumn("bucket", F.floor(F.col("contact_id") / BUCKET_SIZE))
    return bucketed.groupBy("department", "bucket").applyInPandasWithState(
        latest_delivery_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def start_contact_stream(spark: SparkSession, root: str, base: str,
                         processing_time: str | None = "1 minute", channels=S.CHANNELS,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the summary stream over the feed folders under ``root``.

    With ``processing_time`` the query keeps running and picks up new feed
    files as they land; with ``None`` it processes what is available and
    stops.  ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    sink = SummarySink(spark, base)
    writer = (_changes(spark, root, channels, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: sink.apply(df, batch_id))
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def current_summary(spark: SparkSession, base: str) -> DataFrame:
    """The latest daily summary written by the stream under ``base``."""
    current = SummarySink(spark, base).current()
    if current is None:
        return spark.createDataFrame([], "department string, date_idx bigint, catg_id bigint, "
                                         "yes_rate bigint, no_rate bigint, rates bigint")
    return current.select(*SUMMARY_KEYS, "yes_rate", "no_rate", "rates")


def run_contact_stream(spark: SparkSession, root: str, base: str,
                       channels=S.CHANNELS) -> DataFrame:
    """Process every delivery available in the feeds (restartable from
    ``base``) and return the current daily summary."""
    start_contact_stream(spark, root, base, None, channels).awaitTermination()
    return current_summary(spark, base)
