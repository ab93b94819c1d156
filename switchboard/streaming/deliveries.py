"""Deliveries of contacts, taken over from the feeds as their files land.

Spark's file stream reads every file of the feeds once and appends its rows to a
Parquet table, with a folder for each arrival day.  The checkpoint remembers
the files, and the table's log lists what finished batches wrote: a load that
was stopped goes on after its last finished batch, and what an unfinished one
left is not read.  Rows count whenever their file lands, however old they are.
A file must not change after it was taken over.

A contact is its latest delivery, so batches may come in any size and order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators.contacts import conform_feed, latest_deliveries
from switchboard.sources.tables import table_path

DELIVERIES = ("channel string, contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, "
              "aht_seconds bigint, rating int, received_at timestamp_ntz, arrived date")


def feed_stream(spark: SparkSession, root: str, channel: S.Channel, max_files: int | None = None) -> DataFrame:
    """One feed as a stream of its files."""
    path = table_path(root, channel.table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The glob matches the table whether it is one file or a folder of parts.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def take_deliveries(spark: SparkSession, root: str, base: str, max_files: int | None = None) -> int:
    """Append the files that have landed since the last call to the table under
    ``base``, ``max_files`` of each feed at a time; returns the batches written."""
    rows = reduce(DataFrame.unionByName, [conform_feed(feed_stream(spark, root, c, max_files), c) for c in S.CHANNELS])
    query = (rows.withColumn("arrived", F.to_date("received_at")).writeStream.format("parquet").partitionBy("arrived")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/deliveries"))
    query.awaitTermination()
    return len({p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0})


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    """All rows taken over so far, repeats included."""
    return spark.read.schema(DELIVERIES).parquet(f"{base}/deliveries")


def current_contacts(spark: SparkSession, base: str) -> DataFrame:
    """One row per contact: its latest delivery so far."""
    return latest_deliveries(deliveries(spark, base), with_deliveries=False)
