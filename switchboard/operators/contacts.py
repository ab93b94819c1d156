"""Contact feed operators: conform the three feeds and merge redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds

CONTACT_COLUMNS = ("channel", "contact_id", "date_idx", "emp_code", "catg_id", "aht_seconds",
                   "rating", "received_at")


def conform_feed(feed: DataFrame, channel: S.Channel) -> DataFrame:
    """One feed as typed contact rows: channel named, handling time in seconds."""
    aht = hms_seconds(F.col("aht")) if channel.has_aht else F.lit(None).cast("bigint")
    return feed.select(
        F.lit(channel.lob).alias("channel"),
        F.col("contact_id").cast("bigint").alias("contact_id"),
        F.col("date_idx").cast("bigint").alias("date_idx"),
        F.col("emp_code").cast("string").alias("emp_code"),
        F.col("catg_id").cast("bigint").alias("catg_id"),
        aht.alias("aht_seconds"),
        F.col("rating").cast("int").alias("rating"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"))


def conform_contacts(feeds: dict[S.Channel, DataFrame]) -> DataFrame:
    """All feeds stacked into one typed contact table; no row dropped or fixed."""
    out = None
    for channel, feed in feeds.items():
        part = conform_feed(feed, channel)
        out = part if out is None else out.unionByName(part)
    return out


def latest_deliveries(contacts: DataFrame, with_deliveries: bool = True) -> DataFrame:
    """One current row per (channel, contact_id): the latest delivery wins.

    ``max_by`` over a struct is an ordinary aggregate, so Spark combines it
    map-side before the shuffle; redeliveries of one contact are a handful of
    rows, so no key is hot.  Rows with equal ``received_at`` are copies of one
    delivery.  Rows that were merged before carry their ``deliveries``, which
    are added up; any other row is one delivery.
    """
    value = F.struct("received_at", "date_idx", "emp_code", "catg_id", "aht_seconds", "rating")
    aggs = [F.max_by(value, F.col("received_at")).alias("_v")]
    if with_deliveries:
        stored = F.sum("deliveries") if "deliveries" in contacts.columns else F.count(F.lit(1))
        aggs.append(stored.alias("deliveries"))
    merged = contacts.groupBy("channel", "contact_id").agg(*aggs)
    cols = ["channel", "contact_id", "_v.date_idx", "_v.emp_code", "_v.catg_id",
            "_v.aht_seconds", "_v.rating", "_v.received_at"]
    if with_deliveries:
        cols.append("deliveries")
    return merged.select(*cols)
