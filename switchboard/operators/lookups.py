"""Lookup dimensions, channel routing and department routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S


def lookup_dim(spark: SparkSession, values, label: str, first: int = 1) -> DataFrame:
    """Ordered labels with dense keys ``first..``: (idx, label)."""
    arr = F.array(*[F.lit(v) for v in values])
    return (spark.range(1).select(F.posexplode(arr).alias("_pos", label))
            .select((F.col("_pos") + first).cast("bigint").alias("idx"), label))


def category_dim(spark: SparkSession) -> DataFrame:
    return lookup_dim(spark, S.CATEGORY_NAMES, "category_name")


def status_dim(spark: SparkSession) -> DataFrame:
    return lookup_dim(spark, S.STATUS_TYPES, "status_type")


def split_by_channel(contacts: DataFrame, received_at: bool = True) -> dict[S.Channel, DataFrame]:
    """Route typed contact rows (``channel`` = line of business) to the three
    feed layouts; handling time goes back to ``HH:MM:SS`` text and email has
    none.  Each output is a filter of the same input, so a scan of a table
    partitioned by channel reads only its own files."""
    from switchboard.functions.durations import hhmmss_text
    out = {}
    for channel in S.CHANNELS:
        cols = [F.col("date_idx"), F.col("emp_code"), F.col("catg_id")]
        if "contact_id" in contacts.columns:
            cols.insert(0, F.col("contact_id"))
        if channel.has_aht:
            cols.append(hhmmss_text("aht_seconds").alias("aht"))
        cols.append(F.col("rating"))
        if received_at and "received_at" in contacts.columns:
            cols.append(F.col("received_at"))
        out[channel] = contacts.filter(F.col("channel") == channel.lob).select(*cols)
    return out


def departments_of(agents: DataFrame) -> DataFrame:
    """The departments that the roster names for each agent code, in order."""
    known = agents.filter(F.col("lob").isin(*S.LINES_OF_BUSINESS))
    return known.groupBy("emp_code").agg(F.array_sort(F.collect_set("lob")).alias("departments"))


def routed(feeds: dict[S.Channel, DataFrame], agents: DataFrame) -> DataFrame:
    """All feed rows with the ``feed`` they come from and the ``department`` they go to.

    A row goes to the department of the agent who handled it.  If the roster
    names several for that agent, it stays with its own feed's channel or else
    goes to the first; without any, ``department`` is NULL.  Routing rows that
    were routed before moves none of them.  Rows of the email department have no
    handling time.
    """
    out = None
    for channel, feed in feeds.items():
        part = feed.select(F.lit(channel.lob).alias("feed"), "*")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    first = F.get("departments", F.lit(0))
    department = F.when(F.array_contains("departments", F.col("feed")), F.col("feed")).otherwise(first)
    rows = out.join(departments_of(agents), "emp_code", "left").withColumn("department", department).drop("departments")
    return rows.withColumn("aht", F.when(~F.col("department").eqNullSafe(S.EMAIL.lob), F.col("aht")))
