"""Exact competition ranking without moving all rows to one task.

``rank().over(Window.orderBy(...))`` with no partition sends every row to a
single task.  Here rows are first reduced to one row per distinct score (a
hot score becomes one counted row).  The distinct scores are cut into
``buckets`` ranges at approximate quantiles (a handful of cut points reach
the driver), each bucket's size becomes an offset (one small row per
bucket, broadcast), and a row's rank is the offset of its bucket plus the
rows before it inside the bucket.  Buckets are a pure function of the score,
so the result does not depend on how Spark places or re-reads partitions,
and equal scores always share a bucket and a rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: Column, cuts: list, descending: bool) -> Column:
    """Order-preserving bucket number of ``value`` for ascending cut points."""
    above = F.size(F.filter(F.lit(cuts), lambda cut: cut < value)) if cuts else F.lit(0)
    return (F.lit(len(cuts)) - above) if descending else above


def competition_rank(df: DataFrame, score: str, rank_col: str = "rank",
                     descending: bool = True, buckets: int = 200) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``score``.

    Rows with a NULL score get a NULL rank.
    """
    order = F.col(score).desc() if descending else F.col(score).asc()
    counts = (df.filter(F.col(score).isNotNull()).groupBy(score)
              .agg(F.count(F.lit(1)).alias("_n")))
    cuts = []
    if buckets > 1:
        row = counts.select(F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 10_000)).first()
        cuts = sorted(set(row[0] or []))
    bucketed = counts.withColumn("_b", _bucket_of(F.col(score), cuts, descending))
    sizes = bucketed.groupBy("_b").agg(F.sum("_n").alias("_size"))
    # One row per bucket: the number of rows in all better buckets.
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size"))
                           .alias("_offset"))
    within = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (bucketed.join(F.broadcast(offsets), "_b")
             .select(score, (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))
                             + 1).cast("int").alias(rank_col)))
    return df.join(ranks, score, "left")
