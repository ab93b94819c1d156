"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from switchboard.llm.columns import written


def connected(links: DataFrame, job: str = "components") -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null are ignored.  Returns
    ``node`` and ``component`` for every node with a link to another one.

    Rounds of two steps turn each component into a star around its smallest
    node: every node hands its larger neighbours, then its smaller ones, on to
    the smallest neighbour it knows.  A node's neighbours are never gathered
    in one place; each round is written to shared storage.
    """
    pair = ["a", "b"]
    edges = written(links.select(F.greatest(*pair).alias("a"), F.least(*pair).alias("b"))
                    .where("a > b").distinct(), job)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.greatest("b", "m").alias("x"), "m", "a")
        edges = written(smaller.select(F.explode(F.array(F.struct(F.col("x").alias("a"), F.col("m").alias("b")),
                                                         F.struct("a", F.col("m").alias("b")))).alias("e"))
                        .select("e.*").where("a > b").distinct(), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
