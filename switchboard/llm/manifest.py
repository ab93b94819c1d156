"""A Merkle manifest of a dataset, stored by content, and proofs from it.

Every row is a leaf.  The leaves of one tree lie in a fixed order; three
consecutive nodes at a time are hashed into one until a single node, the root
of the tree, remains.  The roots of all trees form one more tree, whose root
stands for the whole dataset.

A record holds up to five such levels: the digest of its top node leads to the
nodes at its bottom.  A request for a leaf starts at the root and descends from
record to record by the digits of the leaf's rank.  Each record adds the
siblings that were not taken as a segment of the path; the segments in reverse
are the proof.  Leaves of the same record are answered together, so the number
of steps grows with the logarithm of the dataset and no step gathers more than
one record's leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from switchboard.llm.columns import written

TOGETHER = 3
WIDTH = TOGETHER ** 5
PATH = ArrayType(StructType().add("left", StringType()).add("right", StringType()))


def leaf(*values: Column) -> Column:
    """The digest of a row: of its values, each with its length in bytes before it and ``-`` for null."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
                             for v in values)), 256)


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a record, level by level up to its top.

    A record that is a tree's last one (``whole``) ends at a single node; any
    other one always has the same number of levels.
    """
    found, width = [list(nodes)], WIDTH
    while len(found[-1]) > 1 if whole else width > 1:
        below = found[-1]
        found.append([sha256("".join(below[i:i + TOGETHER]).encode()).hexdigest() for i in range(0, len(below), TOGETHER)])
        width //= TOGETHER
    return found


@pandas_udf(StringType())
def top(nodes: pd.Series, whole: pd.Series) -> pd.Series:
    return pd.Series([levels(n, w)[-1][0] for n, w in zip(nodes, whole)], dtype=object)


@pandas_udf(ArrayType(PATH))
def segments(nodes: pd.Series, whole: pd.Series) -> pd.Series:
    """For each node at the bottom of a record what stands left and right of its path, upwards."""
    def of(found: list[list[str]], at: int) -> list[dict[str, str]]:
        steps = []
        for level in found[:-1]:
            start = at - at % TOGETHER
            steps.append({"left": "".join(level[start:at]), "right": "".join(level[at + 1:start + TOGETHER])})
            at //= TOGETHER
        return steps
    return pd.Series([[of(found, at) for at in range(len(found[0]))] for found in map(levels, nodes, whole)], dtype=object)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their ``rank`` in their ``tree`` by ``order``, and the ``size`` of the tree.

    Rows are dealt into ranges and counted there, so that a tree with most of
    the leaves is numbered by many tasks.
    """
    parts = written(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-leaves")
    by_part, tree = Window.partitionBy("tree").orderBy("part"), Window.partitionBy("tree")
    counts = parts.groupBy("tree", "part").agg(F.count("*").alias("n"))
    starts = counts.select("tree", "part", (F.sum("n").over(by_part) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return parts.withColumn("rank", place).join(starts, ["tree", "part"]).withColumn("rank", F.col("start") + F.col("rank")).drop("part", "start")


def recorded(nodes: DataFrame) -> list[DataFrame]:
    """The records of all trees, from the lowest to those whose digests are the roots.

    ``nodes`` has ``tree``, ``rank``, ``digest`` and ``size``.  Trees that end
    early have records of a single node above their root.
    """
    most, found = nodes.agg(F.max("size")).first()[0] or 0, []
    while most > 1 or not found:
        record = (nodes.groupBy("tree", "size", F.expr(f"rank div {WIDTH}").alias("rank"))
                  .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("nodes"))
                  .withColumn("whole", F.col("size") <= WIDTH))
        found.append(written(record.withColumn("digest", top("nodes", "whole")), "manifest-records"))
        nodes = found[-1].select("tree", "rank", "digest", F.ceil(F.col("size") / WIDTH).alias("size"))
        most = -(-most // WIDTH)
    return found


@dataclass
class Manifest:
    """``leaves`` with their tree and rank, the records of the trees (``lower``) and of the tree of their roots (``upper``)."""

    leaves: DataFrame
    lower: list[DataFrame]
    upper: list[DataFrame]
    roots: DataFrame


def manifest(leaves: DataFrame, tree: str, order: list[str]) -> Manifest:
    """The manifest of a table with a ``leaf`` digest in every row.

    Rows with equal values in the column ``tree`` form a tree, ordered by the
    columns ``order`` and then by leaf.  Null is a value of its own, before all
    others, as are nulls in ``order``.  Rows that repeat each other are leaves
    of their own.  An empty table has no root.
    """
    # A text that is never null and sorts like the column.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = written(ranked(leaves.withColumn("tree", named), [*order, "leaf"]), "manifest-ranks")
    lower = recorded(rows.select("tree", "rank", F.col("leaf").alias("digest"), "size"))
    roots = written(ranked(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "manifest-roots")
    return Manifest(rows, lower, recorded(roots.select("tree", "rank", "digest", "size")), roots)


def by_digest(records: DataFrame) -> DataFrame:
    """One record for each digest; equal parts of a dataset have the same."""
    return records.groupBy("digest").agg(F.first(F.struct("nodes", "whole")).alias("record")).select("digest", "record.*")


def descended(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Every path (``tree``, ``rank``, ``digest``, ``path``, ``root``) led on to all nodes of its record."""
    found = paths.join(by_digest(records), "digest").withColumn("segments", segments("nodes", "whole"))
    nodes = found.select("tree", "rank", "path", "root", "subroot", F.posexplode(F.arrays_zip("nodes", "segments")).alias("at", "node"))
    return nodes.select("tree", (F.col("rank") * WIDTH + F.col("at")).alias("rank"), F.col("node.nodes").alias("digest"),
                        F.concat("node.segments", "path").alias("path"), "root", "subroot")


def proofs(known: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of the manifest's leaves, with ``subroot``, ``root`` and ``path``.

    ``path`` lists from the leaf to the root the digests left and right of
    each node on the way, joined.
    """
    paths = known.upper[-1].select("tree", "rank", "digest", F.array().cast(PATH).alias("path"),
                                   F.col("digest").alias("root"), F.lit("").alias("subroot"))
    for records in reversed(known.upper):
        paths = descended(paths, records)
    # The nodes reached are the roots of the lower trees.
    paths = paths.join(known.roots.select("rank", "name"), "rank").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("rank"), "digest", "path", "root", F.col("digest").alias("subroot"))

    place, row = (F.col("rank") % WIDTH).cast("int"), F.struct(*requests.columns)
    asked = (requests.select("tree", F.expr(f"rank div {WIDTH}").alias("rank"), F.struct(place.alias("at"), row.alias("row")).alias("asked"))
             .groupBy("tree", "rank").agg(F.collect_list("asked").alias("asked")))
    for height in range(len(known.lower) - 1, 0, -1):
        wanted = asked.select("tree", F.expr(f"rank div {WIDTH ** (height - 1)}").alias("rank")).distinct()
        paths = descended(paths, known.lower[height]).join(wanted, ["tree", "rank"], "left_semi")

    last = paths.join(by_digest(known.lower[0]), "digest").join(asked, ["tree", "rank"]).withColumn("segments", segments("nodes", "whole"))
    answers = F.transform("asked", lambda a: F.struct(a["row"].alias("row"), F.get("segments", a["at"]).alias("segment")))
    return (last.select("subroot", "root", "path", F.explode(answers).alias("answer"))
            .select("answer.row.*", "subroot", "root", F.concat("answer.segment", "path").alias("path")))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
