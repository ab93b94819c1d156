"""Removal of repeated lines with levelled sorted runs of line digests.

Documents come in batches, those with the largest ids first.  A run is a table
of line digests, dealt into buckets and sorted there.  Each batch is merged
against all runs at once, bucket by bucket: lines that no run has are new, and
the batch's largest document keeps them; they become a run of their own.  Runs
of one level are merged into one of the next level when there are enough of
them, so that a batch meets few runs however many came before it.

A line's key is the line without the ASCII white space at its ends, A-Z in
lower case.  Digests have 128 bits.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from switchboard.llm.columns import BLANKS, bucketed, let, written

DIGEST = ["high", "low"]


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def whole_text() -> Column:
    return F.coalesce("text", F.lit(""))


def lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """The lines whose key has at least ``least_chars`` characters.

    Returns ``doc_id``, ``text_id`` (tells the texts of one id apart), ``line``
    (its place in the text, from 0) and the digest of its key.
    """
    cut = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_id"), F.posexplode(F.split(whole_text(), "\n")).alias("line", "key"))
    keyed = cut.withColumn("key", F.btrim("key", F.lit(BLANKS))).where(F.length("key") >= least_chars)
    key = ascii_lower(F.col("key"))
    return keyed.select("doc_id", "text_id", "line", F.xxhash64(key).alias("high"), F.xxhash64(key, F.lit(1)).alias("low"))


class LineRuns:
    """Digests of lines with the document that keeps each of them; no digest lies in two runs."""

    def __init__(self, spark: SparkSession, fan: int = 3):
        self.fan = fan
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` that no run has yet, and merge levels that are full."""
        new = batch.groupBy(*DIGEST).agg(F.max("doc_id").alias("keeper"))
        for run in self.runs():
            new = new.join(run, DIGEST, "left_anti")
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(bucketed(new, DIGEST, self.buckets, "line-run"))
            if len(self.levels[level]) < self.fan:
                return
            new = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []


def by_descending_id(rows: DataFrame, batches: int) -> list[DataFrame]:
    """Rows in batches of about the same size, the largest ids first and null ids last."""
    cuts = rows.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True)
    at = F.col("doc_id")
    uppers, lowers = [None, *cuts], [*cuts, None]
    return [rows.where((F.lit(True) if upper is None else at <= upper) & (at > lower)) if lower is not None
            else rows.where(F.lit(True) if upper is None else at.isNull() | (at <= upper))
            for upper, lower in zip(uppers, lowers)]


def repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 6) -> DataFrame:
    """The lines to drop: ``doc_id``, ``text_id`` and ``line``.

    A line goes if ``least_docs`` documents have its key and this is not the
    one with the largest id.  Rows with equal ids count as one document, and so
    do all rows without an id, which comes before every other.
    """
    found = written(lines(docs, least_chars), "lines")
    holders = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    often = found.groupBy(*DIGEST).agg(holders.alias("holders")).where(F.col("holders") >= least_docs).select(*DIGEST)
    found = written(found.join(often, DIGEST, "left_semi"), "repeated-lines")
    runs = LineRuns(docs.sparkSession)
    for batch in by_descending_id(found, batches):
        runs.add(batch)
    keepers = reduce(DataFrame.union, runs.runs())
    return (found.join(keepers, DIGEST).where("keeper is not null and (doc_id is null or doc_id < keeper)")
            .select("doc_id", "text_id", "line"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped`` of every row.

    A null text is an empty one, and an empty text is one empty line.  Rows
    that repeat a document lose the same lines; other columns are ignored.
    """
    dropped = (repeated_lines(docs, least_chars, least_docs).groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("dropped"))
               .withColumnsRenamed({"doc_id": "dropped_from", "text_id": "dropped_text"}))
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("text_id", F.xxhash64("text"))
    rows = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_from")) & (F.col("text_id") == F.col("dropped_text")), "left")
    kept = let(F.split("text", "\n"), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")), lambda at: F.get(all_lines, at)), "\n"))
    return rows.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
                       F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
