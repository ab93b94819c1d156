"""From raw documents to packed training sequences, one stored table after another.

    run(spark, "/data/corpus")

reads ``documents`` and ``labels`` in that folder.  Every stage is a function
of ``(spark, docs, root)`` and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from switchboard.llm import bpe, chunks, language, packing, quality, simhash
from switchboard.llm.columns import written
from switchboard.llm.queries import table


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` that a stage works on, beside all columns of the caller as ``document``.

    What a stage adds then can't replace a column that has the same name.
    """
    return docs.select(F.struct("*").alias("document"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones have."""
    found = language.identified(carried(docs, "text"), language.train(docs), keep=True)
    return found.where("accepted").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rated = quality.rated(carried(docs, "doc_id", "text"), table(spark, root, "labels"))
    return rated.where("kept").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest ``doc_id``.

    Of rows that repeat a document one stays.  Documents with a null
    ``doc_id`` are compared like any other: one stays if it has no near
    duplicate, or if none in its group has an id.
    """
    rows = written(carried(docs).withColumn("row", F.monotonically_increasing_id()), "corpus-rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle=4, radius=4)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
            .groupBy("component_id").agg(F.min(order)["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("document.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has out of the texts, and count their characters again."""
    cut = chunks.without(carried(docs, "doc_id", "text"), chunks.repeated_passages(docs))
    count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(F.col("document").withField("text", F.col("text")).withField("n_chars", count).alias("document")).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return packing.packed_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one wrote."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
