"""The operators applied to the tables of a folder.

Each query is a function of ``(spark, root)``, where ``root`` holds the tables
``documents``, ``labels``, ``embeddings`` and ``pages``.  Queries cover whole tables and whole
texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from switchboard.llm import bpe, chunks, clusters, language, licenses, lines, packing, quality, simhash, warc
from switchboard.session import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, root, "documents"), bpe.default_vocabulary())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    models = language.train(docs.where(~held_out))
    return language.identified(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is the text of, and the licences that its lines name."""
    return licenses.scanned(table(spark, root, "documents"), licenses.known_licences(spark))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures, the quality ratio and the verdict for every document."""
    rated = quality.rated(table(spark, root, "documents"), table(spark, root, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "log_ratio")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=4, radius=4)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    return bpe.round_trips(table(spark, root, "documents"), bpe.default_vocabulary())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that stand in an earlier document too."""
    return chunks.repeated_passages(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages written to compressed WARC archives, as read back from them."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with 64 components in eight clusters after ten rounds of k-means."""
    return clusters.clustered(clusters.whole_vectors(table(spark, root, "embeddings")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of the text that stays."""
    kept = lines.without_repeated_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
