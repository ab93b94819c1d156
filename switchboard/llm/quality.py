"""Quality rules: repetition checks and a hashed n-gram log-likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets -- one of trusted documents, one of the whole
corpus -- say how much likelier each n-gram is in trusted text.  The mean log
ratio over a document's n-grams does not depend on its length, and a document
is kept if it reaches a fixed threshold.

Only built-in column functions are used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

from switchboard.llm.columns import let, neighbours, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def pair_hashes(w: Column) -> Column:
    """A hash of every two adjacent words."""
    return F.slice(neighbours(w, 1, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(w) - 1, F.lit(0)))


def repeated_words(pairs: Column) -> Column:
    """How many words lie in windows of eight words that the text has twice or more, from its pair hashes.

    Hashes of four and eight words come from those of half as many.  A
    repeated window repeats the five runs of four words in it, so that most
    texts need no look at their windows.
    """
    def doubled(halves: Column, n: int) -> Column:
        return F.slice(neighbours(halves, n, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(halves) - n, F.lit(0)))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, j: (
            F.coalesce(F.get(o, j + 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, j - 1)["h"] == x["h"], F.lit(False)))))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda s: F.aggregate(
            F.transform(s, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    return let(doubled(pairs, 2), lambda runs: F.when(
        F.size(runs) - F.size(F.array_distinct(runs)) < 5, 0).otherwise(let(doubled(runs, 4), covered)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def bucket(hashed: Column, size: int) -> Column:
    return F.pmod(hashed, F.lit(size)).cast("int")


def log_ratios(docs: DataFrame, labels: DataFrame, size: int, trusted: int, prior: float) -> DataFrame:
    """One row with the log ratio of every bucket, as the array ``ratios``.

    The raw corpus is all of ``docs``.  Trusted text comes from at most
    ``trusted`` documents that ``labels`` gives the quality 1, chosen by the
    hash of their id.  Counts of the corpus are scaled to the size of the
    trusted text, and both multinomials start from ``prior`` n-grams in each
    bucket, so that buckets that few trusted n-grams could reach say little.
    Without trusted documents all ratios are 0.
    """
    good = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted).withColumn("good", F.lit(1)))
    followed = let(words(F.col("text")), lambda w: F.arrays_zip(w, F.slice(w, 2, F.size(w))))
    grams = F.array(bucket(F.xxhash64("word"), size), F.when(F.col("next").isNotNull(), bucket(F.xxhash64("word", "next"), size)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
              .select(F.coalesce("good", F.lit(0)), F.inline(followed)).toDF("good", "word", "next")
              .select("good", F.explode(grams).alias("bucket")).where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("good")))
    every = docs.sparkSession.range(size).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").fillna(0)
    row = full.agg(F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"),
                   F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("all"))
    scale = F.col("n_good") / F.greatest("n_raw", F.lit(1))
    return row.select(F.transform("all", lambda b: F.log((b["good"] + prior) / (b["raw"] * scale + prior))).alias("ratios"))


def rated(docs: DataFrame, labels: DataFrame, threshold: float = -0.06, size: int = 1 << 14, trusted: int = 20_000,
          prior: float = 16) -> DataFrame:
    """All columns of ``docs`` with its measures, ``base_failed``, ``log_ratio`` and ``kept``.

    A null or blank text has no words and fails.  ``base_failed`` marks texts
    of fewer than 20 words and texts with over 30 percent of their words in
    repeated windows; other documents are kept if their mean log ratio is at
    least ``threshold``.  Columns of ``docs`` with the name of a measure are
    replaced.
    """
    known = log_ratios(docs, labels, size, trusted, prior).first()["ratios"]
    ratios = F.from_json(F.lit(json.dumps(known)), "array<double>")  # becomes one constant of the plan
    text = F.coalesce(F.col("text"), F.lit(""))

    def measures(w: Column) -> Column:
        def of_pairs(pairs: Column) -> Column:
            single = F.aggregate(w, F.lit(0.0), lambda a, x: a + F.get(ratios, bucket(F.xxhash64(x), size)))
            total = F.aggregate(pairs, single, lambda a, x: a + F.get(ratios, bucket(x, size)))
            return F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                repeated_words(pairs).cast("bigint").alias("n_repeat_words"),
                (total / F.greatest(2 * F.size(w) - 1, F.lit(1))).alias("log_ratio"))
        return let(pair_hashes(w), of_pairs)

    found = docs.withColumn("_m", let(words(text), measures))
    for name in ("n_words", "word_chars"):
        found = found.withColumn(name, F.col("_m")[name])
    return (found
            .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"))
            .withColumn("n_dup_lines", repeated_lines(text).cast("bigint"))
            .withColumn("n_repeat_words", F.col("_m")["n_repeat_words"])
            .withColumn("log_ratio", F.col("_m")["log_ratio"])
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
            .drop("_m"))
