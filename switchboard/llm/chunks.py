"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the characters of each text and cuts it where the hash
of the last sixteen characters has four zero bits.  Cuts depend on the
characters around them only, so a passage is cut alike in every document that
has it, whatever stands before it.  Each chunk is looked up together with as
many of the next ones as make up the shortest passage that counts; such groups
meet by digest.  Groups that follow each other both here and in the document
that had them first make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from switchboard.llm.columns import written

GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], dtype=np.uint32)
REACH = 16


def cuts(codes: np.ndarray, least: int = 16, most: int = 256) -> np.ndarray:
    """Where chunks end, as positions in an array of code points, its end included.

    A place counts if no other one lies within ``least`` characters before it;
    a stretch without one is cut every ``most`` characters.
    """
    rolled = GEAR[(codes ^ (codes >> 8)) & 255]
    step = 1
    while step < REACH:
        before = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += before
        step *= 2
    found = np.flatnonzero((rolled >> np.uint32(REACH - 1)) & np.uint32(15) == 0) + 1
    ends = np.append(found[np.diff(found, prepend=0) >= least], len(codes))
    ends = ends[np.append(ends[1:] != ends[:-1], True)]
    gaps = np.diff(ends, prepend=0)
    if gaps.max(initial=0) > most:
        starts = ends - gaps
        more = [np.arange(starts[i] + most, ends[i], most) for i in np.flatnonzero(gaps > most)]
        ends = np.sort(np.concatenate([ends, *more]))
    return ends


def chunks(docs: DataFrame, least_words: int = 0) -> DataFrame:
    """Every chunk with as many of the next ones as it takes to reach ``least_words`` words.

    Returns ``doc_id``, ``start``, ``end`` (characters), ``first_word``,
    ``last_word`` (how many words begin before it and up to its end) and
    ``digest``.  Sixteen characters count as a word where blanks are farther
    apart, so that text in scripts without blanks has words too.  Null and
    empty texts have no chunks, and the end of a text with fewer words has none.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, digests = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not text:
                    continue
                codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
                to = cuts(codes)
                at = np.append(0, to[:-1])
                blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
                begins = ~blank & np.append(True, blank[:-1])
                words = np.cumsum(np.maximum(np.add.reduceat(begins, at, dtype=np.int64), (to - at) // 16))
                before = np.append(0, words[:-1])
                last = np.maximum(np.searchsorted(words, before + least_words), np.arange(len(to)))
                at, before, last = at[last < len(to)], before[last < len(to)], last[last < len(to)]
                found.append(np.stack([np.full(len(at), doc_id), at, to[last], before, words[last]]))
                digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(at.tolist(), to[last].tolist())]
            if found:
                yield pd.DataFrame({**dict(zip(("doc_id", "start", "end", "first_word", "last_word"), np.concatenate(found, axis=1))),
                                    "digest": np.array(digests, dtype=np.uint64).view(np.int64)})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, start int, end int, first_word int, last_word int, digest bigint")


def repeated_passages(docs: DataFrame, least_words: int = 15) -> DataFrame:
    """Passages that occurred before as a whole, in an earlier document or earlier in the same one.

    Returns ``doc_id``, ``start``, ``end`` (characters), ``n_words`` and
    ``first_doc_id``, ``first_start``: where the passage stands in an earlier
    document.  A passage counts from ``least_words`` words in whole chunks.  The
    partial chunks at its edges, about ten words together, are not part of it,
    so that passages of fifty words are found and chance repetitions of a
    sentence are not.  Parts of a long passage can come from different
    documents; their spans then overlap.  Documents with a null id are left
    alone.
    """
    groups = written(chunks(docs, least_words), "chunks")
    place = F.struct("doc_id", "start")
    first = (groups.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
             .where("n > 1").select("digest", "first.*").withColumnsRenamed({"doc_id": "first_doc_id", "start": "first_start"}))
    later = (groups.join(first, "digest").where(place > F.struct("first_doc_id", "first_start"))
             .withColumn("shift", F.col("start") - F.col("first_start")))
    side_by_side = ["doc_id", "first_doc_id", "shift"]
    in_text = Window.partitionBy(*side_by_side).orderBy("start")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = (later.withColumn("reached", F.coalesce(reached, F.lit(-1)))
            .withColumn("run", F.sum((F.col("start") > F.col("reached")).cast("int")).over(in_text)))
    return (runs.groupBy(*side_by_side, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).alias("n_words"),
                 F.min("first_start").alias("first_start"))
            .select("doc_id", "start", "end", "n_words", "first_doc_id", "first_start"))


def without(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; all rows and columns stay."""
    @pandas_udf("string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        def cut(t: str | None, found: np.ndarray | None) -> str | None:
            if t is None or found is None:
                return t
            parts, reached = [], 0
            for start, end in sorted((p["start"], p["end"]) for p in found):
                parts.append(t[reached:max(start, reached)])
                reached = max(end, reached)
            return "".join(parts) + t[reached:]
        return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)

    # Names that no column of the documents has.
    own, spans = (f"{name} {len(docs.columns)}" for name in ("own", "spans"))
    while {own, spans} & set(docs.columns):
        own, spans = own + "'", spans + "'"
    found = passages.groupBy(F.col("doc_id").alias(own)).agg(F.collect_set(F.struct("start", "end")).alias(spans))
    return (docs.join(found, docs["doc_id"] == found[own], "left").withColumn("text", kept("text", F.col(f"`{spans}`")))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
