"""Best-fit packing of documents into training sequences by exact complements.

How well documents pack depends only on how many pieces of each length there
are, so the plan is made from the counts by length -- at most as many numbers
as a sequence has tokens, whatever the size of the corpus.  For the longest
pieces first, the plan looks up single lengths, pairs and triples whose sum is
exactly the gap they leave, and uses each combination as often as its lengths
are available.  What finds no complement goes, longest first, to the fullest
sequences with room for it.  Spark then numbers the pieces of each length and
places them by number.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from switchboard.llm.bpe import PIECES, byte_alphabet, loaded
from switchboard.llm.columns import written


def complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that fill a gap exactly, fewest and longest first."""
    if counts[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        small = np.arange(1, total // 2 + 1)
        fits = (counts[small] > 0) & (counts[total - small] > 0)
        if total % 2 == 0 and total and counts[total // 2] < 2:
            fits[-1] = False
        found = np.flatnonzero(fits)
        return (total - int(small[found[0]]), int(small[found[0]])) if len(found) else None

    if two := pair(gap):
        return two
    for longest in np.flatnonzero(counts[:gap])[::-1]:
        if 3 * longest < gap:
            break
        counts[longest] -= 1
        rest = pair(gap - int(longest))
        counts[longest] += 1
        if rest:
            return (int(longest), *rest)
    return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as tuples of lengths, each with how many sequences look like that."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in counts.items():
        left[length] = number
    done: list[tuple[tuple[int, ...], int]] = []
    residual: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            if length == capacity:
                used: tuple[int, ...] | None = ()
            else:
                left[length] -= 1
                used = complement(left, capacity - length)
                left[length] += 1
            if used is None:
                residual.append((length, int(left[length])))
                left[length] = 0
                break
            whole = (length, *used)
            times = min(int(left[part]) // times for part, times in Counter(whole).items())
            for part in whole:
                left[part] -= times
            done.append((whole, times))

    # Best fit for the rest: sequences by the room they have, alike ones together.
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length, number in residual:
        while number:
            gap = min((g for g in room if g >= length and room[g]), default=None)
            if gap is None:
                fit = capacity // length
                full, rest = divmod(number, fit)
                for parts, times in (((length,) * fit, full), ((length,) * rest, 1)):
                    if parts and times:
                        free = capacity - len(parts) * length
                        room[free][parts] = room[free].get(parts, 0) + times
                break
            parts, times = room[gap].popitem()
            taken = min(times, number)
            if taken < times:
                room[gap][parts] = times - taken
            grown = (*parts, length)
            room[gap - length][grown] = room[gap - length].get(grown, 0) + taken
            number -= taken
    return done + [(parts, times) for alike in room.values() for parts, times in alike.items()]


@cache
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The library encoder for a byte-level vocabulary file, made once in each Python worker.

    The library merges in the order of ids, so the file's merges must be in that order.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    ids, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges in {vocabulary} are not in the order of their ids")
    alphabet = byte_alphabet()
    ranks = {bytes(map(alphabet.get, token)): number for token, number in ids.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str | None, vocabulary: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    try:
        return encoding(vocabulary).encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # the library's pattern gives up on millions of blanks in a row
        return loaded(vocabulary).encode(text)


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of every document followed by the id ``end``, cut where longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (binary, unsigned 32-bit little-endian).  Of a
    longer document the first piece takes what is left over, so all others are
    full.  A null or empty text is the one id ``end``.
    """
    stop = F.lit(end.to_bytes(4, "little"))

    @pandas_udf("binary")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t, vocabulary) for t in texts], dtype=object)

    whole = docs.select("doc_id", F.concat(tokens("text"), stop).alias("ids"))
    size = F.octet_length("ids") / 4
    # The last piece ends with the document, and each piece before it one capacity earlier.
    last = F.ceil(size / capacity).cast("int") - 1
    to = (size - (last - F.col("piece")) * capacity).cast("bigint")
    start = F.greatest(to - capacity, F.lit(0).cast("bigint"))
    return (whole.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
            .select("doc_id", "piece", start.alias("start"), (to - start).alias("length"),
                    F.substring("ids", (4 * start + 1).cast("int"), (4 * (to - start)).cast("int")).alias("ids")))


def pack(parts: DataFrame, capacity: int = 2048, together: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces of one length are numbered in groups of about ``together``, dealt
    by the hash of their document, so that a length that a third of all pieces
    have is shared out.  Only the counts by length and group reach the driver.
    """
    counts = dict(parts.groupBy("length").count().collect())
    groups = np.array([1 + counts.get(n, 0) // together for n in range(capacity + 1)])
    first_group = np.cumsum(groups) - groups
    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.get(F.lit(groups.tolist()), F.col("length").cast("int")))
    celled = parts.withColumn("_cell", cell.cast("int"))
    sizes = np.zeros(int(groups.sum()), dtype=np.int64)
    for length, at, number in celled.groupBy("length", "_cell").count().collect():
        sizes[first_group[length] + at] = number
    before = np.cumsum(sizes) - sizes
    before -= np.repeat(before[first_group], groups)

    # For each length: from which number on which part of which sequences.
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: Counter = Counter()
    sequence = 0
    for lengths, times in plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = {length: tuple(np.array(x, dtype=np.int64) for x in zip(*rows)) for length, rows in slots.items()}

    @pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, cell: pd.Series, order: pd.Series) -> pd.DataFrame:
        lengths = length.to_numpy()
        number = order.to_numpy() - 1 + before[first_group[lengths] + cell.to_numpy()]
        found = np.zeros((2, len(lengths)), dtype=np.int64)
        for one in np.unique(lengths):
            own = lengths == one
            first, ids, offsets = table[one]
            at = np.searchsorted(first, number[own], side="right") - 1
            found[0, own] = ids[at] + number[own] - first[at]
            found[1, own] = offsets[at]
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    order = F.row_number().over(Window.partitionBy("length", "_cell").orderBy("doc_id", "piece"))
    return (celled.withColumn("_order", order).withColumn("_place", place("length", "_cell", "_order"))
            .select(*parts.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Where every piece of every document goes, with the CRC-32 of its ids instead of the ids."""
    cut = pieces(docs, vocabulary, capacity, end).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(cut, "packing"), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from placed pieces that still have their ``ids``."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(inside.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda all, p: F.concat(all, p["ids"])).alias("ids"))
