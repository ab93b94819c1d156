"""SimHash near-duplicate groups with bit-sliced comparison.

Each text gets one fingerprint of 64 bits; fingerprints that differ in few
bits link their documents.  Two fingerprints within the radius agree on some
of the blocks the bits are cut into, so only fingerprints that agree there are
compared.  The comparison holds the bits vertically -- one plane per bit, 64
fingerprints in a machine word -- and adds a plane's differences to the
distances of all pairs at once with carry-save counters.  It stops as soon as
every distance is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from switchboard.llm.columns import written
from switchboard.llm.components import connected

BITS = 64
SEED = 42
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    Shingles are ``shingle`` words joined by blanks, ASCII letters in lower
    case, repeats included; a shorter text is one shingle and a text without
    words has the fingerprint 0.  A bit is set if more than half of the
    shingles' XXH64 values have it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, found), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[min(shingle, len(found)) - 1:])], dtype=np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; other columns are ignored."""
    @pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints: row b holds bit b of all of them, 64 in a word, padded with zeros."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(prints) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(differences: Iterable[np.ndarray], radius: int) -> np.ndarray:
    """Which of many distances are at most ``radius``, one bit each.

    ``differences`` gives, for one bit position after another, words that hold
    where the fingerprints of 64 pairs differ.  Each is added to all distances
    with carry-save counters; the rest is skipped once all are too large.
    """
    counters: list[np.ndarray] = []
    for at, carry in enumerate(differences):
        if not counters:
            counters = [np.zeros_like(carry) for _ in range((radius + 1).bit_length())]
            beyond = np.zeros_like(carry)
        reached = ONES
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
            reached = reached & (counters[i] if (radius + 1) >> i & 1 else ~counters[i])
        beyond |= reached  # a distance never skips radius + 1
        if at % 8 == 7 and (beyond == ONES).all():
            break
    return ~beyond


def unpacked(sliced: np.ndarray) -> np.ndarray:
    """One boolean per bit of the last axis."""
    return np.unpackbits(sliced.astype("<u8").view(np.uint8), axis=-1, bitorder="little").view(bool)


def shifted(plane: np.ndarray, step: int) -> np.ndarray:
    """Where a plane differs from itself ``step`` places on."""
    skip, shift = divmod(step, 64)
    other = plane[skip:]
    if shift:
        other = (other >> np.uint64(shift)) | np.append(other[1:] << np.uint64(64 - shift), np.uint64(0))
    return plane[:len(plane) - skip] ^ other


class Groups:
    """Disjoint groups of rows, each known by its first row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        for a, b in zip(left.tolist(), right.tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            self.root = root = root[root]


def group_links(buckets: np.ndarray, prints: np.ndarray, radius: int, steps: int = 8, block: int = 256) -> np.ndarray:
    """For each row, the first row of its bucket that links reach from it.

    Rows of a bucket lie together.  All buckets at once compare every row with
    the next one, then with the one after that, up to ``steps`` places on.
    Larger buckets that are not connected by then compare blocks of rows with
    the planes of the whole bucket.
    """
    n = len(prints)
    groups, sliced = Groups(n), planes(prints)
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(first, n))
    for step in range(1, min(steps, int(sizes.max()) - 1) + 1):
        at = np.flatnonzero(unpacked(within((shifted(p, step) for p in sliced), radius))[:n - step])
        at = at[(buckets[at] == buckets[at + step]) & (groups.root[at] != groups.root[at + step])]
        groups.join(at, at + step)
    apart = np.maximum.reduceat(groups.root, first) != first
    for start, size in zip(first[apart & (sizes > steps + 1)], sizes[apart & (sizes > steps + 1)]):
        own = prints[start:start + size]
        columns = planes(own)
        for at in range(0, size, block):
            flips = unpacked(own[at:at + block, None]).astype(np.uint64) * ONES
            near = unpacked(within((columns[b] ^ flips[:, b, None] for b in range(BITS)), radius))[:, :size]
            root = groups.root[start:start + size]
            left, right = np.nonzero(near & (root[at:at + block, None] != root))
            if len(left):
                # One link for each row and each group that it touches.
                _, one = np.unique(left * n + root[right], return_index=True)
                groups.join(start + at + left[one], start + right[one])
    return groups.root


def blocks_for(n: int, radius: int, together: int = 64) -> int:
    """Into how many blocks to cut the bits so that unrelated fingerprints share a bucket with at most ``together`` others.

    Fingerprints within the radius agree on all blocks but ``radius``, so more
    blocks make longer keys and smaller buckets, but also more of them.
    """
    blocks = radius + 2
    while n > together << (BITS * (blocks - radius) // blocks) and blocks < BITS:
        blocks += 1
    return blocks


def near_links(prints: DataFrame, radius: int = 4, tile: int = 4096, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.  The
    links span each group without listing all its pairs.  A bucket of more
    than ``tile`` fingerprints is cut into tiles, and every two tiles are
    compared in a task of their own.  The links are the same for any number of
    ``blocks`` over ``radius``; by default it follows from the number of rows.
    """
    blocks = blocks or blocks_for(prints.count(), radius)
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = (keyed.join(sizes, "bucket").withColumn("tiles", F.ceil(F.col("count") / tile))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                     "fingerprint", "node"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            nodes = rows["node"].to_numpy()
            root = group_links(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
            linked = root != np.arange(len(root))
            return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 100_000:
                rows = pd.concat(held, ignore_index=True)
                bucket = rows["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                held = [rows.iloc[whole:]]
                if whole:
                    yield links(rows.iloc[:whole])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return (tiled.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInPandas(run, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    blank texts have the fingerprint 0 and are linked like any other; rows
    with a null ``doc_id`` count as documents of their own id, null.
    """
    prints = written(fingerprints(docs, shingle), "simhash")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    groups = connected(near_links(nodes.where("node is not null"), radius), "simhash-components")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
