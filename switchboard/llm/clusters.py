"""Exact k-means over integer vectors with heap-ordered bounds.

For every vector its distance to the own centroid and to the nearest other one
are known from the last time it was compared.  Their gap can only shrink by
what the centroids moved since.  Each cluster has a heap of these gaps, offset
by how much its gaps had shrunk in all when they were pushed: only vectors on
top whose gap is used up are popped and compared with all centroids again, the
others can't have changed their cluster.

Vectors lie in chunks of a thousand, and each chunk has heaps of its own.
Chunks and heaps are written in equal buckets, so rounds join them without
moving the vectors.  Only centroids and sums per cluster go through the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from switchboard.llm.columns import bucketed, written

CHUNK = 1024
# Components stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
# Gaps are rounded square roots; smaller ones count as used up.
SLACK = 1e-3
HEAPS = "chunk bigint, gaps binary, places binary, sizes binary, moved array<bigint>"


def whole_vectors(rows: DataFrame, length: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: every component x of ``embedding`` as floor(scale * x).

    Leaves out rows without an id, embeddings of another length and those with
    a component that is null, infinite or no number.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def chunked(vectors: DataFrame) -> DataFrame:
    """Vectors packed into chunks: ``chunk``, ``ids`` (64-bit) and ``vectors`` (32-bit integers)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at:at + CHUNK]
                values = np.stack(part["vector"].tolist())
                if np.abs(values).max(initial=0) >= LARGEST:
                    raise ValueError(f"components must be smaller than {LARGEST}")
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy("<i8").tobytes()], "vectors": [values.astype("<i4").tobytes()]})

    packed = vectors.mapInPandas(pack, "ids binary, vectors binary")
    return packed.select(F.monotonically_increasing_id().alias("chunk"), "*")


class Heaps:
    """The heaps of one chunk: for each cluster pairs of an offset gap and the place of a vector."""

    def __init__(self, clusters: int, gaps: bytes = b"", places: bytes = b"", sizes: bytes = b""):
        pairs = list(zip(np.frombuffer(gaps, "<f8").tolist(), np.frombuffer(places, "<i4").tolist()))
        ends = np.cumsum(np.frombuffer(sizes, "<i4")).tolist() or [0] * clusters
        self.heaps = [pairs[start:end] for start, end in zip([0, *ends], ends)]  # slices are in heap order as they were

    def expired(self, offsets: np.ndarray) -> tuple[list[int], list[int]]:
        """Pop the vectors whose gap is used up: their places and clusters."""
        places, clusters = [], []
        for cluster, (heap, offset) in enumerate(zip(self.heaps, (offsets + SLACK).tolist())):
            while heap and heap[0][0] <= offset:
                places.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return places, clusters

    def push(self, places: list[int], clusters: list[int], gaps: list[float]) -> None:
        for place, cluster, gap in zip(places, clusters, gaps):
            heapq.heappush(self.heaps[cluster], (gap, place))

    def stored(self) -> tuple[bytes, bytes, bytes]:
        pairs = [pair for heap in self.heaps for pair in heap]
        return (np.array([p[0] for p in pairs], "<f8").tobytes(), np.array([p[1] for p in pairs], "<i4").tobytes(),
                np.array([len(h) for h in self.heaps], "<i4").tobytes())

    def labels(self, size: int) -> np.ndarray:
        found = np.zeros(size, np.int64)
        for cluster, heap in enumerate(self.heaps):
            found[[place for _, place in heap]] = cluster
        return found


def assigned(chunks: DataFrame, heaps: DataFrame | None, centroids: np.ndarray, offsets: np.ndarray) -> DataFrame:
    """One round: the new heaps of every chunk, and in ``moved`` how sums and counts of the clusters change."""
    (k, length), first = centroids.shape, heaps is None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors = np.frombuffer(row.vectors, "<i4").reshape(-1, length).astype(np.int64)
                moved = np.zeros((k, length + 1), np.int64)
                if first:
                    own, places, before = Heaps(k), list(range(len(vectors))), None
                else:
                    own = Heaps(k, row.gaps, row.places, row.sizes)
                    places, before = own.expired(offsets)
                if places:
                    scanned = vectors[places]
                    squares = np.stack([((scanned - c) ** 2).sum(axis=1) for c in centroids], axis=1)
                    nearest = squares.argmin(axis=1)  # the first of equal ones
                    two = np.partition(squares, 1, axis=1)[:, :2] if k > 1 else np.column_stack([squares, np.full(len(squares), np.inf)])
                    gaps = np.sqrt(two[:, 1]) - np.sqrt(two[:, 0]) + offsets[nearest]
                    own.push(places, nearest.tolist(), gaps.tolist())
                    counted = np.column_stack([scanned, np.ones(len(scanned), np.int64)])
                    np.add.at(moved, nearest, counted)
                    if before is not None:
                        np.subtract.at(moved, before, counted)
                yield pd.DataFrame({"chunk": [row.chunk], **{n: [v] for n, v in zip(("gaps", "places", "sizes"), own.stored())},
                                    "moved": [moved.ravel()]})

    rows = chunks if first else chunks.join(heaps.drop("moved"), "chunk")
    return rows.mapInPandas(run, HEAPS)


def measured(chunks: DataFrame, heaps: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""
    k, length = centroids.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors = np.frombuffer(row.vectors, "<i4").reshape(-1, length).astype(np.int64)
                labels = Heaps(k, row.gaps, row.places, row.sizes).labels(len(vectors))
                yield pd.DataFrame({"vec_id": np.frombuffer(row.ids, "<i8"), "cluster": labels,
                                    "distance": ((vectors - centroids[labels]) ** 2).sum(axis=1)})

    return chunks.join(heaps, "chunk").mapInPandas(run, "vec_id bigint, cluster int, distance bigint")


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every row of ``vec_id`` and ``vector`` after ``rounds`` rounds of k-means.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``, in that order; fewer vectors make fewer clusters.  Each
    round assigns every vector to the nearest centroid, the first of equally
    near ones, and moves every centroid with vectors to the floor of their mean.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``.  Rows with equal ids count as vectors of their own.
    """
    spark = vectors.sparkSession
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(chosen, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid_sha256 string")
    centroids = np.array([r.vector for r in first], dtype=np.int64)
    k, length = centroids.shape
    chunks, heaps = written(chunked(vectors), "vectors"), None
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), chunks.count())
    chunks = bucketed(chunks, ["chunk"], buckets, "vector-chunks")
    sums, offsets = [[0] * (length + 1) for _ in range(k)], np.zeros(k)
    for done in range(rounds + 1):
        heaps = bucketed(assigned(chunks, heaps, centroids, offsets), ["chunk"], buckets, "vector-heaps")
        if done == rounds:
            break
        change = heaps.select(F.posexplode("moved").alias("at", "by")).groupBy("at").agg(F.sum(F.col("by").cast("decimal(38,0)")).alias("by"))
        for at, by in change.collect():
            sums[at // (length + 1)][at % (length + 1)] += int(by)
        moved = np.array([[x // s[-1] for x in s[:-1]] if s[-1] else old for s, old in zip(sums, centroids.tolist())], dtype=np.int64)
        drift = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = np.array([np.delete(drift, i).max(initial=0) for i in range(k)])
        centroids, offsets = moved, offsets + drift + others
    found = written(measured(chunks, heaps, centroids), "vector-clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select("*", own([inertia.get(i, 0) for i in range(k)], "bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), own(digests, "string").alias("centroid_sha256"))
