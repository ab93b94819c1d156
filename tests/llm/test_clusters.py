import hashlib
import math
import random

import numpy as np
import pytest

from switchboard.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, distance int"


def brute(rows, k=8, rounds=10, seed=3):
    """Plain k-means with whole numbers of any size."""
    rows = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c)) for _, v in rows]
    for _ in range(rounds):
        labels = assign()
        for c in set(labels):
            own = [v for (_, v), at in zip(rows, labels) if at == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    labels = assign()
    found = [(i, c, square(v, centroids[c])) for (i, v), c in zip(rows, labels)]
    total = {c: sum(d for _, at, d in found if at == c) for c in set(labels)}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, total[c], sum(total.values()), digest(c)) for i, c, d in found)


def found(spark, rows, length, **options):
    table = spark.createDataFrame([(i, v, 0, "x", 1) for i, v in rows], SCHEMA)
    return sorted(map(tuple, clusters.clustered(clusters.whole_vectors(table, length), **options).collect()))


@pytest.mark.parametrize("kind", ["spread", "groups", "grid"])
def test_clusters_are_those_of_plain_k_means(spark, kind):
    draw = random.Random(kind)
    middles = [[draw.uniform(-2, 2) for _ in range(4)] for _ in range(6)]
    make = {"spread": lambda: [draw.gauss(0, 1) for _ in range(4)],
            "groups": lambda: [x + draw.gauss(0, 0.3) for x in draw.choice(middles)],
            "grid": lambda: [draw.randint(-2, 2) / 1024 for _ in range(4)]}[kind]  # many ties and equal vectors
    rows = [(i, [float(np.float32(x)) for x in make()]) for i in range(300)]
    assert found(spark, rows, 4) == brute(rows)


def test_few_and_odd_vectors(spark):
    good = [(1, [0.5, -0.5]), (1, [0.5, -0.5]), (2, [3.0, 4.0])]
    odd = [(3, None), (4, []), (5, [1.0]), (6, [1.0, None]), (7, [1.0, float("nan")]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    assert found(spark, good + odd, 2) == brute(good)
    assert found(spark, good[:1], 2, clusters=1) == brute(good[:1], 1)
    assert found(spark, odd, 2) == []


def test_only_vectors_whose_gap_is_used_up_are_compared_again():
    heaps = clusters.Heaps(2)
    heaps.push([0, 1, 2, 3], [0, 0, 1, 1], [5.0, 0.5, 2.0, 9.0])
    again = clusters.Heaps(2, *heaps.stored())
    assert again.labels(4).tolist() == [0, 0, 1, 1]
    assert again.expired(np.array([1.0, 3.0])) == ([1, 2], [0, 1])
    assert again.expired(np.array([1.0, 3.0])) == ([], [])
