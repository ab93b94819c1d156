import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from switchboard.llm import simhash
from switchboard.llm.components import connected


def brute_components(prints, radius):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def flipped(value, bits):
    for b in random.sample(range(64), bits):
        value ^= 1 << b
    return value


def test_links_connect_exactly_what_is_within_the_radius(spark):
    random.seed(3)
    prints = {0}
    for _ in range(150):
        seed = random.getrandbits(64)
        prints |= {seed, flipped(seed, 4), flipped(seed, 5), flipped(flipped(seed, 3), 3)}
    hot = random.getrandbits(64)
    prints |= {hot ^ (random.getrandbits(14) << 20) for _ in range(600)}  # many that agree in most bits
    prints = sorted(prints)
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node bigint, fingerprint bigint")
    expected = brute_components(prints, 4)
    for tile, blocks in ((4096, None), (50, None), (4096, 8)):
        found = {r.node: r.component for r in connected(simhash.near_links(table, 4, tile, blocks)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == expected


def test_buckets_stay_small_as_the_corpus_grows():
    for n in (0, 10**5, 10**8, 10**9, 10**10, 10**11):
        blocks = simhash.blocks_for(n, 4)
        assert n / 2 ** (64 * (blocks - 4) // blocks) <= 64
    assert [simhash.blocks_for(n, 4) for n in (10**5, 10**8, 10**9)] == [6, 6, 7]


def test_fingerprints_equal_counted_bits(documents):
    texts = ["A b c d e", "one two", "x", " ".join(f"W{i * i % 97}" for i in range(300)), "é 中 é 中 \u00a0 q"]
    for row in simhash.fingerprints(documents(texts)).collect():
        found = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        found = re.findall(r"[^\x20\x09-\x0D]+", found)
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 4]).encode(), 42) for i in range(max(len(found) - 3, 1))]
        assert row.fingerprint % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_sliced_distances_equal_counted_ones():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 130, dtype=np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, (9, 130)).astype(np.uint64)).sum(axis=0, dtype=np.uint64) * (np.arange(130) % 2).astype(np.uint64)
    for radius in (0, 1, 3, 4, 7):
        near = simhash.unpacked(simhash.within((x ^ y for x, y in zip(simhash.planes(a), simhash.planes(b))), radius))[:130]
        assert (near == (np.bitwise_count(a ^ b) <= radius)).all()


def test_groups_of_documents(documents):
    base = " ".join(f"w{i * i % 1009}" for i in range(900))
    near = base.replace("w1 ", "changed ", 1)
    rows = simhash.near_duplicates(documents([(5, base), (3, near), (9, base.upper()), (2, "other text altogether here"), (7, None), (4, " ")])).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups == {5: 3, 3: 3, 9: 3, 2: 2, 7: 4, 4: 4}
    assert {r.doc_id: r.fingerprint for r in rows}[7] == "0" * 16


def test_odd_texts(documents, odd_texts):
    rows = simhash.near_duplicates(documents(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert {r.component_id for r in rows if r.doc_id in (4, 8)} == {4}
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    links = spark.createDataFrame(chain, "a bigint, b bigint").orderBy(F.rand(2))
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
