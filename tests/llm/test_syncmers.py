import re
import struct

import xxhash
from pyspark.sql import functions as F

from switchboard.llm import syncmers


def spark_hash(*values, seed=42):
    """Spark's xxhash64 of strings and longs: each value's hash is the next one's seed."""
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(data, seed=seed % (1 << 64))
    return seed - (1 << 64) if seed >> 63 else seed


def by_hand(text, k, s):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    inner = [spark_hash(*words[i:i + s]) for i in range(len(words) - s + 1)]
    chosen = 0
    for i in range(len(words) - k + 1):
        own = inner[i:i + k - s + 1]
        chosen += min(own) in (own[0], own[-1])
    return chosen


def test_anchors_are_the_words_whose_smallest_run_stands_at_an_edge(documents):
    texts = [" ".join(f"w{i * j % 31}" for i in range(60)) for j in range(1, 12)]
    for k, s in ((4, 2), (5, 2), (5, 3), (3, 1)):
        rows = documents(texts).select("text", F.size(syncmers.anchors(F.col("text"), k, s)).alias("n")).collect()
        if s > 1:
            assert [r.n for r in rows] == [by_hand(r.text, k, s) for r in rows]
        assert all(r.n >= 60 / k - 2 for r in rows)


def test_anchors_do_not_depend_on_what_stands_around(documents):
    passage = " ".join(f"p{i * i % 101}" for i in range(80))
    a, b, alone = (set(r[0]) for r in documents([f"x y z {passage}", f"{passage} q r", passage]).select(
        syncmers.anchors(F.col("text"))).collect())
    assert alone <= a and alone <= b and len(alone) > 20


def test_likeness(documents):
    base = " ".join(f"w{i * i % 1009}" for i in range(900))
    other = " ".join(f"v{i * i % 1013}" for i in range(900))
    half = base[:len(base) // 2] + other[len(other) // 2:]
    prints = [r[0] for r in documents([base, base, half, other, None, ""]).select(syncmers.fingerprint(F.col("text"))).collect()]
    spark_rows = documents(["x"])
    like = lambda i, j: spark_rows.select(syncmers.likeness(
        F.lit(prints[i]).cast("array<bigint>"), F.lit(prints[j]).cast("array<bigint>"))).first()[0]
    assert prints[0] == prints[1] and like(0, 1) == 1
    assert 0.1 < like(0, 2) < 0.6 and like(0, 3) == 0
    assert like(4, 5) == 1 and like(0, 4) == 0


def test_odd_texts(documents, odd_texts):
    rows = documents(odd_texts).select("text", syncmers.as_text(syncmers.fingerprint(F.col("text"))).alias("f")).collect()
    assert len(rows) == len(odd_texts)
    assert all((r.f == "") == (not (r.text or "").strip()) and len(r.f) <= 64 * 8 for r in rows)
    assert documents([]).select(syncmers.fingerprint(F.col("text"))).count() == 0
