from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from switchboard.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of some nodes, and for each the siblings on its way up."""
    way = [[] for _ in nodes]
    places, level = list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for i, at in enumerate(places):
            way[i] += [x for j, x in enumerate(runs[at // 3]) if j != at % 3]
            places[i] = at // 3
        level = [digest(*run) for run in runs]
    return level[0], way


def brute(rows):
    """doc_id, leaf, root of its source, root, digest of the siblings."""
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = sorted(((s is not None, (s or "").encode()), (i is not None, i or 0), digest(text(i), text(s), text(t)), i) for i, s, t in rows)
    trees = {}
    for source, _, leaf, i in leaves:
        trees.setdefault(source, []).append((i, leaf))
    tops = {s: climb([leaf for _, leaf in tree]) for s, tree in trees.items()}
    root, upper = climb([tops[s][0] for s in trees])
    return sorted((str(i), leaf, tops[s][0], root, digest(*way, *above))
                  for (s, tree), above in zip(trees.items(), upper) for (i, leaf), way in zip(tree, tops[s][1]))


def made(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, source string, text string, root string, path int")
    leaves = docs.select("doc_id", "source", manifest.leaf(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"))
    return manifest.manifest(leaves, "source", ["doc_id"])


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 4, 9, 10], [243, 244, 1], [1, 800], [1] * 250 + [30]])
def test_proofs_are_those_of_a_plain_tree(spark, sizes):
    rows = [(at * 1000 + i, None if at == 1 else f"src{at}é", f"text {i}\n") for at, n in enumerate(sizes) for i in range(n)]
    known = made(spark, rows[::-1])
    proved = manifest.proofs(known, known.leaves)
    found = proved.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof"),
                          manifest.folded(F.col("leaf"), F.col("path")).alias("folded"), manifest.folded(F.lit("0" * 64), F.col("path")).alias("other")).collect()
    assert sorted(tuple(r)[:5] for r in found) == brute(rows)
    assert all(r.folded == r.root != r.other for r in found)


def test_single_requests(spark):
    known = made(spark, [(i, "a" if i % 5 else "b", None) for i in range(700)])
    found = manifest.proofs(known, known.leaves.where("doc_id in (0, 333, 699)")).collect()
    assert sorted(r.doc_id for r in found) == [0, 333, 699]


def test_repeated_and_odd_rows(spark):
    rows = [(1, "a", "same")] * 600 + [(None, "a", None), (None, None, ""), (2, "", "é"), (2, "-", None), (2, "-", "-")]
    known = made(spark, rows)
    proved = manifest.proofs(known, known.leaves).withColumn("proof", manifest.proof_digest(F.col("path")))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in proved.collect()) == brute(rows)
    empty = made(spark, [])
    assert manifest.proofs(empty, empty.leaves).count() == 0
