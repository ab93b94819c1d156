import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchboard.llm import quality

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, seen, lines = Counter(windows), set(), 0
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def labels_of(spark, good):
    return spark.createDataFrame([(i, 1) for i in good] + [(None, 1)], "doc_id bigint, quality int")


def test_measures_equal_counting_by_hand(spark, documents, odd_texts):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a ", "b ", "c#", "\n", "dd\t", "é\x0b", "a b a b ", "x y z u v w q r "]) for _ in range(draw.randint(0, 120)))
             for _ in range(150)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [x for x in odd_texts if x[0] != 8]
    found = quality.rated(documents(rows), labels_of(spark, [5])).select("doc_id", *MEASURES).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: by_hand(t) for i, t in rows}


def test_text_like_the_trusted_documents_is_kept(spark, documents):
    draw = random.Random(7)
    good, junk = [f"fine{i}" for i in range(300)], [f"junk{i}" for i in range(300)]
    made = lambda words, n: " ".join(draw.choices(words, k=n))
    docs = documents([made(good, n) for n in (30, 300, 3000) * 20] + [made(junk, n) for n in (30, 300, 3000) * 20])
    rows = {r.doc_id: r for r in quality.rated(docs, labels_of(spark, range(0, 30))).collect()}
    assert all(rows[i].kept == (i < 60) for i in rows)
    by_length = [sum(rows[i].log_ratio for i in range(k, 60, 3)) / 20 for k in (0, 1, 2)]
    assert by_length[2] == pytest.approx(by_length[1], abs=0.15)


def test_nothing_trusted_and_nothing_at_all(spark, documents, odd_texts):
    found = quality.rated(documents(odd_texts), labels_of(spark, []))
    assert found.where("log_ratio != 0").count() == 0 and found.count() == len(odd_texts)
    assert found.where(F.col("kept") & F.col("base_failed")).count() == 0
    assert quality.rated(documents([]), labels_of(spark, [1])).count() == 0
