import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchboard.llm import chunks


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(words))


def test_cuts_come_back_after_an_insertion():
    text = prose(2000, 1)
    ends = lambda t: set((len(t) - chunks.cuts(np.frombuffer(t.encode("utf-32-le"), dtype="<u4"))).tolist())
    one, other = ends(text), ends("something new " + text)
    assert len(one) > 100 and len(one - other) <= 1


@pytest.mark.parametrize("text", ["", "a", "a" * 5000, "ab " * 3000, "中文" * 900, prose(400, 9)])
def test_chunks_cover_a_text_without_overlap(documents, text):
    rows = sorted(chunks.chunks(documents([text])).select("start", "end", "first_word", "last_word").collect())
    assert [r.start for r in rows] == [0, *(r.end for r in rows[:-1])][:len(rows)]
    assert (rows[-1].end if rows else 0) == len(text) and all(r.end - r.start <= 272 for r in rows)
    assert [r.first_word for r in rows] == [0, *(r.last_word for r in rows[:-1])][:len(rows)]
    assert (rows[-1].last_word if rows else 0) >= len(text.split())


def test_shared_passages_are_found_where_they_come_again(documents):
    passages = [prose(51, 100 + i) for i in range(60)]
    texts = [(i, f"{prose(40, i)} {p} {prose(40, 1000 + i)}") for i, p in enumerate(passages)]
    texts += [(100 + i, f"{prose(7 * i + 3, 2000 + i)} {p} {prose(30, 3000 + i)}") for i, p in enumerate(passages)]
    texts += [(200 + i, prose(300, 4000 + i)) for i in range(60)]
    rows = chunks.repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in rows} == set(range(100, 160))
    for r in rows:
        assert r.first_doc_id == r.doc_id - 100
        found = dict(texts)[r.doc_id][r.start:r.end]
        assert found in f" {passages[r.first_doc_id]} " and len(found.split()) >= 15
        assert dict(texts)[r.first_doc_id][r.first_start:].startswith(found)


def test_passages_are_cut_out(documents):
    shared = prose(200, 1)
    docs = documents([(1, f"{prose(50, 2)} {shared}"), (2, f"{prose(50, 3)} {shared} {prose(50, 4)}"), (3, None), (4, prose(60, 5))])
    before = {r.doc_id: r.text for r in docs.collect()}
    kept = chunks.without(docs, chunks.repeated_passages(docs))
    after = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns
    assert all(after[i] == before[i] for i in (1, 3, 4))
    assert after[2].startswith(prose(50, 3)[:250]) and after[2].endswith(prose(50, 4)[-250:])
    assert len(after[2].split()) < 125


def test_repeated_rows_and_odd_texts(documents, odd_texts):
    shared = prose(100, 1)
    docs = documents([*odd_texts, (20, shared), (21, shared), (21, shared), (None, shared)])
    found = chunks.repeated_passages(docs)
    again = found.where("doc_id = 21").collect()
    assert len(again) == 1 and again[0].n_words >= 85
    assert chunks.without(docs, found).count() == len(odd_texts) + 4
    assert chunks.repeated_passages(documents([])).count() == 0
    assert chunks.without(docs, found).where(F.col("text").isNull()).count() == 2


def longest_shared(text, start, end, earlier):
    """How many characters of a span, from its start on, stand together in an earlier text."""
    return next((n for n in range(end - start, 0, -1) if any(text[start:start + n] in e for e in earlier)), 0)


def test_passages_stood_together_in_an_earlier_text(documents):
    """Texts made up of common phrases, some long: nothing is reported that no earlier text has as a whole."""
    draw = random.Random(8)
    phrases = [prose(n, 500 + n) for n in (5, 8, 11, 12, 12, 13, 40, 60)]
    texts = [(i, " ".join(draw.choice(phrases) if draw.random() < 0.7 else prose(6, 9000 + 50 * i + j) for j in range(12))) for i in range(60)]
    rows = chunks.repeated_passages(documents(texts)).collect()
    assert rows
    for r in rows:
        text, earlier = dict(texts)[r.doc_id], [t for i, t in texts if i < r.doc_id]
        if r.first_doc_id < r.doc_id:
            assert longest_shared(text, r.start, r.end, earlier) == r.end - r.start
        assert dict(texts)[r.first_doc_id][r.first_start:].startswith(text[r.start:r.end])


def test_windows_of_one_text_are_no_passage(documents):
    words = prose(600, 3).split()
    windows = [(i, " ".join(words[11 * i:11 * i + 12])) for i in range(54)]
    assert chunks.repeated_passages(documents([*windows, (99, " ".join(words))])).count() == 0


def test_equal_texts_without_blanks_are_a_passage(documents):
    draw = random.Random(5)
    text = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(2000))
    (row,) = chunks.repeated_passages(documents([(1, text), (2, text), (3, text[::-1])])).collect()
    assert (row.doc_id, row.first_doc_id) == (2, 1) and row.end - row.start > 1900
