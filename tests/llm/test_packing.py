from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from switchboard.llm import bpe, packing

PATH = bpe.default_vocabulary()


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=20))
def test_plans_use_every_piece_once_and_leave_no_two_sequences_that_fit_together(counts):
    made = packing.plan(counts, 40)
    used = Counter()
    for lengths, times in made:
        assert sum(lengths) <= 40 and times > 0
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)
    loads = sorted(sum(lengths) for lengths, times in made for _ in range(min(times, 2)))
    assert len(loads) < 2 or loads[0] + loads[1] > 40


def test_exact_complements_are_found():
    made = packing.plan({70: 3, 30: 2, 20: 1, 10: 1, 60: 1, 15: 2}, 100)
    assert sorted((sorted(x), n) for x, n in made if sum(x) == 100) == [([10, 20, 70], 1), ([30, 70], 2)]
    assert packing.complement(np.bincount([5, 5, 7], minlength=20), 17) == (7, 5, 5)
    assert packing.complement(np.bincount([5, 7], minlength=20), 10) is None


@pytest.mark.parametrize("text", [None, "", " " * 2_000_000, "x" * 9999, "a<|endoftext|> b", "é中 it's  \n 12"])
def test_both_encoders_agree(text):
    assert packing.encode(text, PATH) == bpe.loaded(PATH).encode(text)


def placed_rows(docs, capacity):
    whole = packing.pieces(docs, PATH, capacity)
    return packing.pack(whole, capacity, together=3)


def test_documents_are_whole_and_sequences_have_no_gaps(documents, odd_texts):
    rows = placed_rows(documents([x for x in odd_texts if x[0] != 8] + [(100 + i, "word " * (i % 9)) for i in range(60)]), 64).collect()
    texts = {i: t for i, t in odd_texts} | {100 + i: "word " * (i % 9) for i in range(60)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id is not None:
            by_doc.setdefault(r.doc_id, []).append(r)
    for doc_id, own in by_doc.items():
        own.sort(key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == bpe.loaded(PATH).encode(texts[doc_id]) + bytes(4)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 64 + 2


def test_sequences_hold_the_ids_of_their_pieces(documents):
    placed = placed_rows(documents(["a b c", "d e", "f", None] * 5), 8)
    parts = {(r.sequence_id, r.offset): r.ids for r in placed.collect()}
    for r in packing.sequences(placed).collect():
        assert r.ids == b"".join(parts[key] for key in sorted(parts) if key[0] == r.sequence_id)


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_with_little_or_nothing(documents, texts):
    rows = packing.packed_documents(documents(texts), PATH).collect()
    assert [(r.length, r.offset) for r in rows] == [(1, 0)] * len(texts)
