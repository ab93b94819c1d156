import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from switchboard.llm import bpe

PATH = bpe.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    made = Tokenizer.from_file(PATH)
    made.no_truncation()
    made.no_padding()
    return made


def ids_of(text):
    return np.frombuffer(bpe.loaded(PATH).encode(text), dtype="<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  \n\t'sstabcde1239　é")), max_size=60))
def test_any_text_is_encoded_as_the_library_does(text):
    found = Tokenizer_of().encode(text, add_special_tokens=False).ids
    assert ids_of(text) == found
    assert bpe.loaded(PATH).decode(np.array(found, dtype="<u4").tobytes()) == Tokenizer_of().decode(found, skip_special_tokens=False)


def Tokenizer_of(made=[]):
    if not made:
        made.append(Tokenizer.from_file(PATH))
    return made[0]


def test_parts_of_words_and_special_tokens(library):
    random.seed(5)
    tokens = [t.replace("Ġ", " ") for t in library.get_vocab()]
    texts = ["".join(random.choices(tokens, k=40)) for _ in range(300)]
    texts += ["a<|endoftext|>b <|endoftext|>", "aaaa" * 500, " " * 99 + "x", "it's we'll I'D", "\r\n\r\n a  b"]
    together = bpe.ByteBpe(PATH).encode_all(texts, together=700)
    for text, ids, expected in zip(texts, together, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids_of(text) == np.frombuffer(ids, dtype="<u4").tolist() == expected.ids


def test_small_memory_and_made_up_words(library):
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("aeioułéstrn中\n.,$1'", k=draw.randint(1, 70))) for _ in range(200)) for _ in range(20)]
    small = bpe.ByteBpe(PATH, remembered=100)
    for ids, expected in zip(small.encode_all(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected.ids


def test_partial_characters_decode_like_the_library(library):
    for ids in ([158], [158, 220, 158], [50256, 447], [12520, 97]):
        assert bpe.loaded(PATH).decode(np.array(ids, dtype="<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_round_trips(documents, odd_texts, library):
    rows = bpe.round_trips(documents(odd_texts), PATH).collect()
    expected = []
    for doc_id, text in odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert bpe.round_trips(documents([]), PATH).count() == 0


def test_vocabulary_comes_from_the_environment():
    assert os.path.dirname(PATH) == os.environ["TOKENIZER_DIR"].rstrip("/")
