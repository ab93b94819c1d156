"""Tables of documents made up for the tests."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, fingerprint int, start string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts, or from pairs of id and text."""
    def make(texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        # The last three columns have the names of results.
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 7, "y") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, long, repeated and otherwise unusual texts, two rows of one id and a null id."""
    long_text = " ".join(f"word{i * i % 977}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (6, long_text), (7, long_text + " end"),
            (8, "one"), (8, "one"), (None, "no id here"), (None, None), ((1 << 60) + 1, "large id"),
            (9, "a b c d e f g h " * 40), (10, "é中\U0001f600 \u0000� <|endoftext|> 　x"), (11, "x" * 50_000)]
