"""Column functions against plain-Python versions over generated values."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchboard.functions.durations import hhmmss_text, hms_seconds, mmss_label
from switchboard.functions.formatting import compact_label, pct_tenths_label, signed_thousands
from switchboard.functions.text import fold_accents


def _half_away(x: float) -> int:
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


def py_compact(v: int) -> str:
    a = abs(v)
    for unit, suffix in ((10**9, " MM"), (10**6, " M"), (10**3, " K")):
        if a >= unit:
            tenths = (20 * a + unit) // (2 * unit)
            return ("-" if v < 0 else "") + f"{tenths // 10:,}.{tenths % 10}{suffix}"
    return f"{v:,}"


def py_pct(n: int, d: int) -> str | None:
    if d == 0:
        return None
    tenths = (2000 * abs(n) + abs(d)) // (2 * abs(d))
    if tenths == 0:
        return "0%"
    sign = "-" if (n < 0) != (d < 0) else "+"
    return f"{sign}{tenths // 10}.{tenths % 10}%"


def py_hms(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    parts = t.split(":")
    if len(parts) != 3 or not all(1 <= len(p) <= 2 and p.isascii() and p.isdigit() for p in parts):
        return None
    h, m, s = (int(p) for p in parts)
    return h * 3600 + m * 60 + s if m < 60 and s < 60 else None


def _eval(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-(10**13), 10**13), min_size=1, max_size=40))
def test_compact_label(spark, values):
    assert _eval(spark, values, "v bigint", compact_label) == [py_compact(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_pct_label(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(pct_tenths_label("n", "d")).collect()]
    assert got == [py_pct(n, d) for n, d in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=40))
def test_signed_thousands(spark, values):
    want = [("+" if v > 0 else "-" if v < 0 else "") + f"{abs(v):,}" for v in values]
    assert _eval(spark, values, "v bigint", signed_thousands) == want


_HMS_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3}[ \t]?\Z", fullmatch=True),
    st.text(alphabet="0123456789: -na/", max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(_HMS_TEXT, min_size=1, max_size=40))
def test_hms_seconds(spark, values):
    assert _eval(spark, values, "v string", hms_seconds) == [py_hms(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(0, 10**6, allow_nan=False), min_size=1, max_size=40))
def test_mmss_label(spark, values):
    def py(x):
        w = int(math.floor(x + 0.5))
        return f"{w // 60:02d}:{w % 60:02d}"
    assert _eval(spark, values, "v double", mmss_label) == [py(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40))
def test_hhmmss_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    back = [r[0] for r in df.select(hms_seconds(hhmmss_text("v"))).collect()]
    assert back == [v if v < 100 * 3600 else None for v in values]


def test_fold_accents_matches_unicode_decomposition(spark):
    import unicodedata
    # Made-up names for the test.
    names = ["Ínbelito", "Belzúaga", "Urrñaés", "Soldoano de Varñaez", "Çağrı", "Øre", "ǖber", "ß",
             "Сергей", "Νίκος", "Ἀθηνᾶ", "Jose\u0301 Nu\u0301n\u0303ez", "\u05e9\u05c1", "a\u0344b"]
    got = _eval(spark, names, "v string", fold_accents)
    want = ["".join(c for c in unicodedata.normalize("NFD", n) if not unicodedata.combining(c))
            for n in names]
    assert got == want
