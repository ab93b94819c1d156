"""Dashboard number formats, computed with exact integer arithmetic.

Rounding is half away from zero everywhere, the convention of the report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(_c(numerator).cast("double"), F.nullif(_c(denominator), F.lit(0)))


def thousands(value: Column | str) -> Column:
    """An integer with comma thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(_c(value).cast("bigint"), 0)


def signed_thousands(value: Column | str) -> Column:
    """Like :func:`thousands` with an explicit sign: '+1,234', '-1', '0'."""
    value = _c(value)
    return F.concat(F.when(value > 0, F.lit("+")).when(value < 0, F.lit("-")).otherwise(F.lit("")),
                    thousands(F.abs(value)))


def pct_tenths_label(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a signed percentage with one decimal.

    Both are integers; the tenths of a percent are rounded half away from zero
    as ``(2000 |n| + |d|) div (2 |d|)``.  A value that rounds to zero prints
    '0%'.  NULL when the denominator is zero or NULL.
    """
    n, d = _c(numerator).cast("bigint"), _c(denominator).cast("bigint")
    tenths = F.floor((F.abs(n) * 2000 + F.abs(d)) / (F.abs(d) * 2)).cast("bigint")
    negative = (n < 0) != (d < 0)
    sign = F.when(negative, F.lit("-")).otherwise(F.lit("+"))
    body = F.concat(F.floor(tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    F.pmod(tenths, F.lit(10)).cast("string"), F.lit("%"))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("string")) \
        .when(tenths == 0, F.lit("0%")) \
        .otherwise(F.concat(sign, body))


def compact_label(value: Column | str) -> Column:
    """A total scaled to thousands (' K'), millions (' M') or billions (' MM').

    One decimal, rounded half away from zero, with comma thousands in the
    integer part: '1,234.6 MM', '12.3 K'; below a thousand the whole number.
    """
    v = _c(value).cast("bigint")
    a = F.abs(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))

    def scaled(unit: int, suffix: str) -> Column:
        tenths = F.floor((a * 20 + F.lit(unit)) / F.lit(2 * unit)).cast("bigint")
        return F.concat(sign, thousands(F.floor(tenths / 10)), F.lit("."),
                        F.pmod(tenths, F.lit(10)).cast("string"), F.lit(suffix))

    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(a >= 1_000_000_000, scaled(1_000_000_000, " MM"))
            .when(a >= 1_000_000, scaled(1_000_000, " M"))
            .when(a >= 1_000, scaled(1_000, " K"))
            .otherwise(thousands(v)))
