"""Roster normalization: trimmed, accent-folded names and rebuilt codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.text import fold_accents, initial

_EDGE_SPACE = r"^[\s ]+|[\s ]+$"


def strip_blanks(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normalize_roster(agents: DataFrame) -> DataFrame:
    """Names trimmed and accent-folded; ``code`` rebuilt as idx plus both
    initials; ``matches`` tells whether the stored emp_code agrees."""
    first = fold_accents(strip_blanks("first_name"))
    last = fold_accents(strip_blanks("last_name"))
    out = agents.select(F.col("idx").cast("bigint").alias("idx"), first.alias("first_name"),
                        last.alias("last_name"), "emp_code")
    code = F.concat(F.col("idx").cast("string"), initial("first_name"), initial("last_name"))
    return out.select("idx", "first_name", "last_name", code.alias("code"),
                      F.coalesce(code == F.col("emp_code"), F.lit(False)).alias("matches"))


def people(agents: DataFrame) -> DataFrame:
    """The distinct trimmed (first_name, last_name) pairs of a roster."""
    return agents.select(strip_blanks("first_name").alias("first_name"),
                         strip_blanks("last_name").alias("last_name")).distinct()
