"""Column expressions shared by the operators; all are built-in Spark functions."""

from switchboard.functions.durations import hms_seconds, mmss_label, hhmmss_text
from switchboard.functions.formatting import (
    compact_label, thousands, signed_thousands, pct_tenths_label, safe_ratio)
from switchboard.functions.draws import uniform, randint
from switchboard.functions.text import fold_accents, initial

__all__ = [
    "hms_seconds", "mmss_label", "hhmmss_text", "compact_label", "thousands",
    "signed_thousands", "pct_tenths_label", "safe_ratio", "uniform", "randint",
    "fold_accents", "initial",
]
