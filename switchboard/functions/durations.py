"""Handling-time text <-> whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# h:m:s with one or two digits each, surrounding white space allowed.
HMS_PATTERN = r"^\s*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\s*$"
# The white space characters of ``\s``.
_BLANKS = " \t\n\r\f\u000b"
_TRIMMED_HMS = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def hms_seconds(text: Column | str) -> Column:
    """Seconds of an ``h:m:s`` text (minutes and seconds below 60), else NULL.

    '00:07:05', '0:07:05' and '00:7:5' all give 425; '', 'n/a' and
    '1899-12-30 00:08:10' give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.btrim(text, F.lit(_BLANKS))
    # One pattern check; the fields are then cut without regular expressions.
    hours = F.substring_index(t, ":", 1).try_cast("bigint")
    minutes = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("bigint")
    seconds = F.substring_index(t, ":", -1).try_cast("bigint")
    return (F.when(t.rlike(_TRIMMED_HMS) & (minutes < 60) & (seconds < 60),
                   hours * 3600 + minutes * 60 + seconds)
            .cast("bigint"))


def mmss_label(seconds: Column | str) -> Column:
    """Render seconds rounded to the nearest second (halves up) as ``MM:SS``."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    whole = F.floor(seconds + F.lit(0.5)).cast("bigint")
    return F.when(seconds.isNotNull(),
                  F.format_string("%02d:%02d", F.floor(whole / 60).cast("bigint"),
                                  F.pmod(whole, F.lit(60))))


def hhmmss_text(seconds: Column | str) -> Column:
    """Render whole seconds as zero-padded ``HH:MM:SS``; NULL stays NULL."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(seconds.isNotNull(),
                  F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600).cast("bigint"),
                                  F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("bigint"),
                                  F.pmod(seconds, F.lit(60))))


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one TIMESTAMP_NTZ column to another, fractions kept.

    Both are wall-clock times, so the session's time zone plays no part.
    """
    return F.expr(f"cast(cast({end} - {start} as interval second) as decimal(18, 6))")
