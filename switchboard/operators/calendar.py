"""Calendar operators: the day dimension, its offsets, cohorts, schedules and
week/month keys.

The calendar has one row per day, so its size is bounded by the date span
(365 rows a year) whatever the volume of the facts; operators here may
broadcast it and may run whole-calendar windows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Spanish initials of the months January..December (Enero, Febrero, ...).
SPANISH_MONTH_INITIALS = "EFMAMJJASOND"


def _whole():
    """A window over the whole (bounded) calendar."""
    return Window.partitionBy()


def calendar_dim(spark: SparkSession, start: _dt.date, end: _dt.date,
                 first_idx: int = 1) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with a dense key.

    Weeks run Sunday to Saturday; ``days_week`` is 1 for Monday and 7 for
    Sunday; ``week_year`` is the ISO week number.
    """
    n = (end - start).days + 1
    days = spark.range(n).select((F.col("id") + first_idx).alias("idx"),
                                 F.date_add(F.lit(start), F.col("id").cast("int")).alias("dates"))
    return calendar_offsets(calendar_attributes(days), keep_all=True)


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Add the day attributes of the calendar to rows with ``idx`` and ``dates``."""
    week_start = F.date_sub(F.col("dates"), F.dayofweek("dates") - 1)
    return days.select(
        F.col("idx").cast("bigint").alias("idx"), "dates",
        F.year("dates").alias("years"),
        F.month("dates").alias("months"),
        F.date_format("dates", "MMM").alias("months_name"),
        F.dayofmonth("dates").alias("days"),
        (F.weekday("dates") + 1).alias("days_week"),
        F.date_format("dates", "EEE").alias("days_name"),
        F.last_day("dates").alias("months_ends"),
        F.quarter("dates").alias("quarters"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        F.when(F.weekday("dates") >= 5, "Weekend").otherwise("Weekday").alias("weeks"),
        F.weekofyear("dates").alias("week_year"),
        F.date_format("dates", "MMM-yy").alias("month_year"),
        F.substring(F.lit(SPANISH_MONTH_INITIALS), F.month("dates"), 1).alias("ini_month"),
    )


def rebuild_calendar(calendar: DataFrame) -> DataFrame:
    """The calendar recomputed from its own first day, last day and first key:
    every day in between, each attribute derived from the date."""
    span = calendar.agg(F.min("dates").alias("_lo"), F.max("dates").alias("_hi"),
                        F.min("idx").alias("_first"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("dates"), "_lo", "_first") \
        .select((F.col("_first") + F.datediff("dates", "_lo")).alias("idx"), "dates")
    return calendar_offsets(calendar_attributes(days), keep_all=True)


def check_calendar_attributes(calendar: DataFrame) -> DataFrame:
    """Stored calendar values that differ from the values derived from the
    date, and days missing from or extra to the span: idx, dates, column,
    stored, expected (as text)."""
    expected = rebuild_calendar(calendar)
    cols = [c for c in expected.columns if c != "dates"]
    e = expected.select("dates", *[F.col(c).alias(f"_e_{c}") for c in cols])
    s = calendar.select("dates", *[F.col(c).alias(f"_s_{c}") for c in cols])
    both = s.join(e, "dates", "full")
    diffs = [F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_e_{c}")),
                    F.struct(F.lit(c).alias("column"), F.col(f"_s_{c}").cast("string").alias("stored"),
                             F.col(f"_e_{c}").cast("string").alias("expected")))
             for c in cols]
    return (both.select(F.coalesce("_s_idx", "_e_idx").alias("idx"), "dates",
                        F.explode(F.array_compact(F.array(*diffs))).alias("_d"))
            .select("idx", "dates", "_d.column", "_d.stored", "_d.expected"))


def calendar_offsets(calendar: DataFrame, keep_all: bool = False) -> DataFrame:
    """Year, month and week distance of each day from the calendar's latest period.

    ``month_offset`` compares month numbers only (the year is ignored) and
    ``week_offset`` is whole weeks between Sunday week starts; on a one-year
    calendar all three are <= 0.
    """
    offsets = [
        (F.col("years") - F.max("years").over(_whole())).cast("int").alias("year_offset"),
        (F.col("months") - F.max("months").over(_whole())).cast("int").alias("month_offset"),
        (F.datediff(F.col("week_start"), F.max("week_start").over(_whole())) / 7)
        .cast("int").alias("week_offset"),
    ]
    if keep_all:
        base = calendar.drop("year_offset", "month_offset", "week_offset")
        return base.select("*", *offsets)
    return calendar.select(F.col("idx").cast("bigint").alias("idx"), *offsets)


def hire_cohort_dates(calendar: DataFrame, months=(1, 4, 7, 10)) -> DataFrame:
    """The first Monday outside ISO week 1 of each listed month, per year."""
    return (calendar
            .filter(F.col("months").isin(list(months)) & (F.col("days_week") == 1)
                    & (F.col("week_year") > 1))
            .groupBy("years", "months")
            .agg(F.min("idx").cast("bigint").alias("hire_idx")))


def eligible_days(calendar: DataFrame, weekdays=(1, 2, 3, 4, 5)) -> DataFrame:
    """Scheduled days: the listed weekdays in full weeks of the year, outside
    ISO week 1 and the last two ISO weeks of the calendar."""
    max_week = F.max("week_year").over(_whole())
    return (calendar
            .select("*", max_week.alias("_max_week"))
            .filter(F.col("days_week").isin(list(weekdays))
                    & (F.col("week_year") != 1)
                    & (F.col("week_year") < F.col("_max_week") - 1)
                    & (F.year("week_start") >= F.col("years"))
                    & (F.year("week_end") <= F.col("years")))
            .drop("_max_week"))


def calendar_week_help(calendar: DataFrame) -> DataFrame:
    """Monday-Friday days with the key of their work week: the index of the
    week's last weekday (Friday, or earlier when the calendar ends midweek).

    Weekends are filtered out before the window, so they never become a key.
    The calendar is bounded (one row per day), so it is gathered into one
    partition and the window needs no shuffle.
    """
    weekdays = calendar.filter(F.col("days_week") < 6).select("idx", "week_start").coalesce(1)
    return weekdays.select(
        F.col("idx").cast("bigint").alias("idx"), "week_start",
        F.max("idx").over(Window.partitionBy("week_start")).cast("bigint").alias("max_idx_week"))


def week_keys(calendar: DataFrame) -> DataFrame:
    """Broadcastable map ``date_idx -> date_week`` (plus the week start)."""
    return F.broadcast(calendar_week_help(calendar).select(
        F.col("idx").alias("date_idx"), F.col("max_idx_week").alias("date_week"), "week_start"))


def day_attributes(calendar: DataFrame, *columns: str, key: str = "date_idx") -> DataFrame:
    """Broadcastable map from a calendar idx (renamed ``key``) to day attributes."""
    return F.broadcast(calendar.select(F.col("idx").cast("bigint").alias(key), *columns))


def month_key(years: Column, months: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return (years * 12 + months - 1).cast("int")


def month_spine(calendar: DataFrame) -> DataFrame:
    """Every year-month of the calendar with its sequential key."""
    return (calendar.select("years", "months").distinct()
            .select("years", "months",
                    month_key(F.col("years"), F.col("months")).alias("month_key")))


def week_spine(calendar: DataFrame) -> DataFrame:
    """Every calendar week (Sunday ``week_start``) that has a Monday-Friday day,
    keyed by ``date_week``, with the key of the week before
    (``prior_date_week``, NULL for the calendar's first week)."""
    weeks = (calendar.filter(F.col("days_week") < 6)
             .groupBy("week_start")
             .agg(F.max("idx").cast("bigint").alias("date_week")))
    prior = weeks.select(F.col("week_start").alias("_pws"),
                         F.col("date_week").alias("prior_date_week"))
    return (weeks.join(prior, F.date_sub(weeks["week_start"], 7) == prior["_pws"], "left")
            .drop("_pws"))


def work_calendar(calendar: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """The calendar trimmed to the first through last day with any contact.

    The span's bounds are scalar subqueries (Spark merges the min and the max
    into one aggregate over the feeds), so the calendar is filtered by a range
    and never joined to fact rows.
    """
    dates = None
    for feed in feeds:
        part = feed.select("date_idx")
        dates = part if dates is None else dates.unionAll(part)
    lo = dates.select(F.min("date_idx")).scalar()
    hi = dates.select(F.max("date_idx")).scalar()
    return (calendar.filter((F.col("idx") >= lo) & (F.col("idx") <= hi))
            .select(F.col("idx").cast("bigint").alias("idx"), "dates", "months",
                    "months_name", "days", "days_week", "days_name", "week_start"))
