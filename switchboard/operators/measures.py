"""KPI measures over the rollups.

A measure is an aggregate under a filter context; here the context is an
explicit ``groupBy``.  All inputs are rollups (already aggregated once), and
every day attribute comes from a broadcast of the bounded calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.durations import mmss_label
from switchboard.functions.formatting import compact_label, safe_ratio, thousands
from switchboard.operators.calendar import day_attributes

GOOD_COLOR = "#03C988"     # badge of a week with more satisfied than dissatisfied contacts
REVIEW_COLOR = "#FFD66B"   # badge of a week that needs review


def in_month(df: DataFrame, calendar: DataFrame, key: str) -> DataFrame:
    """Tag rows with the years and months of the calendar day ``key`` (inner)."""
    return df.join(day_attributes(calendar, "years", "months", key=key), key)


def status_of(yes, no):
    """'Good' when yes > no, 'Review' when yes < no, NULL on a tie."""
    return F.when(yes > no, F.lit("Good")).when(yes < no, F.lit("Review"))


def channel_totals(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total, satisfied and dissatisfied contacts per channel and month; a
    weekly row falls in the month of its last weekday."""
    return (in_month(weekly, calendar, "date_week")
            .groupBy("channel", "years", "months")
            .agg(F.sum("csat").alias("yes"), F.sum("dsat").alias("no"))
            .select("channel", "years", "months", (F.col("yes") + F.col("no")).alias("total"),
                    "yes", "no"))


def channel_yes_rate(weekly: DataFrame) -> DataFrame:
    """Satisfaction rate per channel and work week as a ratio of sums."""
    return (weekly.groupBy("channel", "date_week")
            .agg(F.sum("csat").alias("csat"), F.sum("dsat").alias("dsat"))
            .withColumn("yes_rate", safe_ratio("csat", F.col("csat") + F.col("dsat"))))


def overall_contact_rate(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rated contacts and satisfaction per month over all channels and days."""
    return (in_month(daily, calendar, "date_idx")
            .groupBy("years", "months")
            .agg(F.sum("rates").alias("total_contact"), F.sum("yes_rate").alias("yes"))
            .withColumn("all_rate", safe_ratio("yes", "total_contact")))


def avg_handle_time(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Plain mean of the weekly truncated handling times per channel and month."""
    return (in_month(weekly.filter(F.col("channel").isin("calls", "chats")), calendar, "date_week")
            .groupBy("channel", "years", "months")
            .agg(F.avg("handling_time").alias("aht_seconds"))
            .withColumn("aht_label", mmss_label("aht_seconds")))


def on_time(attendance_type):
    """An attendance type that reads 'on time' in any letter case."""
    return F.lower(attendance_type) == F.lit("on time")


def attendance_rate(week_att: DataFrame) -> DataFrame:
    """Scheduled days and on-time share per work week; absences count in the
    denominator and a week with no on-time row has a NULL share."""
    return (week_att.groupBy("date_week")
            .agg(F.sum("total_attendance").alias("scheduled_days"),
                 F.sum(F.when(on_time(F.col("attendance_type")), F.col("total_attendance")))
                 .alias("on_time_days"))
            .withColumn("on_time_share", safe_ratio("on_time_days", "scheduled_days")))


def qa_summary(week_qa: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quality score, its gap to a perfect score and evaluations per month."""
    return (in_month(week_qa, calendar, "date_week")
            .groupBy("years", "months")
            .agg((F.avg("total_score") / 100).alias("qa_score"),
                 F.count(F.lit(1)).alias("evaluations"))
            .select("years", "months", "qa_score",
                    (F.lit(1.0) - F.coalesce(F.col("qa_score"), F.lit(0.0))).alias("qa_gap"),
                    "evaluations"))


def rating_status(weekly: DataFrame) -> DataFrame:
    """Good/Review badge per channel, week and agent."""
    yes, no = F.col("yes"), F.col("no")
    return (weekly.groupBy("channel", "date_week", "employee_code")
            .agg(F.sum("csat").alias("yes"), F.sum("dsat").alias("no"))
            .withColumn("status", status_of(yes, no))
            .withColumn("color", F.when(yes > no, F.lit(GOOD_COLOR))
                        .when(yes < no, F.lit(REVIEW_COLOR))))


def contacts_by_category(daily: DataFrame, category: DataFrame) -> DataFrame:
    """Rated volume per contact reason with a label such as 'Refunds | 1,234'."""
    names = category.select(F.col("idx").alias("catg_id"), "category_name")
    return (daily.join(names, "catg_id")
            .groupBy("category_name")
            .agg(F.sum("rates").alias("contacts"))
            .withColumn("label", F.concat(F.col("category_name"), F.lit(" | "),
                                          thousands("contacts"))))


def compact_totals(daily: DataFrame) -> DataFrame:
    """Rated totals per department rendered as '12.3 K', '1.2 M' or '1.0 MM'."""
    return (daily.groupBy("department").agg(F.sum("rates").alias("total"))
            .withColumn("label", compact_label("total")))
