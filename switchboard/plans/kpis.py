"""KPI measures and period comparisons as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard import schema as S
from switchboard.operators import calendar as cal
from switchboard.operators import measures, periods
from switchboard.plans import common
from switchboard.sources.tables import Tables

ALL_DEPARTMENTS = ("calls", "chats", "emails")
VOICE_AND_CHAT = (S.PHONE, S.CHAT)


def channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total, satisfied and dissatisfied contacts per channel and month."""
    t = Tables(spark, root)
    return measures.channel_totals(common.weekly(t), t.calendar)


def channel_yes_rate(spark: SparkSession, root: str) -> DataFrame:
    """Satisfaction rate per channel and work week (ratio of sums)."""
    return measures.channel_yes_rate(common.weekly(Tables(spark, root)))


def overall_contact_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rated contacts and overall satisfaction per month, weekends included."""
    t = Tables(spark, root)
    return measures.overall_contact_rate(common.daily(t), t.calendar)


def avg_handle_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean of weekly truncated handling times per voice/chat channel and month."""
    t = Tables(spark, root)
    return measures.avg_handle_time(common.weekly(t, VOICE_AND_CHAT), t.calendar)


def attendance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled days and on-time share per work week."""
    return measures.attendance_rate(common.attendance_weeks(Tables(spark, root)))


def qa_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quality score, gap to perfect and evaluations per month."""
    t = Tables(spark, root)
    return measures.qa_summary(common.qa_weeks(t), t.calendar)


def rating_status(spark: SparkSession, root: str) -> DataFrame:
    """Good/Review badge per channel, week and agent."""
    return measures.rating_status(common.weekly(Tables(spark, root)))


def contacts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rated volume per contact reason with its display label."""
    t = Tables(spark, root)
    return measures.contacts_by_category(common.daily(t), t.category)


def compact_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rated totals per department rendered compactly (K, M, MM)."""
    return measures.compact_totals(common.daily(Tables(spark, root)))


def prior_month_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly satisfaction rate per channel beside the previous month's."""
    t = Tables(spark, root)
    return periods.prior_month_rate(common.weekly(t), t.calendar, ALL_DEPARTMENTS)


def prior_week_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly satisfaction rate per channel beside the previous week's."""
    t = Tables(spark, root)
    return periods.prior_week_rate(common.weekly(t), t.calendar, ALL_DEPARTMENTS)


def period_variance(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of each channel's rated total, with label."""
    t = Tables(spark, root)
    return periods.period_variance(common.weekly(t), t.calendar, ALL_DEPARTMENTS)


def variance_direction(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month trend color of each channel's rated total."""
    t = Tables(spark, root)
    return periods.variance_direction(common.weekly(t), t.calendar, ALL_DEPARTMENTS)


def prior_handle_time(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean handling time per channel beside the previous week's."""
    t = Tables(spark, root)
    return periods.prior_handle_time(common.weekly(t, VOICE_AND_CHAT), t.calendar,
                                     ("calls", "chats"))


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    """Busiest and quietest days of each month by rated volume."""
    t = Tables(spark, root)
    return periods.extreme_days(common.daily(t), t.calendar)


def qa_trailing_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly QA score over the last eight weeks of the work calendar."""
    t = Tables(spark, root)
    work = cal.work_calendar(t.calendar, list(common.feeds(t).values()))
    return periods.qa_trailing_weeks(common.qa_weeks(t), t.calendar, work, 8)


def kpi_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Notification center: five weekly KPIs against their baselines."""
    t = Tables(spark, root)
    return periods.kpi_alerts(common.daily(t), common.qa_weeks(t), t.calendar)
