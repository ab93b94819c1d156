"""The eight reporting views and the calendar queries, as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators import calendar as cal
from switchboard.operators import contacts, rollups
from switchboard.plans import common
from switchboard.sources.tables import Tables


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Satisfaction counts per department, day and contact reason."""
    return common.daily(Tables(spark, root))


def calendar_week_help(spark: SparkSession, root: str) -> DataFrame:
    """Monday-Friday days mapped to the index of their week's last weekday."""
    return cal.calendar_week_help(Tables(spark, root).calendar)


def week_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Days per work week, agent and attendance status for rostered agents."""
    return common.attendance_weeks(Tables(spark, root))


def week_calls(spark: SparkSession, root: str) -> DataFrame:
    """Weekly phone rollup per agent and contact reason."""
    t = Tables(spark, root)
    return rollups.week_calls(t.wk_phone, t.calendar)


def week_chats(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chat rollup per agent and contact reason."""
    t = Tables(spark, root)
    return rollups.week_chats(t.wk_chats, t.calendar)


def week_emails(spark: SparkSession, root: str) -> DataFrame:
    """Weekly email rollup per agent and contact reason."""
    t = Tables(spark, root)
    return rollups.week_emails(t.wk_email, t.calendar)


def week_qa_score(spark: SparkSession, root: str) -> DataFrame:
    """Quality score per agent and audit day."""
    return common.qa_weeks(Tables(spark, root))


def work_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar trimmed to the span of days with contacts."""
    t = Tables(spark, root)
    return cal.work_calendar(t.calendar, list(common.feeds(t).values()))


def calendar_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and week distance of each day from the latest period."""
    return cal.calendar_offsets(Tables(spark, root).calendar)


def hire_cohort_dates(spark: SparkSession, root: str) -> DataFrame:
    """First Monday outside ISO week 1 of January, April, July and October."""
    return cal.hire_cohort_dates(Tables(spark, root).calendar)


def eligible_workdays(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled workdays: Monday-Friday of the full weeks of the year."""
    days = cal.eligible_days(Tables(spark, root).calendar, (1, 2, 3, 4, 5))
    return days.select(F.col("idx").cast("bigint").alias("idx"), "dates", "years", "months")


def audit_fridays(spark: SparkSession, root: str) -> DataFrame:
    """Quality-audit days: Fridays under the scheduled-workday week rules."""
    days = cal.eligible_days(Tables(spark, root).calendar, (5,))
    return days.select(F.col("idx").cast("bigint").alias("idx"), "dates")


def conform_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds as one typed contact table, handling time in seconds."""
    return contacts.conform_contacts(common.feeds(Tables(spark, root)))


def check_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar values that disagree with the values derived from each date."""
    return cal.check_calendar_attributes(Tables(spark, root).calendar)
