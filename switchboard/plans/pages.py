"""Dashboard page datasets as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard import schema as S
from switchboard.operators import reports, rollups
from switchboard.plans import common
from switchboard.sources.tables import Tables


def monthly_overview(spark: SparkSession, root: str) -> DataFrame:
    """Monthly overview page: volumes with change, handling times, rate, QA."""
    t = Tables(spark, root)
    return reports.monthly_overview_from_feeds(common.feeds(t), common.qa_weeks(t), t.calendar)


def contacts_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Rated contact volume per day of the week."""
    t = Tables(spark, root)
    return reports.contacts_by_weekday(common.daily(t), t.calendar)


def attendance_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each attendance type over the year."""
    return reports.attendance_mix(common.attendance_weeks(Tables(spark, root)))


def channel_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Channel page cards per line of business and week, with last week's values."""
    t = Tables(spark, root)
    return reports.channel_kpi_cards(common.weekly(t), common.attendance_weeks(t),
                                     common.qa_weeks(t), t.agents, t.calendar,
                                     {c.department: c.lob for c in (S.EMAIL, S.CHAT, S.PHONE)})


def agent_week_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Flagship agent scorecard per agent and work week."""
    t = Tables(spark, root)
    return reports.agent_week_scorecard(common.weekly(t), common.attendance_weeks(t),
                                        common.qa_weeks(t))


def agent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Agent page: roster attributes and monthly contact history."""
    t = Tables(spark, root)
    return reports.agent_activity(t.agents, t.account_states, t.calendar,
                                  list(common.feeds(t).values()))


def qa_by_team(spark: SparkSession, root: str) -> DataFrame:
    """QA score per line of business with an all-teams total."""
    t = Tables(spark, root)
    return reports.qa_by_team(common.qa_weeks(t), t.agents)


def qa_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every audited agent ranked by mean QA score."""
    return reports.qa_leaderboard(common.qa_weeks(Tables(spark, root)))


def qa_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly QA score beside the previous month's, with evaluations."""
    t = Tables(spark, root)
    return reports.qa_monthly_trend(common.qa_weeks(t), t.calendar)


def phone_agent_weekly_review(spark: SparkSession, root: str) -> DataFrame:
    """Per phone agent and week: volume, rate, handling time and review status."""
    t = Tables(spark, root)
    return reports.agent_weekly_review(rollups.week_calls(t.wk_phone, t.calendar))


def reconcile_daily_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rated totals checked against the daily summary per channel and week."""
    t = Tables(spark, root)
    return reports.reconcile_daily_weekly(common.weekly(t), common.daily(t), t.calendar)


def category_mix_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Contact-reason share per department and month, with change from the prior month."""
    t = Tables(spark, root)
    return reports.category_mix_by_channel(common.daily(t), t.calendar, t.category)


def attendance_punctuality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time, late and absent days per line of business and hire cohort."""
    t = Tables(spark, root)
    return reports.attendance_punctuality_trend(t.attendances, t.agents, t.calendar)


def agent_tenure_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Contact measures by whole months since the agent's hire day."""
    t = Tables(spark, root)
    return reports.agent_tenure_scorecard(common.weekly(t), t.agents, t.calendar)
