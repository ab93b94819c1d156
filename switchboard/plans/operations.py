"""Service, staffing and follow-up reports from the waiting logs, the punch log
and the feeds, as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard import schema as S
from switchboard.operators import periods, queues, trends, workforce
from switchboard.plans import common
from switchboard.sources.tables import Tables


def _queues(t: Tables) -> dict[S.Channel, DataFrame]:
    return {c: t.read(c.queue) for c in S.LIVE_CHANNELS}


def intraday_queue_report(spark: SparkSession, root: str) -> DataFrame:
    """Service level, abandonment, waits and peak queue per channel and half hour."""
    return queues.intraday_report(_queues(Tables(spark, root)))


def resolution_sla_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of calls and chats resolved within 15 minutes per contact reason."""
    t = Tables(spark, root)
    return queues.resolution_sla(_queues(t), common.feeds(t, S.LIVE_CHANNELS), t.category)


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    """Waits of one contact joined into visits, with transfers and total wait."""
    return queues.visits(_queues(Tables(spark, root)))


def staffing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Agents needed per channel, month, weekday and half hour for 80% within 20 seconds."""
    t = Tables(spark, root)
    return queues.staffing_plan(_queues(t), common.feeds(t, S.LIVE_CHANNELS), t.calendar)


def shift_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Late minutes, no-shows and contradicted attendance per agent and month."""
    t = Tables(spark, root)
    return workforce.shift_adherence(t.read(S.SHIFT_PUNCHES), t.attendances, t.calendar)


def agent_risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Agents whose quality score and punctuality both fell, and for how long."""
    t = Tables(spark, root)
    return workforce.risk_alerts(common.qa_weeks(t), common.attendance_weeks(t), t.agents, t.calendar)


def weekly_rate_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Weekly satisfaction rates when the week closed and after late deliveries."""
    t = Tables(spark, root)
    return trends.weekly_rate_restatement(common.feeds(t), t.calendar)


def satisfaction_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What moved the monthly satisfaction rate: other contacts or other ratings."""
    t = Tables(spark, root)
    return trends.satisfaction_change_drivers(common.daily(t), t.calendar)


def unusual_contact_days(spark: SparkSession, root: str) -> DataFrame:
    """Workdays with far more or fewer contacts than normal for weekday and season."""
    t = Tables(spark, root)
    return trends.unusual_days(common.feeds(t), t.calendar)


def kpi_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every KPI card's value beside those of last week and last month."""
    t = Tables(spark, root)
    return periods.kpi_period_comparison(common.weekly(t), common.daily(t), t.calendar, ("calls", "chats", "emails"))
