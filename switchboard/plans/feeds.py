"""Feed-level profiles and the volume forecast as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators import profiles
from switchboard.plans import common
from switchboard.sources.tables import Tables


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their day contact rows reach the feeds, per channel."""
    t = Tables(spark, root)
    return profiles.late_arrival_profile(common.feeds(t), t.calendar)


def approx_active_agents(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct agents and exact rows per channel and day."""
    return profiles.approx_active_agents(common.feeds(Tables(spark, root)))


def approx_handle_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile handling time per channel and week."""
    t = Tables(spark, root)
    return profiles.approx_handle_time_quantiles(common.feeds(t, (S.CHAT, S.PHONE)), t.calendar)


def contact_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily contact volume per channel forecast for the month after the calendar."""
    t = Tables(spark, root)
    cutoff = t.calendar.select(F.max("dates")).scalar()
    horizon_end = F.last_day(F.date_add(cutoff, 1))
    return profiles.forecast_daily_volume(profiles.daily_volume(common.feeds(t), t.calendar),
                                          cutoff, horizon_end)
