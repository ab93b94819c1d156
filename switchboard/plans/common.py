"""Shared inputs of the plans: the feeds keyed by channel and weekly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchboard import schema as S
from switchboard.operators import rollups
from switchboard.sources.tables import Tables


def feeds(t: Tables, channels=S.CHANNELS) -> dict[S.Channel, DataFrame]:
    return {c: t.feed(c) for c in channels}


def daily(t: Tables) -> DataFrame:
    return rollups.daily_summary(feeds(t))


def weekly(t: Tables, channels=S.CHANNELS) -> DataFrame:
    return rollups.weekly_channel_rows(feeds(t, channels), t.calendar)


def attendance_weeks(t: Tables) -> DataFrame:
    return rollups.week_attendance(t.attendances, t.calendar, t.agents)


def qa_weeks(t: Tables) -> DataFrame:
    return rollups.week_qa_score(t.qa_score)
