"""Schedules and simulated activity over the stored roster and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import roster, sampling
from switchboard.sources.tables import Tables

DEFAULT_SEED = 42


def normalize_roster(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, accent-folded names with rebuilt codes and a match flag."""
    return roster.normalize_roster(Tables(spark, root).agents)


def assign_roster(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A roster drawn for the people (distinct trimmed names) of the stored roster."""
    t = Tables(spark, root)
    return sampling.assign_roster(roster.people(t.agents), t.calendar, seed)


def schedule_roster_days(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with each scheduled workday since its hire date."""
    t = Tables(spark, root)
    return sampling.schedule_roster_days(t.agents, t.calendar)


def sample_monthly_absences(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulated attendance with 1-3 absences per agent and month."""
    t = Tables(spark, root)
    return sampling.sample_monthly_absences(t.agents, t.calendar, seed)


def schedule_qa_audits(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One audit per agent and eligible Friday since hire, two random scores."""
    t = Tables(spark, root)
    return sampling.schedule_qa_audits(t.agents, t.calendar, seed)


def expand_daily_contacts(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulated contacts for every present attendance day."""
    return sampling.expand_daily_contacts(Tables(spark, root).attendances, seed)
