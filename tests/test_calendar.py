"""Calendar derivations: the stored calendar rebuilt from its dates."""

import datetime as dt

from pyspark.sql import functions as F

from switchboard.operators import calendar as cal
from switchboard.plans import views
from switchboard.sources.tables import Tables
from tests.helpers import normalized


def test_calendar_dim_equals_stored_calendar(spark, small_root):
    stored = Tables(spark, small_root).calendar
    built = cal.calendar_dim(spark, dt.date(2015, 1, 1), dt.date(2015, 12, 31))
    assert normalized(built.select(*stored.columns).collect()) == normalized(stored.collect())


def test_stored_calendar_has_no_attribute_errors(spark, small_root):
    assert views.check_calendar_attributes(spark, small_root).count() == 0


def test_planted_calendar_errors_are_reported(spark, small_root):
    stored = Tables(spark, small_root).calendar
    # A made-up wrong weekday on idx 10 and a missing day (idx 20).
    broken = (stored.filter(F.col("idx") != 20)
              .withColumn("days_week", F.when(F.col("idx") == 10, 7).otherwise(F.col("days_week"))))
    rows = {(r.idx, r.column) for r in cal.check_calendar_attributes(broken).collect()}
    assert (10, "days_week") in rows
    assert (20, "idx") in rows
    assert all(i in (10, 20) for i, _ in rows)


def test_hire_cohorts_and_schedules_of_2015(spark, small_root):
    assert sorted(r.hire_idx for r in views.hire_cohort_dates(spark, small_root).collect()) == [5, 96, 187, 278]
    assert views.eligible_workdays(spark, small_root).count() == 250
    assert views.audit_fridays(spark, small_root).count() == 50
