"""Dashboard page datasets against their reference SQL."""

import datetime as dt

import pytest

from switchboard import schema as S
from switchboard.operators import reports, rollups
from switchboard.operators.calendar import calendar_dim
from switchboard.plans import pages, reference

PAGE_QUERIES = ["monthly_overview", "contacts_by_weekday", "attendance_mix", "channel_kpi_cards",
                "agent_week_scorecard", "agent_activity", "qa_by_team", "qa_leaderboard",
                "qa_monthly_trend", "phone_agent_weekly_review", "reconcile_daily_weekly",
                "category_mix_by_channel", "attendance_punctuality_trend",
                "agent_tenure_scorecard"]


def test_reconcile_weekly_and_daily_agree(spark, mid_root):
    df = pages.reconcile_daily_weekly(spark, mid_root)
    assert df.filter("NOT matches").count() == 0


def test_a_week_across_months_counts_in_the_month_of_its_last_weekday(spark):
    # Days 1 to 7 are Monday, 2015-03-30, to Sunday; the rollups of this week belong to Friday, in April.
    calendar = calendar_dim(spark, dt.date(2015, 3, 30), dt.date(2015, 4, 5))
    columns = "date_idx bigint, emp_code string, catg_id bigint, aht string, rating int"
    # Made-up contacts: some lack an agent, a reason, a rating or a readable time; day 99 is not in the calendar.
    phone = [(2, "A", 1, "00:05:00", 0), (3, "A", 1, "00:05:01", 1), (3, None, None, "00:01:00", None), (3, None, None, "n/a", 0),
             (6, "A", 1, "00:50:00", 0), (99, "A", 1, "00:50:00", 0)]
    feeds = {S.PHONE: spark.createDataFrame(phone, columns), S.EMAIL: spark.createDataFrame([(5, "B", 2, None, 1)] * 2, columns)}
    qa = rollups.week_qa_score(spark.createDataFrame([(2, "A", 80, 90)], "date_idx bigint, emp_code string, score1 int, score2 int"))
    rows = sorted(tuple(r) for r in reports.monthly_overview_from_feeds(feeds, qa, calendar).collect())
    assert rows == [(2015, 3, 0, 0, 0, None, None, None, None, None, 1.0, 0.85),
                    (2015, 4, 3, 0, 2, 3, 0, 2, 180.0, None, 0.4, None)]
    none = reports.monthly_overview_from_feeds({c: f.limit(0) for c, f in feeds.items()}, qa.limit(0), calendar).collect()
    assert sorted(tuple(r) for r in none) == [(2015, 3, 0, 0, 0) + (None,) * 7, (2015, 4, 0, 0, 0, 0, 0, 0) + (None,) * 4]
