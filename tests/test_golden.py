"""A hand-worked case: four agents over two work weeks of March-April 2015.

Week 86 is Mar 23-27 (idx 82-86), idx 87 a Saturday, week 93 is Mar 30 to
Apr 3 (idx 89-93).  Every expected value below was worked out by hand.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.plans import kpis, pages, views
from switchboard.sources.tables import Tables


@pytest.fixture(scope="module")
def golden_root(spark, small_root):
    root = tempfile.mkdtemp(prefix="switchboard-golden-")
    src = Tables(spark, small_root)
    for name in (S.CALENDAR, S.CATEGORY, S.ACCOUNT_STATES):
        src.read(name).write.parquet(os.path.join(root, f"{name}.parquet"))
    ts = dt.datetime(2015, 4, 10)
    # Made-up roster and activity for the test.
    tables = {
        S.AGENTS: ([(1, "Ana", "Bel", "1AB", "Phone", 5, 1), (2, "Cid", "Dor", "2CD", "Email", 5, 1),
                    (3, "Eva", "Fal", "3EF", "Chat", 5, 3), (4, "Gus", "Hoz", "4GH", "Chat", 5, 2)],
                   "idx bigint, first_name string, last_name string, emp_code string, lob string, "
                   "hire_date bigint, acct_status bigint"),
        S.WK_PHONE: ([(1, 82, "1AB", 1, "00:05:00", 0, ts), (2, 83, "1AB", 1, "00:05:01", 0, ts),
                      (3, 84, "1AB", 2, "00:10:00", 1, ts), (4, 87, "1AB", 1, "00:07:00", 0, ts),
                      (5, 90, "1AB", 1, "00:06:00", 0, ts), (6, 93, "1AB", 1, "00:08:00", 1, ts),
                      (7, 93, "1AB", 1, "00:10:01", None, ts)],
                     "contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, aht string, "
                     "rating int, received_at timestamp_ntz"),
        S.WK_EMAIL: ([(11, 82, "2CD", 1, 1, ts), (12, 89, "2CD", 1, 0, ts), (13, 93, "2CD", 1, 0, ts),
                      (14, 93, "2CD", 1, 2, ts)],
                     "contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, rating int, "
                     "received_at timestamp_ntz"),
        S.WK_CHATS: ([(21, 86, "4GH", 3, "00:19:58", 0, ts)],
                     "contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, aht string, "
                     "rating int, received_at timestamp_ntz"),
        S.QA_SCORE: ([(86, "1AB", 76, 77), (86, "2CD", 50, 100), (93, "1AB", 60, 61), (93, "1AB", 70, 70)],
                     "date_idx bigint, emp_code string, score1 bigint, score2 bigint"),
        S.ATTENDANCES: ([(82, "1AB", "Phone", "on time"), (83, "1AB", "Phone", "on time"),
                         (84, "1AB", "Phone", "late"), (85, "1AB", "Phone", "absent"),
                         (86, "1AB", "Phone", "on time"), (87, "1AB", "Phone", "on time")],
                        "date_idx bigint, emp_code string, lob string, attendance_status string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_rollups(spark, golden_root):
    assert rows(views.week_calls(spark, golden_root), *views.week_calls(spark, golden_root).columns) == [
        (86, "1AB", 1, 300, 2, 0), (86, "1AB", 2, 600, 0, 1), (93, "1AB", 1, 480, 1, 1)]
    chats = views.week_chats(spark, golden_root)
    assert rows(chats, *chats.columns) == [(86, "4GH", 3, 1198, 1, 0)]
    emails = views.week_emails(spark, golden_root)
    assert rows(emails, *emails.columns) == [(86, "2CD", 1, 0, 1), (93, "2CD", 1, 2, 0)]
    qa = views.week_qa_score(spark, golden_root)
    assert rows(qa, *qa.columns) == [(86, "1AB", 77), (86, "2CD", 75), (93, "1AB", 131)]
    assert views.daily_summary(spark, golden_root).count() == 10


def test_week_keys_and_work_calendar(spark, golden_root):
    help_rows = {r.idx: r.max_idx_week for r in views.calendar_week_help(spark, golden_root).collect()}
    assert all(help_rows[i] == 93 for i in range(89, 94))
    assert 87 not in help_rows and 88 not in help_rows
    assert all(help_rows[i] == 365 for i in range(362, 366))
    assert [r.idx for r in views.work_calendar(spark, golden_root).orderBy("idx").collect()] == list(range(82, 94))


def test_monthly_measures(spark, golden_root):
    rate = {r.months: (r.yes, r.total_contact) for r in kpis.overall_contact_rate(spark, golden_root).collect()}
    assert rate == {3: (6, 8), 4: (1, 3)}
    totals = {}
    for r in kpis.channel_totals(spark, golden_root).collect():
        totals[r.months] = totals.get(r.months, 0) + r.total
    assert totals == {3: 5, 4: 4}
    aht = {r.date_week: r.aht_seconds for r in kpis.prior_handle_time(spark, golden_root).collect()
           if r.channel == "calls" and r.aht_seconds is not None}
    assert aht == {86: 450.0, 93: 480.0}


def test_attendance_qa_and_status(spark, golden_root):
    att = {r.date_week: r for r in kpis.attendance_rate(spark, golden_root).collect()}
    assert att[86].scheduled_days == 5 and att[86].on_time_share == pytest.approx(0.6)
    qa = {r.months: r for r in kpis.qa_summary(spark, golden_root).collect()}
    assert qa[3].qa_score == pytest.approx(0.76) and qa[3].qa_gap == pytest.approx(0.24)
    assert qa[3].evaluations == 2
    status = {(r.date_week, r.employee_code): r.status for r in kpis.rating_status(spark, golden_root).collect()}
    assert status[(86, "1AB")] == "Good" and status[(93, "1AB")] is None


def test_week_over_week_labels(spark, golden_root):
    pv = {(r.channel, r.date_week): r for r in kpis.period_variance(spark, golden_root).collect()}
    assert pv[("calls", 93)].label == " -1 | -33.3% ▼"
    assert pv[("emails", 93)].label == " +1 | +100.0% ▲"
    assert pv[("chats", 93)].label == " -1 | -100.0% ▼"
    assert pv[("calls", 86)].label is None and pv[("calls", 86)].prior_total == 0


def test_extreme_days(spark, golden_root):
    flags = {r.date_idx: r.flag for r in kpis.extreme_days(spark, golden_root).collect()}
    assert {d for d, f in flags.items() if f == "highest"} == {82, 93}
    assert {d for d, f in flags.items() if f == "lowest"} == {83, 84, 86, 87, 89, 90}


def test_alerts_of_week_93(spark, golden_root):
    week = dt.date(2015, 3, 29)
    alerts = {r.order: r for r in kpis.kpi_alerts(spark, golden_root).filter(F.col("week_start") == week).collect()}
    assert [o for o, r in alerts.items() if r.is_alert] == [2]
    assert alerts[2].value == pytest.approx(0.5) and alerts[2].compare == pytest.approx(2 / 3)
    assert alerts[0].compare is None
    assert alerts[3].value is None


def test_scorecard(spark, golden_root):
    card = {(r.employee_code, r.date_week): r for r in pages.agent_week_scorecard(spark, golden_root).collect()}
    r = card[("1AB", 86)]
    assert (r.total, r.yes, r.no, r.status) == (3, 2, 1, "Good")
    assert r.handling_time == pytest.approx(450.0)
    assert r.qa_score == pytest.approx(0.77)
    assert r.on_time_share == pytest.approx(0.6)
    assert card[("1AB", 93)].qa_score == pytest.approx(1.31)
