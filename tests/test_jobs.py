"""Jobs that write: reported counts against reference SQL, round trips of the
written files, and the all-or-nothing behavior of key changes."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators import loading
from switchboard.plans import jobs, kpis, pages, reference, views
from switchboard.sources import csv as csvio
from switchboard.sources.snapshots import SnapshotStore
from switchboard.sources.tables import Tables
from tests.helpers import normalized


def _out(prefix):
    return tempfile.mkdtemp(prefix=f"switchboard-{prefix}-")


def test_publish_rollups_writes_the_views(spark, odd_root):
    out = _out("views")
    report = {r.view: r.row_count for r in jobs.publish_rollups(spark, odd_root, out).collect()}
    store = SnapshotStore(spark, out)
    assert len(report) == 8
    for name, count in report.items():
        expected = getattr(views, name)(spark, odd_root)
        written = store.read(name)
        assert written.count() == count == expected.count()
        assert normalized(written.select(*expected.columns).collect()) == normalized(expected.collect())


def test_publish_replaces_views_as_a_whole(spark, small_root, odd_root):
    out = _out("views2")
    jobs.publish_rollups(spark, small_root, out)
    first = SnapshotStore(spark, out).latest()
    jobs.publish_rollups(spark, odd_root, out)
    store = SnapshotStore(spark, out)
    assert store.latest() != first
    assert store.read("daily_summary").count() == views.daily_summary(spark, odd_root).count()


def test_export_round_trip(spark, odd_root):
    out = _out("csv")
    report = {r.file: r for r in jobs.export_tables_csv(spark, odd_root, out).collect()}
    t = Tables(spark, odd_root)
    for spec in csvio.CSV_FILES:
        row = report[spec.file]
        assert row.header == ",".join(spec.header)
        assert row.data_rows == t.read(spec.table).count()
        back = csvio.read_csv(spark, os.path.join(out, spec.file), spec)
        src = t.read(spec.table).select(*spec.columns)
        if "aht" in spec.columns:
            from switchboard.functions.durations import hms_seconds
            src = src.withColumn("aht", hms_seconds("aht"))
        assert normalized(back.collect()) == normalized(src.collect())
    for name in ("categories.csv", "accts.csv"):
        part = sorted(f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv"))[0]
        with open(os.path.join(out, name, part), "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    part = sorted(f for f in os.listdir(os.path.join(out, "agents.csv")) if f.endswith(".csv"))[0]
    with open(os.path.join(out, "agents.csv", part), "rb") as fh:
        assert fh.read(3) != b"\xef\xbb\xbf"


def _copy_root(spark, src, dst, drop_mondays):
    """Write the tables of ``src`` to ``dst``; optionally drop audits and
    contacts on Mondays so that a Monday renumbering is allowed."""
    t = Tables(spark, src)
    mondays = t.calendar.filter("days_week = 1").select(F.col("idx").alias("date_idx"))
    for name in S.TABLES:
        df = t.read(name)
        if drop_mondays and name in (S.QA_SCORE, S.WK_CHATS, S.WK_PHONE, S.WK_EMAIL):
            df = df.join(mondays, "date_idx", "left_anti")
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_cascade_applies_when_nothing_restricts(spark, small_root):
    root = _out("cascade-root")
    _copy_root(spark, small_root, root, drop_mondays=True)
    out = _out("cascade")
    report = {(r.outcome, r.column): r.rows for r in jobs.cascade_key_update(spark, root, out).collect()}
    t = Tables(spark, root)
    mondays = t.calendar.filter("days_week = 1").select("idx")
    expected_att = t.attendances.join(mondays, t.attendances.date_idx == mondays.idx, "left_semi").count()
    expected_ag = t.agents.join(mondays, t.agents.hire_date == mondays.idx, "left_semi").count()
    assert report == {("applied", "agents.hire_date"): expected_ag,
                      ("applied", "attendances.date_idx"): expected_att}
    store = SnapshotStore(spark, out)
    cal = store.read(S.CALENDAR)
    assert cal.filter("days_week = 1 AND idx < 1000").count() == 0
    assert cal.count() == 365
    att = store.read(S.ATTENDANCES)
    assert att.filter(F.col("date_idx") > 1000).count() == expected_att


def test_cascade_blocked_writes_nothing(spark, small_root):
    out = _out("cascade-blocked")
    report = jobs.cascade_key_update(spark, small_root, out).collect()
    assert report and all(r.outcome == "blocked" for r in report)
    assert SnapshotStore(spark, out).latest() is None


def test_kpi_report_refresh_matches_the_queries(spark, odd_root):
    out = _out("refresh")
    report = {r.dataset: r.row_count for r in jobs.kpi_report_refresh(spark, odd_root, out).collect()}
    store = SnapshotStore(spark, out)
    direct = {"monthly_overview": pages.monthly_overview, "agent_week_scorecard": pages.agent_week_scorecard,
              "channel_kpi_cards": pages.channel_kpi_cards, "kpi_alerts": kpis.kpi_alerts,
              "qa_leaderboard": pages.qa_leaderboard, "extreme_days": kpis.extreme_days,
              "category_mix_by_channel": pages.category_mix_by_channel,
              "agent_tenure_scorecard": pages.agent_tenure_scorecard}
    for name, fn in direct.items():
        expected = fn(spark, odd_root)
        got = store.read(name)
        assert report[name] == expected.count()
        assert normalized(got.select(*expected.columns).collect()) == normalized(expected.collect())


def test_load_writes_accepted_and_rejected(spark, odd_root):
    out = _out("load")
    report = {r.table: r for r in jobs.load_validated_tables(spark, odd_root, out).collect()}
    store = SnapshotStore(spark, out)
    att = loading.accepted(S.ATTENDANCES, store.read(S.ATTENDANCES))
    assert "lob" not in att.columns
    assert att.count() == report[S.ATTENDANCES].rows_accepted
    phone = store.read(S.WK_PHONE)
    assert dict(phone.dtypes)["aht"] == "bigint"
    rejected = loading.rejected(phone)
    assert rejected.count() == report[S.WK_PHONE].rows_rejected
    assert rejected.filter(F.size("violations") == 0).count() == 0
    source = Tables(spark, odd_root).wk_phone
    assert rejected.select(*source.columns).exceptAll(source).count() == 0


def test_good_and_bad_rows_are_appended_together(spark, small_root):
    out = _out("append-parts")
    report = {r.channel: r for r in jobs.guarded_append(spark, small_root, out).where("mode = 'quarantine'").collect()}
    for c in S.CHANNELS:
        rows = spark.read.parquet(f"{out}/quarantine/{c.table}")
        counts = dict(rows.groupBy("verdict").count().collect())
        assert [counts.get(v, 0) for v in ("accepted", "rejected")] == [report[c.lob].accepted, report[c.lob].rejected]
        assert rows.where("(verdict = 'accepted') != (size(violations) = 0)").count() == 0


def test_csv_keeps_any_text(spark):
    # Made-up values for the test.
    values = [" edge ", "", None, 'say "hi"', "a,b", "back\\slash", "two\nlines", "cr\r\nlf", "é ñ", '"', " "]
    spec = next(s for s in csvio.CSV_FILES if s.table == S.ATTENDANCES)
    table = spark.createDataFrame([(i, "1AB", "Chat", v) for i, v in enumerate(values)],
                                  "date_idx bigint, emp_code string, lob string, attendance_status string")
    path, n = csvio.write_csv(table, spec, _out("csv-text"))
    assert n == len(values)
    assert normalized(csvio.read_csv(spark, path, spec).collect()) == normalized(table.collect())


def test_agents_without_account_states_are_active(spark):
    path = f"{_out('csv-agents')}/agents.csv"
    spark.sql("SELECT 1 AS idx, 'A' AS first_name, 'B' AS last_name, '1AB' AS emp_code, "
              "'Chat' AS lob, 5 AS hire_date").write.csv(path, header=True)
    spec = next(s for s in csvio.CSV_FILES if s.table == S.AGENTS)
    assert csvio.read_csv(spark, path, spec).first().acct_status == 1


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_reloaded_tables_equal_the_exported_ones(spark, request, which):
    rows = jobs.reload_csv_export(spark, request.getfixturevalue(which)).collect()
    assert len(rows) == 9
    for r in rows:
        assert r.rows_written == r.rows_loaded > 0 and r.rows_changed == 0, r


def test_a_second_append_reports_its_own_rows(spark, small_root):
    out = _out("append")
    first = sorted(map(tuple, jobs.guarded_append(spark, small_root, out).collect()))
    assert first == sorted(map(tuple, jobs.guarded_append(spark, small_root, out).collect()))


def test_cascade_refuses_keys_that_exist(spark, small_root):
    root, out = _out("collide-root"), _out("collide")
    _copy_root(spark, small_root, root, drop_mondays=True)
    report = jobs.cascade_key_update(spark, root, out, offset=1).collect()
    assert ("blocked", "calendar.idx") in {(r.outcome, r.column) for r in report}
    assert SnapshotStore(spark, out).latest() is None


def test_merge_continues_from_the_last_version(spark, small_root):
    """Merging again changes nothing, and contacts outlive the feed files they came from."""
    first, second, out = _out("merge-1"), _out("merge-2"), _out("merge")
    half = F.hour("received_at") < 12
    for root, rows in ((first, half), (second, ~half)):
        for c in S.CHANNELS:
            Tables(spark, small_root).feed(c).where(rows).write.parquet(f"{root}/{c.table}.parquet")
    jobs.merge_contact_redeliveries(spark, first, out)
    merged = normalized(jobs.merge_contact_redeliveries(spark, second, out).collect())
    assert merged == normalized(jobs.merge_contact_redeliveries(spark, small_root).collect())
    for root in (first, second):
        assert normalized(jobs.merge_contact_redeliveries(spark, root, out).collect()) == merged
