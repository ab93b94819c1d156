"""Schedules and simulations: exact SQL where the result is fixed, laws and
partition independence where it is random."""

import pytest
from pyspark.sql import functions as F

from switchboard.operators import sampling
from switchboard.plans import reference, simulation
from tests.helpers import assert_same_rows, normalized


@pytest.mark.parametrize("name", ["normalize_roster", "schedule_roster_days"])
@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_exact_queries_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(simulation, name)(spark, root), reference.reference_sql(name), root)


def _collect_with_partitions(spark, build, n):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return normalized(build().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("name", ["sample_monthly_absences", "schedule_qa_audits",
                                  "expand_daily_contacts", "assign_roster"])
def test_draws_do_not_depend_on_partitioning(spark, small_root, name):
    def build():
        return getattr(simulation, name)(spark, small_root)
    assert _collect_with_partitions(spark, build, 3) == _collect_with_partitions(spark, build, 11)


def test_monthly_absences_laws(spark, mid_root):
    att = simulation.sample_monthly_absences(spark, mid_root)
    sched = simulation.schedule_roster_days(spark, mid_root)
    assert att.count() == sched.count()
    per_month = (att.join(sched.select("agent_idx", "date_idx", "years", "months"),
                          ["agent_idx", "date_idx"])
                 .groupBy("agent_idx", "years", "months")
                 .agg(F.count_if(F.col("attendance_status") == "absent").alias("absent"),
                      F.count("*").alias("days")))
    bad = per_month.filter((F.col("absent") < 1) | (F.col("absent") > 3)
                           | (F.col("absent") > F.col("days")))
    assert bad.count() == 0
    present = att.filter(F.col("attendance_status") != "absent")
    late = present.filter(F.col("attendance_status") == "late").count() / present.count()
    assert 0.12 < late < 0.18


def test_qa_audit_scores_in_range(spark, mid_root):
    qa = simulation.schedule_qa_audits(spark, mid_root)
    assert qa.filter(~F.col("score1").between(50, 100) | ~F.col("score2").between(50, 100)).count() == 0
    stats = qa.agg(F.min("score1"), F.max("score1"), F.avg("score2")).first()
    assert stats[0] == 50 and stats[1] == 100 and 70 < stats[2] < 80


def test_expanded_contacts_laws(spark, mid_root):
    c = simulation.expand_daily_contacts(spark, mid_root)
    per_day = c.groupBy("channel", "date_idx", "emp_code").agg(F.count("*").alias("n"))
    rng = per_day.groupBy("channel").agg(F.min("n"), F.max("n")).collect()
    for r in rng:
        lo, hi = sampling.DAILY_CONTACTS[r.channel]
        assert lo <= r[1] and r[2] <= hi
    assert c.filter((F.col("channel") == "Email") & F.col("aht_seconds").isNotNull()).count() == 0
    voice = c.filter(F.col("channel") != "Email").agg(F.min("aht_seconds"), F.max("aht_seconds")).first()
    assert voice[0] >= 300 and voice[1] <= 19 * 60 + 58
    assert {r[0] for r in c.select("catg_id").distinct().collect()} <= set(range(1, 10))
    assert {r[0] for r in c.select("rating").distinct().collect()} <= {0, 1}


def test_assign_roster_laws(spark, small_root):
    from switchboard.sources.tables import Tables
    # Made-up people for the test.
    people = spark.range(20000).select(F.concat(F.lit("Nombre"), F.col("id")).alias("first_name"),
                                       F.concat(F.lit("Apéllido"), F.col("id")).alias("last_name"))
    r = sampling.assign_roster(people, Tables(spark, small_root).calendar, 7)
    rows = r.select("number", "hire_date", "lob", "emp_code").orderBy("number").collect()
    assert [x.number for x in rows] == list(range(1, 20001))
    hires = [x.hire_date for x in rows]
    assert hires == sorted(hires) and set(hires) == {5, 96, 187, 278}
    for lob in ("Chat", "Email", "Phone"):
        share = sum(x.lob == lob for x in rows) / len(rows)
        assert abs(share - 1 / 3) < 0.02
    for h in (5, 96, 187, 278):
        assert abs(hires.count(h) / len(rows) - 0.25) < 0.02
    assert rows[0].emp_code == f"{rows[0].number}NA"


def test_simulated_rows_cover_exactly_the_schedule(spark, odd_root):
    from tests.helpers import duckdb_rows
    days_sql = """
        WITH days AS (
            SELECT idx, days_week FROM calendar
            WHERE week_year <> 1 AND week_year < (SELECT max(week_year) FROM calendar) - 1
              AND year(week_start) >= years AND year(week_end) <= years)
        SELECT a.idx, a.emp_code, d.idx FROM agents AS a JOIN days AS d
        ON d.idx >= a.hire_date AND d.days_week IN ({})"""
    _, workdays = duckdb_rows(days_sql.format("1, 2, 3, 4, 5"), odd_root)
    _, fridays = duckdb_rows(days_sql.format("5"), odd_root)
    att = simulation.sample_monthly_absences(spark, odd_root).select("agent_idx", "emp_code", "date_idx")
    qa = simulation.schedule_qa_audits(spark, odd_root).select("agent_idx", "emp_code", "date_idx")
    assert normalized(att.collect()) == normalized(workdays)
    assert normalized(qa.collect()) == normalized(fridays)
