"""Service, staffing and follow-up reports against their reference SQL and by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators import queues, trends
from switchboard.operators.calendar import week_spine
from switchboard.plans import kpis, operations, reference
from tests.helpers import assert_same_rows

QUERIES = ["intraday_queue_report", "customer_visits", "resolution_sla_by_category", "shift_adherence", "agent_risk_alerts",
           "weekly_rate_restatement", "satisfaction_change_drivers", "unusual_contact_days"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, mid_root, name):
    assert_same_rows(getattr(operations, name)(spark, mid_root), reference.reference_sql(name), mid_root)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    assert_same_rows(getattr(operations, name)(spark, odd_root), reference.reference_sql(name), odd_root)


TS = "timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(f"2015-03-09 {text}")


def queue_of(spark, rows):
    return {S.CHAT: spark.createDataFrame([(i, at(q), e and at(e), o) for i, q, e, o in rows],
                                          f"contact_id bigint, queued_at {TS}, ended_at {TS}, outcome string")}


def test_a_wait_counts_in_every_half_hour_it_touches(spark):
    # Made-up waits: 1 is open from 09:10 to 10:40, 2 ends when 3 begins, 4 takes no time.
    rows = [(1, "09:10:00", "10:40:00", "Answered "), (1, "09:10:00", "10:40:00", "Answered "), (2, "09:35:00", "09:36:00", "abandoned"),
            (3, "09:36:00", "09:36:20", "answered"), (4, "10:30:00", "10:30:00", None), (5, "11:00:00", None, "answered")]
    found = {r.interval_start.strftime("%H:%M"): r for r in queues.intraday_report(queue_of(spark, rows)).collect()}
    assert {k: (r.offered, r.answered, r.abandoned, r.in_target, r.peak_waiting) for k, r in found.items()} == {
        "09:00": (1, 1, 0, 0, 1), "09:30": (2, 1, 1, 1, 2), "10:30": (1, 0, 0, 0, 1)}
    assert found["09:30"].avg_wait_s == 20 and found["10:30"].avg_wait_s is None


def test_visits_of_transferred_customers(spark):
    # Made-up waits: exactly 30 minutes after the latest end is the same visit, a second more is not.
    rows = [(1, "09:00:00", "09:50:00", "answered"), (1, "09:05:00", "09:06:00", "answered"), (1, "10:20:00", "10:21:00", " Abandoned"),
            (1, "10:51:01", None, None), (2, "09:00:00", "08:00:00", "answered")]
    found = sorted((r.contact_id, r.visit_start, r.visit_end, r.transfers, r.waited_s, r.outcome) for r in queues.visits(queue_of(spark, rows)).collect())
    assert found == [(1, at("09:00:00"), at("10:21:00"), 2, 3120, "abandoned"), (1, at("10:51:01"), at("10:51:01"), 0, 0, None),
                     (2, at("09:00:00"), at("09:00:00"), 0, 0, "answered")]


def test_visits_of_copied_and_incomplete_waits(spark):
    # Made-up waits: rows without a contact are one contact, rows without a beginning are none, copies count once.
    rows = [(1, "09:00:00", "09:00:30", "answered"), (1, "09:00:00", "09:00:30", "answered"), (1, "09:20:00", "09:20:10", None),
            (1, "12:00:00", "12:00:05", "answered"), (1, "12:00:00", "12:00:05", "answered"),
            (None, "09:00:00", "09:00:30", "abandoned"), (None, "09:10:00", "09:10:10", " ")]
    queue = queue_of(spark, rows)[S.CHAT]
    queue = queue.unionAll(queue.limit(1).withColumn("queued_at", F.lit(None).cast(TS)))
    found = {(r.contact_id, r.visit_start): (r.visit_end, r.transfers, r.waited_s, r.outcome) for r in queues.visits({S.CHAT: queue}).collect()}
    assert found == {(1, at("09:00:00")): (at("09:20:10"), 1, 40, None), (1, at("12:00:00")): (at("12:00:05"), 0, 5, "answered"),
                     (None, at("09:00:00")): (at("09:10:10"), 1, 40, "")}
    assert queues.visits({S.CHAT: queue.limit(0)}).count() == 0


def test_effects_add_up_to_the_change_of_the_rate(spark, mid_root):
    drivers = {(r.years, r.months): r.change for r in operations.satisfaction_change_drivers(spark, mid_root)
               .groupBy("years", "months").agg(F.sum(F.col("mix_effect") + F.col("rate_effect")).alias("change")).collect()}
    rates = {r.months: r.all_rate for r in kpis.overall_contact_rate(spark, mid_root).collect()}
    assert len(drivers) == 11
    for (_, month), change in drivers.items():
        assert change == pytest.approx(rates[month] - rates[month - 1], abs=1e-12)


def test_planted_days_are_unusual_and_ordinary_mondays_are_not(spark, small_root):
    calendar = spark.read.parquet(f"{small_root}/calendar.parquet")
    # Made-up volume: about 40 contacts on Mondays, 20 on other days, and two odd ones.
    volume = {r.idx: round((40 if r.days_week == 1 else 20) * (1 + math.sin(1.7 * r.idx) / 5)) for r in calendar.where("days_week < 6").collect()}
    monday, friday = 89 - 3, 89 + 1
    volume[monday], volume[friday] = 90, 5
    rows = [(day * 1000 + i, dt.datetime(2015, 6, 1), day) for day, n in volume.items() for i in range(n)]
    feed = {S.EMAIL: spark.createDataFrame(rows, f"contact_id bigint, received_at {TS}, date_idx bigint")}
    assert {r.date_idx for r in trends.unusual_days(feed, calendar).where("is_unusual").collect()} == {monday, friday}


def test_agents_needed_are_the_fewest_that_reach_the_target(spark, mid_root):
    # Ten calls of three minutes at a time: the Erlang C tables give 14 agents and 0.888.
    assert queues.agents_needed(10.0, 180.0, 0.8, 20) == (14, pytest.approx(0.8883, abs=1e-3))
    plan = operations.staffing_plan(spark, mid_root)
    rows = plan.collect()
    assert len(rows) == plan.select("channel", "years", "months", "days_week", "half_hour").distinct().count() > 100
    for r in rows:
        assert r.agents > r.load and r.service_level >= 0.8 and r.load == pytest.approx(r.arrivals * r.handling_time / 1800)


def test_cards_repeat_the_single_comparisons(spark, mid_root):
    cards = {(r.period, r.period_start, r.channel, r.measure): r for r in operations.kpi_period_comparison(spark, mid_root).collect()}
    assert len(cards) == 53 * 14 + 12 * 16
    week_of = {r.date_week: r.week_start for r in week_spine(spark.read.parquet(f"{mid_root}/calendar.parquet")).collect()}
    near = lambda x: None if x is None else pytest.approx(x)
    for r in kpis.period_variance(spark, mid_root).collect():
        card = cards["week", week_of[r.date_week], r.channel, "total"]
        assert (card.value, card.prior, card.pct, card.label) == (r.total, r.prior_total, near(r.pct), r.label)
    for r in kpis.variance_direction(spark, mid_root).collect():
        card = cards["month", dt.date(r.years, r.months, 1), r.channel, "total"]
        assert (card.value, card.prior, card.color) == (r.total, r.prior_total, r.color)
    for r in kpis.prior_handle_time(spark, mid_root).collect():
        card = cards["week", week_of[r.date_week], r.channel, "handling_time"]
        assert (card.value, card.prior, card.label, card.color) == (near(r.aht_seconds), near(r.prior_aht_seconds), None, None)
    for r in kpis.prior_month_rate(spark, mid_root).collect():
        card = cards["month", dt.date(r.years, r.months, 1), r.channel, "rate"]
        assert (card.value, card.prior) == (near(r.yes_rate), near(r.prior_yes_rate))
    for r in kpis.overall_contact_rate(spark, mid_root).collect():
        start = dt.date(r.years, r.months, 1)
        assert (cards["month", start, "all", "total"].value, cards["month", start, "all", "rate"].value) == (r.total_contact, near(r.all_rate))
