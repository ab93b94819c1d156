"""Feed profiles: exact SQL, approximation bounds and forecast accuracy."""

import math

import pytest
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.operators import profiles
from switchboard.plans import common, feeds, reference
from switchboard.sources.tables import Tables
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_late_arrival_profile_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(feeds.late_arrival_profile(spark, root),
                     reference.reference_sql("late_arrival_profile"), root)


def test_active_agents_within_five_percent(spark, mid_root):
    got = {(r.channel, r.date_idx): (r.agents, r.contacts)
           for r in feeds.approx_active_agents(spark, mid_root).collect()}
    _, exact = duckdb_rows("""
        SELECT channel, date_idx, count(DISTINCT emp_code), count(*) FROM (
            SELECT 'Chat' AS channel, date_idx, emp_code FROM wk_chats
            UNION ALL SELECT 'Phone', date_idx, emp_code FROM wk_phone
            UNION ALL SELECT 'Email', date_idx, emp_code FROM wk_email) GROUP BY 1, 2""", mid_root)
    assert len(got) == len(exact)
    for channel, day, agents, contacts in exact:
        a, c = got[(channel, day)]
        assert c == contacts
        assert abs(a - agents) <= 0.05 * agents


def test_handle_time_quantiles_rank_bound(spark, mid_root):
    got = {(r.channel, r.date_week): r for r in feeds.approx_handle_time_quantiles(spark, mid_root).collect()}
    conformed = common.feeds(Tables(spark, mid_root), (S.CHAT, S.PHONE))
    from switchboard.operators.calendar import week_keys
    from switchboard.functions.durations import hms_seconds
    rows = None
    for ch, feed in conformed.items():
        part = feed.select(F.lit(ch.lob).alias("channel"), "date_idx", hms_seconds("aht").alias("s"))
        rows = part if rows is None else rows.unionAll(part)
    rows = rows.filter("s IS NOT NULL").join(week_keys(Tables(spark, mid_root).calendar), "date_idx")
    groups = rows.groupBy("channel", "date_week").agg(F.sort_array(F.collect_list("s")).alias("v"))
    checked = 0
    for g in groups.collect():
        r = got[(g.channel, g.date_week)]
        n = len(g.v)
        assert r.contacts == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            lo = g.v.index(value) + 1
            hi = n - g.v[::-1].index(value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        checked += 1
    assert checked == len(got)


def test_forecast_beats_flat_mean_on_held_out_month(spark, mid_root):
    t = Tables(spark, mid_root)
    volume = profiles.daily_volume(common.feeds(t), t.calendar)
    cutoff, end = F.lit("2015-10-31").cast("date"), F.lit("2015-11-30").cast("date")
    fc = profiles.forecast_daily_volume(volume, cutoff, end)
    actual = volume.filter(F.col("dates").between("2015-11-01", "2015-11-30"))
    flat = (volume.filter(F.col("dates") <= "2015-10-31").groupBy("channel")
            .agg(F.avg("contacts").alias("flat")))
    joined = actual.join(fc, ["channel", "dates"]).join(flat, "channel")
    err = joined.agg(F.sum(F.abs(F.col("contacts") - F.col("forecast_contacts"))).alias("model"),
                     F.sum(F.abs(F.col("contacts") - F.col("flat"))).alias("flat")).first()
    assert joined.count() == 90
    assert err.model < 0.8 * err.flat


def test_forecast_covers_next_month(spark, mid_root):
    fc = feeds.contact_volume_forecast(spark, mid_root)
    days = fc.select("dates").distinct().count()
    assert days == 31 and fc.count() == 93
    assert fc.filter(F.col("forecast_contacts") < 0).count() == 0


def test_forecast_ignores_weeks_without_contacts(spark, mid_root):
    t = Tables(spark, mid_root)
    volume = profiles.daily_volume(common.feeds(t), t.calendar)
    # A made-up shutdown: the last three weeks before the cutoff lose all contacts.
    shut = volume.withColumn("contacts", F.when(F.col("dates") > "2015-10-10", 0).otherwise(F.col("contacts")))
    cutoff, end = F.lit("2015-10-31").cast("date"), F.lit("2015-11-30").cast("date")
    base = profiles.forecast_daily_volume(volume.filter(F.col("dates") <= "2015-10-10"),
                                          F.lit("2015-10-10").cast("date"), end)
    got = profiles.forecast_daily_volume(shut, cutoff, end)

    def level(df):
        return df.agg(F.sum("forecast_contacts")).first()[0] / df.count()

    assert abs(level(got) - level(base)) <= 0.05 * level(base)
