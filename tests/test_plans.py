"""Physical-plan checks: built-in expressions only, no pairwise products, and
filters and column pruning reaching the Parquet scans."""

import re

import pytest

from switchboard.plans import feeds, kpis, operations, pages, simulation, views

QUERIES = {name: getattr(mod, name) for mod, names in [
    (views, ["daily_summary", "week_calls", "week_chats", "week_emails", "week_attendance",
             "week_qa_score", "work_calendar", "conform_contacts", "calendar_week_help"]),
    (kpis, ["channel_totals", "channel_yes_rate", "overall_contact_rate", "avg_handle_time",
            "attendance_rate", "qa_summary", "rating_status", "contacts_by_category",
            "compact_totals", "prior_month_rate", "prior_week_rate", "period_variance",
            "variance_direction", "prior_handle_time", "extreme_days", "qa_trailing_weeks",
            "kpi_alerts"]),
    (pages, ["monthly_overview", "contacts_by_weekday", "attendance_mix", "channel_kpi_cards",
             "agent_week_scorecard", "agent_activity", "qa_by_team", "qa_leaderboard",
             "qa_monthly_trend", "phone_agent_weekly_review", "reconcile_daily_weekly",
             "category_mix_by_channel", "attendance_punctuality_trend",
             "agent_tenure_scorecard"]),
    (operations, ["intraday_queue_report", "customer_visits", "resolution_sla_by_category", "shift_adherence",
                  "agent_risk_alerts", "weekly_rate_restatement", "satisfaction_change_drivers",
                  "unusual_contact_days", "kpi_period_comparison"]),
    (simulation, ["normalize_roster", "assign_roster", "schedule_roster_days",
                  "sample_monthly_absences", "schedule_qa_audits", "expand_daily_contacts"]),
    (feeds, ["late_arrival_profile", "approx_active_agents", "approx_handle_time_quantiles",
             "contact_volume_forecast"]),
] for name in names}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_without_products(spark, small_root, name):
    plan = plan_text(QUERIES[name](spark, small_root))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "CartesianProduct"):
        assert banned not in plan, banned


def test_weekly_rollup_prunes_columns_and_broadcasts_the_calendar(spark, small_root):
    plan = plan_text(views.week_calls(spark, small_root))
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    phone_scan = next(s for s in scans if "wk_phone" in s)
    assert "contact_id" not in phone_scan and "received_at" not in phone_scan


def test_waits_are_dealt_out_by_the_half_hour_in_which_they_begin(spark, small_root):
    # Dealt by contact, every task would hold moments of the whole year.
    plan = plan_text(operations.intraday_queue_report(spark, small_root))
    first = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line][-1]
    assert re.search(r"hashpartitioning\(channel#\d+, first#\d+, \d+\)", first)


def test_visits_shuffle_and_sort_the_waits_once(spark, small_root):
    plan = plan_text(operations.customer_visits(spark, small_root))
    assert plan.count("Exchange") == 1 and len(re.findall(r"\bSort \[", plan)) == 1


def test_monthly_overview_shuffles_contacts_once_as_weekly_sums(spark, small_root):
    plan = plan_text(pages.monthly_overview(spark, small_root))
    keys = re.findall(r"Exchange hashpartitioning\((.*channel#.*)\), ENSURE", plan)
    assert len(keys) == 1 and "date_week#" in keys[0] and "date_idx#" not in keys[0]
