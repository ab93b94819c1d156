"""Period comparisons: prior week, prior month, variances, extremes, alerts.

"Prior" is always the calendar period before, whether or not it has data:
each plan builds a spine of every calendar period (bounded by the calendar,
times the handful of channels), aggregates the facts once per period, and
joins each period to the one before by key.  A ``lag`` over sparse rows
would skip empty periods instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.durations import mmss_label
from switchboard.functions.formatting import pct_tenths_label, safe_ratio, signed_thousands
from switchboard.operators.calendar import (day_attributes, month_spine,
                                            week_spine)

UP_COLOR = "#4E9F3D"
DOWN_COLOR = "#F45952"
FLAT_COLOR = "#FFFFFF"
EXTREME_COLOR = "#FFFFFF"


def _per_channel(spine: DataFrame, channels) -> DataFrame:
    return spine.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in channels])))


def attach_prior(current: DataFrame, by: list[str], key: str, prior_key: str,
                 columns: list[str], prefix: str = "prior_") -> DataFrame:
    """Add ``prefix + column`` from the row whose ``key`` equals this row's
    ``prior_key`` (and same ``by``); NULL when there is no such row.

    ``current`` is a complete spine of periods (bounded by the calendar), so
    the prior period, when it exists, is the previous row in ``key`` order:
    a ``lag`` over the spine finds it without joining the aggregated facts
    to themselves (a self-join would compute them twice).
    """
    spec = Window.partitionBy(*by).orderBy(key) if by else Window.orderBy(key)
    is_prior = F.lag(F.col(key)).over(spec) == F.col(prior_key)
    out = current
    for c in columns:
        out = out.withColumn(prefix + c, F.when(is_prior, F.lag(F.col(c)).over(spec)))
    return out


def monthly_channel_sums(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """csat and dsat per channel and calendar month, on a complete spine of
    channels x months (NULL sums where a month has no rows)."""
    sums = (weekly.join(day_attributes(calendar, "years", "months", key="date_week"), "date_week")
            .groupBy("channel", "years", "months")
            .agg(F.sum("csat").alias("csat"), F.sum("dsat").alias("dsat")))
    spine = _per_channel(month_spine(calendar), channels) \
        .withColumn("prior_month_key", F.col("month_key") - 1)
    return spine.join(sums, ["channel", "years", "months"], "left")


def weekly_channel_sums(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """csat, dsat and handling-time sums per channel and calendar work week, on
    a complete spine of channels x weeks."""
    sums = (weekly.groupBy("channel", "date_week")
            .agg(F.sum("csat").alias("csat"), F.sum("dsat").alias("dsat"),
                 F.avg("handling_time").alias("aht_seconds")))
    spine = _per_channel(week_spine(calendar), channels)
    return spine.join(sums, ["channel", "date_week"], "left")


def prior_month_rate(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Monthly satisfaction rate per channel beside the previous month's."""
    cur = monthly_channel_sums(weekly, calendar, channels) \
        .withColumn("yes_rate", safe_ratio("csat", F.col("csat") + F.col("dsat")))
    out = attach_prior(cur, ["channel"], "month_key", "prior_month_key", ["yes_rate"])
    return out.select("channel", "years", "months", "yes_rate", "prior_yes_rate")


def prior_week_rate(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Weekly satisfaction rate per channel beside the previous week's."""
    cur = weekly_channel_sums(weekly, calendar, channels) \
        .withColumn("yes_rate", safe_ratio("csat", F.col("csat") + F.col("dsat")))
    out = attach_prior(cur, ["channel"], "date_week", "prior_date_week", ["yes_rate"])
    return out.select("channel", "date_week", "yes_rate", "prior_yes_rate")


def variance_label(difference: Column, prior: Column) -> Column:
    """' +234 | +23.4% ▲' style label; NULL when the change is zero or the
    prior is zero or missing."""
    arrow = F.when(difference > 0, F.lit(" ▲")).otherwise(F.lit(" ▼"))
    return F.when(prior.isNull() | (prior == 0) | (difference == 0), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.lit(" "), signed_thousands(difference), F.lit(" | "),
                            pct_tenths_label(difference, prior), arrow))


def period_variance(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Week-over-week change of each channel's rated total with its label."""
    cur = weekly_channel_sums(weekly, calendar, channels) \
        .withColumn("total", F.coalesce(F.col("csat") + F.col("dsat"), F.lit(0)).cast("bigint"))
    out = attach_prior(cur, ["channel"], "date_week", "prior_date_week", ["total"])
    diff = F.col("total") - F.col("prior_total")
    return out.select(
        "channel", "date_week", "total", "prior_total", diff.alias("difference"),
        safe_ratio(diff, "prior_total").alias("pct"),
        variance_label(diff, F.col("prior_total")).alias("label"))


def direction_color(pct: Column) -> Column:
    return F.when(pct > 0, F.lit(UP_COLOR)).when(pct < 0, F.lit(DOWN_COLOR)) \
        .otherwise(F.lit(FLAT_COLOR))


def variance_direction(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Month-over-month trend color of each channel's rated total."""
    cur = monthly_channel_sums(weekly, calendar, channels) \
        .withColumn("total", F.coalesce(F.col("csat") + F.col("dsat"), F.lit(0)).cast("bigint"))
    out = attach_prior(cur, ["channel"], "month_key", "prior_month_key", ["total"])
    pct = safe_ratio(F.col("total") - F.col("prior_total"), "prior_total")
    return out.select("channel", "years", "months", "total", "prior_total", pct.alias("pct")) \
        .withColumn("color", direction_color(F.col("pct")))


def prior_handle_time(weekly: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Weekly mean handling time per channel beside the previous week's."""
    cur = weekly_channel_sums(weekly, calendar, channels)
    out = attach_prior(cur, ["channel"], "date_week", "prior_date_week", ["aht_seconds"])
    return out.select("channel", "date_week", "aht_seconds", "prior_aht_seconds",
                      mmss_label("aht_seconds").alias("aht_label"),
                      mmss_label("prior_aht_seconds").alias("prior_label"))


def extreme_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Busiest and quietest days of each month (ties included); the window
    runs over at most one month of days per group."""
    per_day = (daily.join(day_attributes(calendar, "years", "months"), "date_idx")
               .groupBy("date_idx", "years", "months")
               .agg(F.sum("rates").alias("contacts")))
    month = Window.partitionBy("years", "months")
    c = F.col("contacts")
    flag = F.when(c == F.max("contacts").over(month), F.lit("highest")) \
        .when(c == F.min("contacts").over(month), F.lit("lowest"))
    return per_day.withColumn("flag", flag) \
        .withColumn("color", F.when(F.col("flag").isNotNull(), F.lit(EXTREME_COLOR)))


def qa_trailing_weeks(week_qa: DataFrame, calendar: DataFrame, work_cal: DataFrame,
                      weeks: int = 8) -> DataFrame:
    """Weekly QA score over the last ``weeks`` weeks of the work calendar."""
    ref = work_cal.select(F.max("week_start")).scalar()
    rows = week_qa.join(day_attributes(calendar, "week_start", key="date_week"), "date_week")
    rows = rows.withColumn("weeks_ago", (F.datediff(ref, F.col("week_start")) / 7).cast("int")) \
        .filter((F.col("weeks_ago") >= 0) & (F.col("weeks_ago") < weeks))
    return (rows.groupBy("week_start", "weeks_ago")
            .agg((F.avg("total_score") / 100).alias("qa_score"),
                 F.count(F.lit(1)).alias("evaluations")))


KPI_METRICS = ((0, "overall rate"), (1, "email rate"), (2, "call rate"), (3, "chat rate"),
               (4, "qa score"))
_DEPARTMENT_ORDER = {"emails": 1, "calls": 2, "chats": 3}
_ROLE_TYPE = ("array<struct<week_start:date,order:int,v_yes:bigint,v_n:bigint,"
              "c_yes:bigint,c_n:bigint>>")


def _role(period, order, yes, rated, is_prior: bool) -> Column:
    """One routed contribution: to the value (current) or the baseline (prior)."""
    zero = F.lit(0).cast("bigint")
    order = order if isinstance(order, Column) else F.lit(order)
    return F.struct(period.alias("week_start"), order.cast("int").alias("order"),
                    (zero if is_prior else yes).alias("v_yes"), (zero if is_prior else rated).alias("v_n"),
                    (yes if is_prior else zero).alias("c_yes"), (rated if is_prior else zero).alias("c_n"))


def kpi_alerts(daily: DataFrame, week_qa: DataFrame, calendar: DataFrame) -> DataFrame:
    """Five weekly KPIs per calendar week (Sunday ``week_start``) beside their
    baselines.

    0: overall rate of the week's days against the whole calendar month before
    the month containing the week start; 1-3: email, call and chat rates of
    the week's Monday-Friday rows against the week before; 4: QA score
    against the week before.

    The daily summary is aggregated once and each day row is routed, with
    ``explode``, to every (week, KPI) it feeds: as the week's own value, as
    the baseline of the next week, and as the monthly baseline of the weeks
    of the following month.  One ``groupBy`` then yields value and baseline
    together, so nothing is joined to itself.  Weekday csat and dsat sums
    equal those of the weekly rollups, which count the same rows.
    """
    weeks = calendar.select("week_start").distinct()
    # Weeks whose monthly baseline is a given month (bounded by the calendar).
    by_baseline = F.broadcast(
        weeks.groupBy(F.add_months(F.trunc("week_start", "month"), -1).alias("_baseline_month"))
        .agg(F.collect_list("week_start").alias("_baseline_of")))
    days = day_attributes(calendar, "dates", "week_start", "days_week")
    rows = (daily.join(days, "date_idx")
            .join(by_baseline, F.trunc("dates", "month") == F.col("_baseline_month"), "left"))
    ws = F.col("week_start")
    order = F.create_map(*[x for d, o in _DEPARTMENT_ORDER.items()
                           for x in (F.lit(d), F.lit(o))])[F.col("department")]
    weekday = (F.col("days_week") < 6) & order.isNotNull()
    yes, rates = F.col("yes_rate"), F.col("rates")
    rated = F.col("yes_rate") + F.col("no_rate")
    overall_baseline = F.transform(F.coalesce(F.col("_baseline_of"), F.array().cast("array<date>")),
                                   lambda w: _role(w, 0, yes, rates, True))
    channel_roles = F.when(weekday, F.array(_role(ws, order, yes, rated, False),
                                            _role(F.date_add(ws, 7), order, yes, rated, True)))
    contributions = F.concat(F.array(_role(ws, 0, yes, rates, False)).cast(_ROLE_TYPE),
                             overall_baseline.cast(_ROLE_TYPE),
                             F.coalesce(channel_roles.cast(_ROLE_TYPE), F.array().cast(_ROLE_TYPE)))
    sums = (rows.select(F.explode(contributions).alias("_r")).select("_r.*")
            .groupBy("week_start", "order")
            .agg(safe_ratio(F.sum("v_yes"), F.sum("v_n")).alias("value"),
                 safe_ratio(F.sum("c_yes"), F.sum("c_n")).alias("compare")))

    qa_rows = week_qa.join(day_attributes(calendar, "week_start", key="date_week"), "date_week")
    qa_score = F.col("total_score")
    qa_roles = F.array(
        F.struct(ws.alias("week_start"), qa_score.alias("v"), F.lit(None).cast("bigint").alias("c")),
        F.struct(F.date_add(ws, 7).alias("week_start"), F.lit(None).cast("bigint").alias("v"),
                 qa_score.alias("c")))
    qa = (qa_rows.select(F.explode(qa_roles).alias("_r")).select("_r.*")
          .groupBy("week_start")
          .agg((F.avg("v") / 100).alias("value"), (F.avg("c") / 100).alias("compare"))
          .withColumn("order", F.lit(4)))

    spine = weeks.withColumn("order", F.explode(F.array(*[F.lit(o) for o, _ in KPI_METRICS])))
    out = spine.join(sums.unionByName(qa), ["week_start", "order"], "left")
    names = F.create_map(*[x for o, m in KPI_METRICS for x in (F.lit(o), F.lit(m))])
    return out.select("week_start", F.col("order").cast("int").alias("order"),
                      names[F.col("order")].alias("metric"),
                      F.col("value").cast("double").alias("value"),
                      F.col("compare").cast("double").alias("compare"),
                      (F.col("value") < F.col("compare")).alias("is_alert"))


# Measures on the cards, and whether their change has a label.
CARD_MEASURES = {"total": True, "yes": True, "no": True, "rate": False, "handling_time": False}


def _with_changes(rows: DataFrame) -> DataFrame:
    """One row per measure, with the change from its prior value, label and color."""
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(labelled).alias("labelled"),
                                  F.col(m).cast("double").alias("value"), F.col(f"prior_{m}").cast("double").alias("prior"))
                         for m, labelled in CARD_MEASURES.items()])
    value, prior = F.col("value"), F.col("prior")
    difference = F.coalesce(value, F.lit(0.0)) - prior
    pct = safe_ratio(difference, prior)
    return (rows.select("period", "period_start", "channel", F.inline(measures))
            .where("not (channel = 'emails' and measure = 'handling_time')")
            .where("channel != 'all' or measure in ('total', 'rate')")
            .select("period", "period_start", "channel", "measure", "value", "prior", difference.alias("difference"), pct.alias("pct"),
                    F.when(F.col("labelled"), variance_label(difference.cast("bigint"), prior.cast("bigint"))).alias("label"),
                    F.when(F.col("measure").isin("total", "rate"), direction_color(pct)).alias("color")))


def kpi_period_comparison(weekly: DataFrame, daily: DataFrame, calendar: DataFrame, channels) -> DataFrame:
    """Every card's value beside those of last week and last month.

    One row per week or month, channel and measure: total, yes, no, rate and
    handling time; for all channels together total and rate, by month.  Counts
    of periods without contacts are 0.  A weekly rollup row belongs to the month
    of its last weekday.
    """
    month_start = F.make_date("years", "months", F.lit(1))
    months = month_spine(calendar).withColumn("prior_key", F.col("month_key") - 1)
    # Handling time is the plain mean over rollup rows, so its sum and count add up.
    sums = {"yes": F.sum("csat"), "no": F.sum("dsat"), "seconds": F.sum("handling_time"), "timed": F.count("handling_time")}
    per_week = weekly.groupBy("channel", "date_week").agg(*(v.alias(k) for k, v in sums.items()))
    per_month = (per_week.join(day_attributes(calendar, "years", "months", key="date_week"), "date_week")
                 .groupBy("channel", "years", "months").agg(*(F.sum(k).alias(k) for k in sums)))
    by_week = _per_channel(week_spine(calendar), channels).join(per_week, ["channel", "date_week"], "left").select(
        F.lit("week").alias("period"), F.col("week_start").alias("period_start"), "channel",
        F.col("date_week").alias("key"), F.col("prior_date_week").alias("prior_key"), *sums)
    by_month = _per_channel(months, channels).join(per_month, ["channel", "years", "months"], "left").select(
        F.lit("month").alias("period"), month_start.alias("period_start"), "channel",
        F.col("month_key").cast("bigint").alias("key"), F.col("prior_key").cast("bigint").alias("prior_key"), *sums)
    counted = (by_week.unionByName(by_month).fillna(0, ["yes", "no"]).withColumn("total", F.col("yes") + F.col("no"))
               .withColumn("handling_time", safe_ratio("seconds", "timed")).drop("seconds", "timed"))

    overall = months.join(
        daily.join(day_attributes(calendar, "years", "months"), "date_idx").groupBy("years", "months")
        .agg(F.sum("yes_rate").alias("yes"), F.sum("rates").alias("total")), ["years", "months"], "left").select(
        F.lit("month").alias("period"), month_start.alias("period_start"), F.lit("all").alias("channel"),
        F.col("month_key").cast("bigint").alias("key"), F.col("prior_key").cast("bigint").alias("prior_key"), "yes", "total").fillna(0, ["total"])

    rows = counted.unionByName(overall, allowMissingColumns=True).withColumn("rate", safe_ratio("yes", "total"))
    return _with_changes(attach_prior(rows, ["period", "channel"], "key", "prior_key", list(CARD_MEASURES)))
