"""Dashboard datasets built from the rollups.

Rollups have different grains (agent x week x category, agent x week x
attendance type, agent x audit day).  Each source is reduced to the output
grain first and the sources are then stacked and summed in one aggregate,
so grains never multiply and there is one shuffle at the output grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.formatting import safe_ratio
from switchboard.operators.calendar import (day_attributes, month_spine, week_keys,
                                            week_spine)
from switchboard.operators.measures import on_time, status_of
from switchboard.operators.periods import attach_prior
from switchboard.operators.ranking import competition_rank

_PARTS = ("yes", "no", "ht_sum", "ht_n", "qa_sum", "qa_n", "on_time", "att_days")


def _part(df: DataFrame, keys: list[str], **cols) -> DataFrame:
    """Select ``keys`` and the partial sums in ``cols``; absent parts are NULL."""
    return df.select(*keys, *[(cols[p] if p in cols else F.lit(None)).cast("bigint").alias(p)
                              for p in _PARTS])


def _sum_parts(stacked: DataFrame, keys: list[str]) -> DataFrame:
    return stacked.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in _PARTS])


def _scores(df: DataFrame) -> DataFrame:
    """Derive the card measures from summed parts."""
    yes = F.coalesce(F.col("yes"), F.lit(0)).cast("bigint")
    no = F.coalesce(F.col("no"), F.lit(0)).cast("bigint")
    return (df.withColumn("yes", yes).withColumn("no", no)
            .withColumn("total", F.col("yes") + F.col("no"))
            .withColumn("yes_rate", safe_ratio("yes", "total"))
            .withColumn("handling_time", safe_ratio("ht_sum", "ht_n"))
            .withColumn("qa_score", safe_ratio("qa_sum", "qa_n") / 100)
            .withColumn("on_time_share", safe_ratio("on_time", "att_days")))


def _contact_parts(weekly: DataFrame, keys: list[str]) -> DataFrame:
    return _part(weekly, keys, yes=F.col("csat"), no=F.col("dsat"),
                 ht_sum=F.col("handling_time"),
                 ht_n=F.when(F.col("handling_time").isNotNull(), 1))


def _attendance_parts(week_att: DataFrame, keys: list[str]) -> DataFrame:
    return _part(week_att, keys,
                 on_time=F.when(on_time(F.col("attendance_type")), F.col("total_attendance"))
                 .otherwise(0),
                 att_days=F.col("total_attendance"))


def _qa_parts(week_qa: DataFrame, keys: list[str]) -> DataFrame:
    return _part(week_qa, keys, qa_sum=F.col("total_score"),
                 qa_n=F.when(F.col("total_score").isNotNull(), 1))


def agent_week_scorecard(weekly: DataFrame, week_att: DataFrame, week_qa: DataFrame) -> DataFrame:
    """Per agent and work week: volume, satisfied, dissatisfied, rate, handling
    time, QA score, on-time share and status, from every source that has the
    agent-week."""
    keys = ["employee_code", "date_week"]
    stacked = (_contact_parts(weekly, keys)
               .unionByName(_attendance_parts(week_att, keys))
               .unionByName(_qa_parts(week_qa.withColumnRenamed("emp_code", "employee_code"), keys)))
    out = _scores(_sum_parts(stacked, keys))
    return out.select("employee_code", "date_week", "total", "yes", "no", "yes_rate",
                      "handling_time", "qa_score", "on_time_share",
                      status_of(F.col("yes"), F.col("no")).alias("status"))


def channel_kpi_cards(weekly: DataFrame, week_att: DataFrame, week_qa: DataFrame,
                      agents: DataFrame, calendar: DataFrame,
                      department_to_lob: dict[str, str]) -> DataFrame:
    """Per line of business and calendar work week: volume, satisfied,
    dissatisfied, rate, QA score and on-time share, each beside last week's.

    QA audits and attendance count for a line of business through the
    distinct (emp_code, lob) pairs of the roster.
    """
    keys = ["channel", "date_week"]
    lob_of = F.create_map(*[x for d, l in department_to_lob.items() for x in (F.lit(d), F.lit(l))])
    contacts = _contact_parts(weekly.withColumn("channel", lob_of[F.col("channel")]), keys)
    lobs = list(department_to_lob.values())
    pairs = (agents.filter(F.col("lob").isin(lobs))
             .select("emp_code", F.col("lob").alias("channel")).distinct())
    att = _attendance_parts(week_att.withColumnRenamed("employee_code", "emp_code")
                            .join(pairs, "emp_code"), keys)
    qa = _qa_parts(week_qa.join(pairs, "emp_code"), keys)
    sums = _scores(_sum_parts(contacts.unionByName(att).unionByName(qa), keys))
    spine = week_spine(calendar).withColumn("channel", F.explode(F.array(*[F.lit(l) for l in lobs])))
    cards = spine.join(sums, keys, "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint")) \
        .withColumn("yes", F.coalesce(F.col("yes"), F.lit(0)).cast("bigint")) \
        .withColumn("no", F.coalesce(F.col("no"), F.lit(0)).cast("bigint"))
    out = attach_prior(cards, ["channel"], "date_week", "prior_date_week",
                       ["total", "yes_rate", "qa_score", "on_time_share"])
    return out.select("channel", "date_week", "total", "yes", "no", "yes_rate", "qa_score",
                      "on_time_share", "prior_total", "prior_yes_rate", "prior_qa_score",
                      "prior_on_time_share")


def monthly_overview(weekly: DataFrame, daily: DataFrame, week_qa: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Per calendar month: calls, chats and emails with change from the month
    before, handling times, overall satisfaction and QA score."""
    months = day_attributes(calendar, "years", "months", key="date_week")
    wk = weekly.join(months, "date_week")
    vol = F.col("csat") + F.col("dsat")
    per_month = wk.groupBy("years", "months").agg(
        F.sum(F.when(F.col("channel") == "calls", vol)).alias("calls"),
        F.sum(F.when(F.col("channel") == "chats", vol)).alias("chats"),
        F.sum(F.when(F.col("channel") == "emails", vol)).alias("emails"),
        F.avg(F.when(F.col("channel") == "calls", F.col("handling_time"))).alias("aht_calls"),
        F.avg(F.when(F.col("channel") == "chats", F.col("handling_time"))).alias("aht_chats"))
    rate = (daily.join(day_attributes(calendar, "years", "months"), "date_idx")
            .groupBy("years", "months")
            .agg(safe_ratio(F.sum("yes_rate"), F.sum("rates")).alias("all_rate")))
    qa = (week_qa.join(months, "date_week").groupBy("years", "months")
          .agg((F.avg("total_score") / 100).alias("qa_score")))
    spine = month_spine(calendar).withColumn("prior_month_key", F.col("month_key") - 1)
    cur = (spine.join(per_month, ["years", "months"], "left")
           .join(rate, ["years", "months"], "left")
           .join(qa, ["years", "months"], "left"))
    for c in ("calls", "chats", "emails"):
        cur = cur.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    out = attach_prior(cur, [], "month_key", "prior_month_key", ["calls", "chats", "emails"])
    return out.select("years", "months", "calls", "chats", "emails",
                      (F.col("calls") - F.col("prior_calls")).alias("calls_change"),
                      (F.col("chats") - F.col("prior_chats")).alias("chats_change"),
                      (F.col("emails") - F.col("prior_emails")).alias("emails_change"),
                      "aht_calls", "aht_chats", "all_rate", "qa_score")


def _overview_sums(calendar: DataFrame) -> DataFrame:
    """The sums of the monthly overview that a day's contacts enter.

    Contacts of a Monday-Friday day enter their weekly rollup, which lies in the
    month of its ``date_week``.  The overall rate goes by the month of the day:
    where that is the same month, the rollup row counts for the rate too
    (``in_rate``); other days have a row of their own for it.
    """
    days = day_attributes(calendar, F.col("years").alias("_y"), F.col("months").alias("_m"))
    week_month = day_attributes(calendar, "years", "months", key="date_week")
    keyed = days.join(week_keys(calendar).drop("week_start"), "date_idx", "left").join(week_month, "date_week", "left")
    same_month = F.coalesce((F.col("years") == F.col("_y")) & (F.col("months") == F.col("_m")), F.lit(False))
    rollup = F.when(F.col("date_week").isNotNull(),
                    F.struct("date_week", "years", "months", same_month.alias("in_rate")))
    rate = F.when(~same_month, F.struct(F.lit(None).cast("bigint").alias("date_week"), F.col("_y").alias("years"),
                                        F.col("_m").alias("months"), F.lit(True).alias("in_rate")))
    return F.broadcast(keyed.select("date_idx", F.explode(F.array_compact(F.array(rollup, rate))).alias("_s"))
                       .select("date_idx", "_s.*"))


def monthly_overview_from_feeds(feeds: dict, week_qa: DataFrame, calendar: DataFrame) -> DataFrame:
    """``monthly_overview`` computed with a single scan of each feed.

    The calendar says which sums a contact enters, so one aggregate gives both
    the weekly rollups (per work week, agent and category) and the ratings per
    month, and only these sums are shuffled.  The weekly handling time is the
    truncated mean, exactly as in the weekly rollup.
    """
    from switchboard.functions.durations import hms_seconds
    stacked = None
    for channel, feed in feeds.items():
        aht = hms_seconds(F.col("aht")) if channel.has_aht else F.lit(None).cast("bigint")
        part = feed.select(F.lit(channel.department).alias("channel"), "date_idx", "emp_code",
                           "catg_id", "rating", aht.alias("_aht"))
        stacked = part if stacked is None else stacked.unionAll(part)
    r, in_week = F.col("rating"), F.col("date_week").isNotNull()
    sums = (stacked.join(_overview_sums(calendar), "date_idx")
            .groupBy("channel", "date_week", F.when(in_week, F.col("emp_code")).alias("emp_code"),
                     F.when(in_week, F.col("catg_id")).alias("catg_id"), "years", "months")
            .agg(F.count_if(in_week & r.isin(0, 1)).alias("vol"),
                 F.count_if(F.col("in_rate") & (r == 0)).alias("yes"),
                 F.count_if(F.col("in_rate") & r.isNotNull()).alias("rates"),
                 F.when(in_week, F.expr("sum(_aht) div nullif(count(_aht), 0)")).alias("handling_time")))
    per_month = sums.groupBy("years", "months").agg(
        *[F.sum(F.when(F.col("channel") == c, F.col("vol"))).alias(c) for c in ("calls", "chats", "emails")],
        F.avg(F.when(F.col("channel") == "calls", F.col("handling_time"))).alias("aht_calls"),
        F.avg(F.when(F.col("channel") == "chats", F.col("handling_time"))).alias("aht_chats"),
        safe_ratio(F.sum("yes"), F.sum("rates")).alias("all_rate"))
    months = day_attributes(calendar, "years", "months", key="date_week")
    qa = (week_qa.join(months, "date_week").groupBy("years", "months")
          .agg((F.avg("total_score") / 100).alias("qa_score")))
    spine = month_spine(calendar).withColumn("prior_month_key", F.col("month_key") - 1)
    cur = spine.join(per_month, ["years", "months"], "left").join(qa, ["years", "months"], "left")
    for c in ("calls", "chats", "emails"):
        cur = cur.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    out = attach_prior(cur, [], "month_key", "prior_month_key", ["calls", "chats", "emails"])
    return out.select("years", "months", "calls", "chats", "emails",
                      (F.col("calls") - F.col("prior_calls")).alias("calls_change"),
                      (F.col("chats") - F.col("prior_chats")).alias("chats_change"),
                      (F.col("emails") - F.col("prior_emails")).alias("emails_change"),
                      "aht_calls", "aht_chats", "all_rate", "qa_score")


def contacts_by_weekday(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rated volume per day of the week; the share's denominator is a window
    over the (at most seven) weekday rows."""
    per = (daily.join(day_attributes(calendar, "days_week", "days_name"), "date_idx")
           .groupBy("days_week", "days_name").agg(F.sum("rates").alias("contacts")))
    return per.withColumn("share", safe_ratio("contacts", F.sum("contacts").over(Window.partitionBy())))


def attendance_mix(week_att: DataFrame) -> DataFrame:
    """Days and share per attendance type (exact text) over the whole period;
    the window runs over the handful of type rows."""
    per = week_att.groupBy("attendance_type").agg(F.sum("total_attendance").alias("days"))
    return per.withColumn("share", safe_ratio("days", F.sum("days").over(Window.partitionBy())))


def agent_activity(agents: DataFrame, account_states: DataFrame, calendar: DataFrame,
                   feeds: list[DataFrame]) -> DataFrame:
    """Each roster row with hire day, line of business, account state and its
    monthly contact history (one row with NULL month and 0 contacts if none)."""
    rows = None
    for feed in feeds:
        part = feed.select("emp_code", "date_idx")
        rows = part if rows is None else rows.unionAll(part)
    history = (rows.join(day_attributes(calendar, "years", "months"), "date_idx")
               .groupBy("emp_code", "years", "months").agg(F.count(F.lit(1)).alias("contacts")))
    hire = day_attributes(calendar, F.col("dates").alias("hire_day"), key="hire_date")
    states = account_states.select(F.col("idx").alias("acct_status"), "status_type")
    base = (agents.select(F.col("idx").alias("agent_idx"), "emp_code", "lob", "hire_date",
                          "acct_status")
            .join(hire, "hire_date", "left")
            .join(states, "acct_status", "left"))
    return (base.join(history, "emp_code", "left")
            .select("agent_idx", "emp_code", "lob", "hire_day", "status_type", "years", "months",
                    F.coalesce(F.col("contacts"), F.lit(0)).alias("contacts")))


def qa_by_team(week_qa: DataFrame, agents: DataFrame) -> DataFrame:
    """QA score per line of business plus 'All' over the same audits counted
    once each (a code on two teams counts in both teams but once in 'All')."""
    pairs = agents.select("emp_code", "lob").distinct()
    by_lob = (week_qa.join(pairs, "emp_code").groupBy(F.col("lob").alias("team"))
              .agg((F.avg("total_score") / 100).alias("qa_score"),
                   F.count(F.lit(1)).alias("evaluations")))
    known = week_qa.join(agents.select("emp_code"), "emp_code", "left_semi")
    overall = known.agg((F.avg("total_score") / 100).alias("qa_score"),
                        F.count(F.lit(1)).alias("evaluations")) \
        .select(F.lit("All").alias("team"), "qa_score", "evaluations")
    return by_lob.unionByName(overall)


def qa_leaderboard(week_qa: DataFrame) -> DataFrame:
    """Every audited agent ranked by mean QA score (ties share a rank)."""
    per = (week_qa.groupBy("emp_code")
           .agg((F.avg("total_score") / 100).alias("qa_score"),
                F.count(F.lit(1)).alias("evaluations"))
           .filter(F.col("qa_score").isNotNull()))
    return competition_rank(per, "qa_score").select("emp_code", "qa_score", "evaluations", "rank")


def qa_monthly_trend(week_qa: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly QA score beside the previous month's, with evaluations."""
    qa = (week_qa.join(day_attributes(calendar, "years", "months", key="date_week"), "date_week")
          .groupBy("years", "months")
          .agg((F.avg("total_score") / 100).alias("qa_score"),
               F.count(F.lit(1)).alias("evaluations")))
    spine = month_spine(calendar).withColumn("prior_month_key", F.col("month_key") - 1)
    cur = spine.join(qa, ["years", "months"], "left") \
        .withColumn("evaluations", F.coalesce(F.col("evaluations"), F.lit(0)))
    out = attach_prior(cur, [], "month_key", "prior_month_key", ["qa_score"])
    return out.select("years", "months", "qa_score", "prior_qa_score", "evaluations")


def agent_weekly_review(weekly_one_channel: DataFrame) -> DataFrame:
    """Per work week and agent of one channel: volume, rate, mean of the
    per-category truncated handling times, and Good/Review status."""
    out = (weekly_one_channel.groupBy("date_week", "employee_code")
           .agg(F.sum("csat").alias("csat"), F.sum("dsat").alias("dsat"),
                F.avg("handling_time").alias("handling_time_s")))
    return out.select("date_week", "employee_code",
                      (F.col("csat") + F.col("dsat")).alias("total"), "csat", "dsat",
                      safe_ratio("csat", F.col("csat") + F.col("dsat")).alias("yes_rate"),
                      "handling_time_s", status_of(F.col("csat"), F.col("dsat")).alias("status"))


def reconcile_daily_weekly(weekly: DataFrame, daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rated contacts per channel and week counted through the weekly rollup
    and through the daily summary over the week's Monday-Friday days."""
    w = (weekly.groupBy("channel", "date_week")
         .agg(F.sum(F.col("csat") + F.col("dsat")).alias("weekly_rated")))
    d = (daily.join(week_keys(calendar).drop("week_start"), "date_idx")
         .groupBy(F.col("department").alias("channel"), "date_week")
         .agg(F.sum(F.col("yes_rate") + F.col("no_rate")).alias("daily_rated")))
    out = w.join(d, ["channel", "date_week"], "full")
    wr = F.coalesce(F.col("weekly_rated"), F.lit(0)).cast("bigint")
    dr = F.coalesce(F.col("daily_rated"), F.lit(0)).cast("bigint")
    return out.select("channel", "date_week", wr.alias("weekly_rated"), dr.alias("daily_rated"),
                      (wr == dr).alias("matches"))


def category_mix_by_channel(daily: DataFrame, calendar: DataFrame, category: DataFrame,
                            departments=("calls", "chats", "emails")) -> DataFrame:
    """Contact-reason mix per department and calendar month: rated contacts
    per reason, its share of the department's month, and the change of that
    share from the previous calendar month.

    The spine is every calendar month x department x reason (bounded by the
    calendar and the lookup), so a reason with no contacts shows 0 and the
    previous month is found by ``lag`` over the spine.
    """
    names = category.select(F.col("idx").alias("catg_id"), "category_name")
    per = (daily.join(day_attributes(calendar, "years", "months"), "date_idx")
           .join(names, "catg_id")
           .groupBy("department", "years", "months", "category_name")
           .agg(F.sum("rates").alias("contacts")))
    reasons = names.select(F.sort_array(F.collect_set("category_name"))).scalar()
    spine = (month_spine(calendar).withColumn("prior_month_key", F.col("month_key") - 1)
             .withColumn("department", F.explode(F.array(*[F.lit(d) for d in departments])))
             .withColumn("category_name", F.explode(reasons)))
    cur = (spine.join(per, ["department", "years", "months", "category_name"], "left")
           .withColumn("contacts", F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint")))
    month_total = F.sum("contacts").over(Window.partitionBy("department", "month_key"))
    cur = cur.withColumn("share", safe_ratio("contacts", month_total))
    out = attach_prior(cur, ["department", "category_name"], "month_key", "prior_month_key",
                       ["share"])
    return out.select("department", "years", "months", "category_name", "contacts", "share",
                      "prior_share", (F.col("share") - F.col("prior_share")).alias("share_change"))


def attendance_punctuality_trend(attendances: DataFrame, agents: DataFrame,
                                 calendar: DataFrame) -> DataFrame:
    """Monthly on-time, late and absent days per line of business and hire
    cohort.

    Statuses are compared trimmed and in lower case, so 'LATE' and ' on time'
    count with their plain spellings.  Attendance is first counted per agent
    code, month and status, then joined to the distinct (code, line of
    business, hire date) roster entries: a code listed under several entries
    counts in each.
    """
    status = F.lower(F.trim(F.col("attendance_status")))
    per_agent = (attendances.join(day_attributes(calendar, "years", "months"), "date_idx")
                 .groupBy("emp_code", "years", "months")
                 .agg(F.count(F.lit(1)).alias("days"),
                      F.count_if(status == "on time").alias("on_time_days"),
                      F.count_if(status == "late").alias("late_days"),
                      F.count_if(status == "absent").alias("absent_days")))
    roster = agents.select("emp_code", "lob", "hire_date").distinct()
    out = (per_agent.join(roster, "emp_code")
           .groupBy("lob", "hire_date", "years", "months")
           .agg(*[F.sum(c).alias(c) for c in ("days", "on_time_days", "late_days", "absent_days")]))
    return out.select("lob", F.col("hire_date").cast("bigint").alias("hire_date"), "years", "months",
                      "days", "on_time_days", "late_days", "absent_days",
                      safe_ratio("late_days", F.col("on_time_days") + F.col("late_days")).alias("late_share"),
                      safe_ratio("absent_days", "days").alias("absent_share"))


def agent_tenure_scorecard(weekly: DataFrame, agents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Contact measures by tenure: whole months from an agent's hire day to
    the work week's last weekday.

    Weekly rows are reduced to agent x week first, then joined to the
    distinct (code, hire date) roster entries whose hire date is a calendar
    day; weeks before the hire day are left out.  ``handling_time`` is the
    plain mean of the weekly truncated handling times.
    """
    per_week = (weekly.groupBy("employee_code", "date_week")
                .agg(F.sum("csat").alias("yes"), F.sum("dsat").alias("no"),
                     F.sum("handling_time").alias("ht_sum"),
                     F.count("handling_time").alias("ht_n")))
    hires = (agents.select(F.col("emp_code").alias("employee_code"), "hire_date").distinct()
             .join(day_attributes(calendar, F.col("dates").alias("hire_day"), key="hire_date"),
                   "hire_date"))
    weeks = day_attributes(calendar, F.col("dates").alias("week_day"), key="date_week")
    rows = (per_week.join(weeks, "date_week").join(hires, "employee_code")
            .filter(F.col("week_day") >= F.col("hire_day"))
            .withColumn("tenure_months",
                        F.floor(F.months_between("week_day", "hire_day")).cast("int")))
    out = (rows.groupBy("tenure_months")
           .agg(F.countDistinct("employee_code").alias("agents"),
                F.sum("yes").alias("yes"), F.sum("no").alias("no"),
                F.sum("ht_sum").alias("ht_sum"), F.sum("ht_n").alias("ht_n")))
    return out.select("tenure_months", "agents", (F.col("yes") + F.col("no")).alias("total"),
                      "yes", "no", safe_ratio("yes", F.col("yes") + F.col("no")).alias("yes_rate"),
                      safe_ratio("ht_sum", "ht_n").alias("handling_time"))
