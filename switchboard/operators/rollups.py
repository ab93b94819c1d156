"""The reporting views: daily summary, weekly rollups, QA score, attendance.

Each rollup aggregates raw rows once.  Day-level keys come from the calendar
through a broadcast hash join (the calendar is bounded by its date span), and
every aggregate is an ordinary ``groupBy`` so Spark combines rows map-side
before the shuffle; a hot agent or day costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds
from switchboard.operators.calendar import week_keys


def _rating_counts(rating: str = "rating"):
    r = F.col(rating)
    return (F.count_if(r == 0).alias("yes_rate"), F.count_if(r == 1).alias("no_rate"),
            F.count(r).alias("rates"))


def daily_summary(feeds: dict[S.Channel, DataFrame]) -> DataFrame:
    """Per department, day and category: counts of rating 0, rating 1 and of
    any non-NULL rating.  Weekends and unknown days stay; NULL categories
    form their own group."""
    stacked = None
    for channel, feed in feeds.items():
        part = feed.select(F.lit(channel.department).alias("department"),
                           F.col("date_idx").cast("bigint").alias("date_idx"),
                           F.col("catg_id").cast("bigint").alias("catg_id"), "rating")
        stacked = part if stacked is None else stacked.unionAll(part)
    return stacked.groupBy("department", "date_idx", "catg_id").agg(*_rating_counts())


def weekly_contacts(feed: DataFrame, calendar: DataFrame, with_handling_time: bool) -> DataFrame:
    """Weekly rollup of one contact feed per agent and category.

    Rows on Monday-Friday calendar days count (inner join to the week keys);
    ``handling_time`` is the mean parsed handling time truncated to whole
    seconds, over rows where it parses; csat/dsat count ratings 0 and 1.
    """
    rows = feed.join(week_keys(calendar).drop("week_start"), "date_idx")
    aggs = []
    if with_handling_time:
        aht = hms_seconds(F.col("aht"))
        aggs.append(F.expr("sum(_aht) div nullif(count(_aht), 0)").alias("handling_time"))
        rows = rows.withColumn("_aht", aht)
    aggs += [F.count_if(F.col("rating") == 0).alias("csat"),
             F.count_if(F.col("rating") == 1).alias("dsat")]
    return (rows.groupBy("date_week", F.col("emp_code").alias("employee_code"),
                         F.col("catg_id").cast("bigint").alias("category_type"))
            .agg(*aggs))


def week_calls(phone: DataFrame, calendar: DataFrame) -> DataFrame:
    return weekly_contacts(phone, calendar, True)


def week_chats(chats: DataFrame, calendar: DataFrame) -> DataFrame:
    return weekly_contacts(chats, calendar, True)


def week_emails(email: DataFrame, calendar: DataFrame) -> DataFrame:
    return weekly_contacts(email, calendar, False)


def weekly_channel_rows(feeds: dict[S.Channel, DataFrame], calendar: DataFrame) -> DataFrame:
    """The three weekly rollups stacked, tagged with the channel's department
    name ('calls', 'chats', 'emails'); email rows have a NULL handling time."""
    out = None
    for channel, feed in feeds.items():
        part = weekly_contacts(feed, calendar, channel.has_aht)
        if not channel.has_aht:
            part = part.withColumn("handling_time", F.lit(None).cast("bigint"))
        part = part.select(F.lit(channel.department).alias("channel"), "date_week",
                           "employee_code", "category_type", "handling_time", "csat", "dsat")
        out = part if out is None else out.unionAll(part)
    return out


def week_attendance(attendances: DataFrame, calendar: DataFrame, agents: DataFrame) -> DataFrame:
    """Days per work week, agent and attendance status (exact text) for agents
    on the roster.  The roster check is a semi join on the distinct codes, so
    a code listed twice still counts each attendance row once."""
    rows = attendances.join(week_keys(calendar).drop("week_start"), "date_idx")
    counted = (rows.groupBy("date_week", F.col("emp_code").alias("employee_code"),
                            F.col("attendance_status").alias("attendance_type"))
               .agg(F.count(F.lit(1)).alias("total_attendance")))
    roster = agents.select(F.col("emp_code").alias("employee_code"))
    return counted.join(roster, "employee_code", "left_semi") \
        .select("date_week", "employee_code", "attendance_type", "total_attendance")


def week_qa_score(qa: DataFrame) -> DataFrame:
    """Half the summed scores per audit day and agent, rounded half away from
    zero; two audits of one day add up.  ``date_week`` is the audit day."""
    return (qa.groupBy(F.col("date_idx").cast("bigint").alias("date_week"), "emp_code")
            .agg(F.sum(F.col("score1") + F.col("score2")).alias("_s"))
            .select("date_week", "emp_code",
                    F.round(F.col("_s") / 2).cast("bigint").alias("total_score")))
