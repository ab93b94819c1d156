"""Agents' punctuality and risk: badge punches against the attendance record,
and agents whose quality and punctuality fall together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.durations import seconds_between
from switchboard.operators.calendar import day_attributes, month_spine
from switchboard.operators.periods import attach_prior


def shift_adherence(punches: DataFrame, attendances: DataFrame, calendar: DataFrame) -> DataFrame:
    """Late minutes, late days and no-shows per agent and month, and the days
    on which no attendance row says what the punches show.

    Punches and attendance rows meet in one aggregation by day and agent.  Of
    several rows that contradict each other, one that agrees is enough.
    """
    status = F.lower(F.trim("attendance_status"))
    rows = (punches.select("date_idx", "emp_code", "shift_start", "punched_at", F.lit(True).alias("scheduled"))
            .unionByName(attendances.select("date_idx", "emp_code", status.alias("status")), allowMissingColumns=True))
    days = (rows.groupBy("date_idx", "emp_code")
            .agg(F.max("scheduled").alias("scheduled"), F.min("shift_start").alias("shift_start"), F.min("punched_at").alias("arrival"),
                 F.collect_set(F.when(F.col("status").isin("absent", "late", "on time"), F.col("status"))
                               .when(F.col("status").isNotNull(), "other")).alias("recorded"))
            .where("scheduled"))
    no_show = F.col("arrival").isNull()
    late = F.coalesce(F.col("arrival") > F.col("shift_start"), F.lit(False))
    shown = F.when(no_show, "absent").when(late, "late").otherwise("on time")
    return (days.join(day_attributes(calendar, "years", "months"), "date_idx")
            .groupBy("emp_code", "years", "months")
            .agg(F.count("*").alias("shifts"), F.count_if(no_show).alias("no_shows"), F.count_if(late).alias("late_days"),
                 (F.coalesce(F.sum(F.when(late, seconds_between("shift_start", "arrival"))), F.lit(0)).cast("double") / 60).alias("late_minutes"),
                 F.count_if((F.size("recorded") > 0) & ~F.array_contains("recorded", shown)).alias("conflicts")))


def risk_alerts(week_qa: DataFrame, week_attendance: DataFrame, agents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Agents whose quality score and punctuality both fell from the month
    before, and for how many months running.

    Every roster code has a row for every month of the calendar, so a run ends
    at a month without data as it ends at a better one.
    """
    month_of = day_attributes(calendar, "years", "months", key="date_week")
    key = ["emp_code", "years", "months"]
    on_time = F.lower("attendance_type") == "on time"
    days = F.col("total_attendance")
    attended = week_attendance.withColumnRenamed("employee_code", "emp_code").join(month_of, "date_week").select(
        *key, days.alias("days"), F.when(on_time, days).otherwise(0).alias("on_time"))
    audited = week_qa.join(month_of, "date_week").select(*key, "total_score")
    measures = (attended.unionByName(audited, allowMissingColumns=True).groupBy(*key)
                .agg((F.avg("total_score") / 100).alias("qa_score"), (F.sum("on_time") / F.sum("days")).alias("on_time_share")))
    months = month_spine(calendar).agg(F.collect_list(F.struct("years", "months", "month_key"))).scalar()
    spine = (agents.select("emp_code").distinct().select("emp_code", F.inline(months))
             .withColumn("prior_month_key", F.col("month_key") - 1))
    rows = attach_prior(spine.join(measures, key, "left"), ["emp_code"], "month_key", "prior_month_key", ["qa_score", "on_time_share"])
    both = [F.col(c) < F.col(f"prior_{c}") for c in ("qa_score", "on_time_share")]
    known = both[0].isNotNull() & both[1].isNotNull()
    rows = rows.withColumn("is_alert", F.when(known, both[0] & both[1]))
    # A run of alerts lies between two months without one.
    falling = F.coalesce(F.col("is_alert"), F.lit(False)).cast("int")
    in_order = Window.partitionBy("emp_code").orderBy("month_key")
    in_run = Window.partitionBy("emp_code", "run").orderBy("month_key")
    return (rows.withColumn("run", F.sum(1 - falling).over(in_order))
            .select(*key, "qa_score", "on_time_share", "prior_qa_score", "prior_on_time_share", "is_alert",
                    F.sum(falling).over(in_run).cast("int").alias("falling_months")))
