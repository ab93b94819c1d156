"""Feed profiles: arrival delay, approximate distinct agents and handling-time
quantiles, and a seasonal daily-volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds
from switchboard.functions.formatting import safe_ratio
from switchboard.operators.calendar import day_attributes, week_keys


def _stack(feeds: dict[S.Channel, DataFrame], *columns) -> DataFrame:
    out = None
    for channel, feed in feeds.items():
        part = feed.select(F.lit(channel.lob).alias("channel"), *columns)
        out = part if out is None else out.unionAll(part)
    return out


def late_arrival_profile(feeds: dict[S.Channel, DataFrame], calendar: DataFrame) -> DataFrame:
    """Rows per channel and days between the contact's day and its arrival."""
    rows = _stack(feeds, "date_idx", "received_at").join(day_attributes(calendar, "dates"), "date_idx")
    days_late = F.datediff(F.to_date("received_at"), F.col("dates")).cast("int")
    per = rows.groupBy("channel", days_late.alias("days_late")).agg(F.count(F.lit(1)).alias("contacts"))
    # The share's window runs over one channel's distinct delays (a few hundred rows).
    return per.withColumn("share", safe_ratio("contacts",
                                              F.sum("contacts").over(Window.partitionBy("channel"))))


def approx_active_agents(feeds: dict[S.Channel, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct agents (HyperLogLog++) and exact rows per channel and day."""
    return (_stack(feeds, "date_idx", "emp_code")
            .groupBy("channel", "date_idx")
            .agg(F.approx_count_distinct("emp_code", rsd).alias("agents"),
                 F.count(F.lit(1)).alias("contacts")))


def approx_handle_time_quantiles(feeds: dict[S.Channel, DataFrame], calendar: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of parsed handling time per
    channel and work week; the sketch merges map-side like any aggregate."""
    rows = (_stack(feeds, "date_idx", hms_seconds(F.col("aht")).alias("aht_seconds"))
            .filter(F.col("aht_seconds").isNotNull())
            .join(week_keys(calendar).drop("week_start"), "date_idx"))
    q = F.percentile_approx("aht_seconds", [0.5, 0.9], accuracy)
    return (rows.groupBy("channel", "date_week")
            .agg(F.count(F.lit(1)).alias("contacts"), q.alias("_q"))
            .select("channel", "date_week", "contacts",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def daily_volume(feeds: dict[S.Channel, DataFrame], calendar: DataFrame) -> DataFrame:
    """Stored contact rows per channel and calendar day, 0 on days without any."""
    counts = (_stack(feeds, "date_idx").groupBy("channel", "date_idx")
              .agg(F.count(F.lit(1)).alias("contacts")))
    spine = calendar.select(F.col("idx").cast("bigint").alias("date_idx"), "dates") \
        .withColumn("channel", F.explode(F.array(*[F.lit(c.lob) for c in feeds])))
    return (spine.join(counts, ["channel", "date_idx"], "left")
            .select("channel", "dates", F.coalesce(F.col("contacts"), F.lit(0)).alias("contacts")))


def forecast_daily_volume(volume: DataFrame, cutoff, horizon_end, half_life: float = 2.0) -> DataFrame:
    """Forecast each future day as its weekday's mean over the whole history up
    to ``cutoff``, times the channel's recent level against these means.

    For the level, a week counts half as much as one ``half_life`` weeks later.
    Weeks without any contact, such as shutdown weeks, don't count at all.
    ``cutoff`` and ``horizon_end`` are date Columns; history is one row per
    channel and day, so every step runs on bounded data.
    """
    hist = (volume.filter(F.col("dates") <= cutoff).withColumn("_dow", F.dayofweek("dates"))
            .withColumn("_week", F.date_sub("dates", F.col("_dow") - 1)))
    age = F.row_number().over(Window.partitionBy("channel").orderBy(F.col("_week").desc())) - 1
    weeks = (hist.groupBy("channel", "_week").agg(F.sum("contacts").alias("_total")).filter(F.col("_total") > 0)
             .select("channel", "_week", F.pow(F.lit(0.5), age / half_life).alias("_weight")))
    profile = (hist.join(weeks, ["channel", "_week"]).groupBy("channel", "_dow")
               .agg(F.avg("contacts").alias("_mean"), F.count(F.lit(1)).alias("basis_days"),
                    F.sum(F.col("contacts") * F.col("_weight")).alias("_recent"), F.sum("_weight").alias("_weights")))
    channel = Window.partitionBy("channel")
    level = F.sum("_recent").over(channel) / F.sum(F.col("_mean") * F.col("_weights")).over(channel)
    profile = profile.select("channel", "_dow", "basis_days", (F.col("_mean") * level).alias("forecast_contacts"))
    days = (volume.select("channel").distinct()
            .select("channel", F.explode(F.sequence(F.date_add(cutoff, 1), horizon_end)).alias("dates")))
    return (days.withColumn("_dow", F.dayofweek("dates"))
            .join(profile, ["channel", "_dow"], "left")
            .select("channel", "dates", (F.weekday("dates") + 1).alias("days_week"),
                    F.coalesce(F.col("forecast_contacts"), F.lit(0.0)).alias("forecast_contacts"),
                    F.coalesce(F.col("basis_days"), F.lit(0)).alias("basis_days")))
