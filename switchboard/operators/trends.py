"""How contact figures move: restated weeks, what drives the satisfaction rate,
and days with unusual volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.formatting import safe_ratio
from switchboard.operators.calendar import day_attributes, month_key, week_keys


def _stacked(feeds: dict[S.Channel, DataFrame], name: str, *columns: str) -> DataFrame:
    out = None
    for channel, feed in feeds.items():
        part = feed.select(F.lit(getattr(channel, name)).alias("channel"), *columns)
        out = part if out is None else out.unionAll(part)
    return out


def weekly_rate_restatement(feeds: dict[S.Channel, DataFrame], calendar: DataFrame) -> DataFrame:
    """Each channel's weekly satisfaction rate when the week closed and now.

    A delivery stands until the contact's next one arrives.  It counts in the
    final figures of its week if there is no next one, and in the first figures
    if it arrived before the week closed and the next one did not.  One
    aggregation by contact thus gives both, also when a contact changes weeks.
    """
    delivery = F.struct("received_at", "date_idx", "rating")
    contacts = (_stacked(feeds, "department", "contact_id", "received_at", "date_idx", "rating")
                .groupBy("channel", "contact_id").agg(F.sort_array(F.collect_set(delivery)).alias("all")))
    followed = F.zip_with("all", F.slice("all", F.lit(2), F.size("all")), lambda one, after: F.struct(
        one["date_idx"].alias("date_idx"), one["rating"].alias("rating"), one["received_at"].alias("received_at"),
        after["received_at"].alias("next_at")))
    closes = F.date_add("week_start", 7).cast("timestamp_ntz")
    rows = (contacts.select("channel", F.inline(followed)).join(week_keys(calendar), "date_idx")
            .withColumn("final", F.col("next_at").isNull())
            .withColumn("first", (F.col("received_at") < closes) & (F.col("final") | (F.col("next_at") >= closes)))
            .where("first or final"))
    satisfied, rated = F.col("rating") == 0, F.col("rating").isin(0, 1)
    sums = rows.groupBy("channel", "date_week").agg(*(
        F.count_if(F.col(when) & what).alias(f"{when}_{name}")
        for when in ("first", "final") for name, what in (("rated", rated), ("satisfied", satisfied))))
    return (sums.withColumn("first_rate", safe_ratio("first_satisfied", "first_rated"))
            .withColumn("final_rate", safe_ratio("final_satisfied", "final_rated"))
            .select("channel", "date_week", "first_rated", "final_rated", "first_rate", "final_rate",
                    (F.col("final_rate") - F.col("first_rate")).alias("rate_change")))


def satisfaction_change_drivers(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The monthly change of the overall satisfaction rate, split by channel and
    contact reason into other contacts (mix) and other ratings (rate).

    Every month's sums count for that month and as the prior ones of the next,
    so both meet in one small aggregation.  The effects of a month add up to the
    change of its rate.
    """
    segment = ["department", "catg_id"]
    months = calendar.select("years", "months", month_key(F.col("years"), F.col("months")).alias("month_key")).distinct()
    sums = (daily.join(day_attributes(calendar, "years", "months"), "date_idx")
            .groupBy(month_key(F.col("years"), F.col("months")).alias("own_key"), *segment)
            .agg(F.sum("yes_rate").alias("yes"), F.sum("rates").alias("n")))
    zero = F.lit(0).cast("bigint")
    both = F.array(F.struct(F.col("own_key").alias("month_key"), F.col("yes"), F.col("n"), zero.alias("prior_yes"), zero.alias("prior_n")),
                   F.struct((F.col("own_key") + 1).alias("month_key"), zero.alias("yes"), zero.alias("n"),
                            F.col("yes").alias("prior_yes"), F.col("n").alias("prior_n")))
    counts = ("yes", "n", "prior_yes", "prior_n")
    month = Window.partitionBy("month_key")
    rows = (sums.select(*segment, F.inline(both)).groupBy("month_key", *segment).agg(*(F.sum(c).alias(c) for c in counts))
            .select("*", *(F.sum(c).over(month).alias(f"all_{c}") for c in counts))
            .where("all_n > 0 and all_prior_n > 0 and (n > 0 or prior_n > 0)")
            .withColumn("share", F.col("n") / F.col("all_n")).withColumn("prior_share", F.col("prior_n") / F.col("all_prior_n"))
            .withColumn("rate", safe_ratio("yes", "n")).withColumn("prior_rate", safe_ratio("prior_yes", "prior_n")))
    rate, prior = F.coalesce("rate", "prior_rate"), F.coalesce("prior_rate", "rate")
    overall = F.col("all_yes") / F.col("all_n") + F.col("all_prior_yes") / F.col("all_prior_n")
    return (rows.join(F.broadcast(months), "month_key")
            .select("years", "months", *segment, "share", "prior_share", "rate", "prior_rate",
                    ((F.col("share") - F.col("prior_share")) * (rate + prior - overall) / 2).alias("mix_effect"),
                    ((rate - prior) * (F.col("share") + F.col("prior_share")) / 2).alias("rate_effect")))


def _median(values: Column) -> Column:
    return F.percentile(values, F.lit(0.5))


def unusual_days(feeds: dict[S.Channel, DataFrame], calendar: DataFrame, weeks: int = 4, limit: float = 5.19) -> DataFrame:
    """Workdays on which a channel's contacts were far from what is normal.

    Normal is the median of the same weekday over the weeks around the day, and
    far is more than ``limit`` times the channel's median deviation; neither is
    moved by the unusual days themselves.
    """
    latest = (_stacked(feeds, "lob", "contact_id", "received_at", "date_idx")
              .groupBy("channel", "contact_id").agg(F.max_by("date_idx", "received_at").alias("date_idx")))
    volume = latest.groupBy("channel", "date_idx").agg(F.count("*").alias("contacts"))
    days = (calendar.where("days_week < 6").select(F.col("idx").alias("date_idx"), "days_week", F.unix_date("dates").alias("day"))
            .withColumn("channel", F.explode(F.array(*(F.lit(c.lob) for c in feeds)))))
    near = Window.partitionBy("channel", "days_week").orderBy("day").rangeBetween(-7 * weeks, 7 * weeks)
    rows = (days.join(volume, ["channel", "date_idx"], "left").fillna(0, ["contacts"])
            .withColumn("expected", _median(F.col("contacts")).over(near))
            .withColumn("deviation", F.col("contacts") / F.nullif("expected", F.lit(0.0)) - 1))
    usual = _median(F.abs("deviation")).over(Window.partitionBy("channel"))
    return rows.withColumn("usual", usual).select(
        "channel", "date_idx", "contacts", "expected", "deviation",
        F.when(F.col("expected") == 0, F.col("contacts") > 0).otherwise(F.abs("deviation") > limit * F.col("usual")).alias("is_unusual"))
