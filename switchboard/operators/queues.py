"""The waiting logs of the live channels: half-hour service, resolution times,
visits and staffing.

A wait is one ``contact_id`` and ``queued_at`` of a channel; repeated rows of
the log are the same wait.  Times are wall-clock times without a zone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds, seconds_between
from switchboard.operators.calendar import day_attributes

HALF_HOUR = "30 minutes"
# A customer counts as served in time after this many seconds in the queue.
ANSWER_TARGET = 20
# A contact counts as resolved in time after this many seconds.
RESOLUTION_TARGET = 900


def stacked_logs(queues: dict[S.Channel, DataFrame]) -> DataFrame:
    """All rows of the logs with a plain ``outcome``."""
    out = None
    for channel, queue in queues.items():
        part = queue.select(F.lit(channel.lob).alias("channel"), "contact_id", "queued_at", "ended_at",
                            F.lower(F.trim("outcome")).alias("outcome"))
        out = part if out is None else out.unionAll(part)
    return out


def waits(queues: dict[S.Channel, DataFrame], by_contact: bool = False) -> DataFrame:
    """The logs stacked, each wait once; ``by_contact`` keeps all waits of a
    contact in one partition, so that later steps per contact shuffle nothing."""
    logs = stacked_logs(queues)
    if by_contact:
        logs = logs.repartition("channel", "contact_id")
    return logs.dropDuplicates(["channel", "contact_id", "queued_at"])


def intraday_report(queues: dict[S.Channel, DataFrame]) -> DataFrame:
    """Service level, abandonment, waiting time and peak queue per half hour.

    Each wait enters every half hour it touches, as +1 when it begins there (or
    is still open at its start) and -1 when it ends.  Moments are summed before
    they are put in order, so the running total of a half hour goes over its
    distinct moments -- 1,800 for whole seconds -- however many customers wait.

    Rows are dealt out by the half hour in which they begin, where copies of a
    wait meet too.  So a task sums the moments of a few half hours, not some
    customers of every moment of the year.
    """
    dealt = (stacked_logs(queues).withColumn("first", F.window("queued_at", HALF_HOUR)["start"])
             .repartition("channel", "first"))
    known = (dealt.dropDuplicates(["channel", "first", "contact_id", "queued_at"]).where("ended_at >= queued_at")
             .withColumn("waited", seconds_between("queued_at", "ended_at"))
             .withColumn("last", F.window("ended_at", HALF_HOUR)["start"]))
    half_hour = F.expr(f"interval {HALF_HOUR}")
    pieces = known.withColumn("interval_start", F.explode(F.sequence("first", "last", half_hour)))
    begun = F.col("interval_start") == F.col("first")
    answered = F.col("outcome") == "answered"
    count = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    facts = {"offered": count(begun), "answered": count(begun & answered),
             "abandoned": count(begun & (F.col("outcome") == "abandoned")),
             "in_target": count(begun & answered & (F.col("waited") <= ANSWER_TARGET)),
             "answered_wait": F.when(begun & answered, F.col("waited"))}
    none = {name: F.lit(None).cast("decimal(18, 6)" if name == "answered_wait" else "bigint") for name in facts}
    event = lambda at, change, values: F.struct(at.alias("at"), F.lit(change).cast("bigint").alias("change"),
                                                *(v.alias(k) for k, v in values.items()))
    starts = event(F.greatest("queued_at", "interval_start"), 1, facts)
    ends = F.when(F.col("interval_start") == F.col("last"), event(F.col("ended_at"), -1, none))
    moments = (pieces.select("channel", "interval_start", F.explode(F.array_compact(F.array(starts, ends))).alias("e"))
               .select("channel", "interval_start", "e.*")
               .groupBy("channel", "interval_start", "at")
               .agg(*(F.sum(c).alias(c) for c in ("change", *facts))))
    running = Window.partitionBy("channel", "interval_start").orderBy("at")
    report = (moments.withColumn("open", F.sum("change").over(running))
              .groupBy("channel", "interval_start")
              .agg(*(F.sum(c).alias(c) for c in facts), F.max("open").alias("peak_waiting"))
              .where("offered > 0"))
    return report.select("channel", "interval_start", "offered", "answered", "abandoned", "in_target",
                         (F.col("in_target") / F.col("offered")).alias("service_level"),
                         F.try_divide(F.col("answered_wait").cast("double"), F.nullif("answered", F.lit(0))).alias("avg_wait_s"),
                         "peak_waiting")


def resolution_sla(queues: dict[S.Channel, DataFrame], feeds: dict[S.Channel, DataFrame],
                   category: DataFrame) -> DataFrame:
    """Share of contacts resolved in time per channel and contact reason.

    The resolution time runs from a contact's first answered wait to the end of
    its last one, plus the handling time of its latest delivery.  Waits and
    deliveries meet in one aggregation by contact, whose repeated rows change
    neither minimum, maximum nor latest.
    """
    out = None
    for channel in feeds:
        waited = (queues[channel]
                  .where((F.lower(F.trim("outcome")) == "answered") & (F.col("ended_at") >= F.col("queued_at")))
                  .select("contact_id", "queued_at", "ended_at"))
        handled = feeds[channel].select("contact_id", "received_at", F.struct("catg_id", hms_seconds("aht").alias("aht")).alias("delivery"))
        part = waited.unionByName(handled, allowMissingColumns=True).withColumn("channel", F.lit(channel.lob))
        out = part if out is None else out.unionByName(part)
    contacts = (out.groupBy("channel", "contact_id")
                .agg(F.min("queued_at").alias("queued_at"), F.max("ended_at").alias("ended_at"),
                     F.max_by("delivery", "received_at").alias("delivery"))
                .where("queued_at is not null and delivery.aht is not null")
                .select("channel", F.col("delivery.catg_id").alias("idx"),
                        (seconds_between("queued_at", "ended_at") + F.col("delivery.aht")).alias("seconds")))
    per_reason = contacts.groupBy("channel", "idx").agg(
        F.count("*").alias("contacts"), F.count_if(F.col("seconds") <= RESOLUTION_TARGET).alias("in_target"), F.sum("seconds").alias("seconds"))
    return (per_reason.join(category.select("idx", "category_name"), "idx")
            .groupBy("channel", "category_name")
            .agg(*(F.sum(c).alias(c) for c in ("contacts", "in_target", "seconds")))
            .select("channel", "category_name", "contacts", "in_target",
                    (F.col("in_target") / F.col("contacts")).alias("share"),
                    (F.col("seconds").cast("double") / F.col("contacts")).alias("avg_resolution_s")))


def visits(queues: dict[S.Channel, DataFrame], pause: int = 1800) -> DataFrame:
    """Waits of one contact joined into visits.

    A wait that begins at most ``pause`` seconds after the contact's latest end
    so far belongs to the visit before it.  The last wait of a visit knows what
    the contact has waited up to then; less what it had at the end of the visit
    before, that is the visit.
    """
    end = F.greatest("queued_at", "ended_at")  # the beginning, if the end is missing or earlier
    timed = (waits(queues, by_contact=True).where("queued_at is not null")
             .withColumn("ended_at", end).withColumn("waited", seconds_between("queued_at", "ended_at")))
    contact = Window.partitionBy("channel", "contact_id").orderBy("queued_at")
    so_far = contact.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (timed.select("channel", "contact_id", "queued_at", "outcome",
                         F.first("queued_at").over(so_far).alias("first_start"),
                         F.max("ended_at").over(so_far).alias("visit_end"),
                         F.count("*").over(so_far).alias("waits"), F.sum("waited").over(so_far).alias("waited"),
                         F.lead("queued_at").over(contact).alias("next_start"))
            .where(F.col("next_start").isNull() | (F.col("next_start") > F.col("visit_end") + F.make_interval(secs=F.lit(pause)))))
    before = lambda column, none: F.coalesce(F.lag(column).over(contact), none)
    return last.select("channel", "contact_id", before("next_start", F.col("first_start")).alias("visit_start"), "visit_end",
                       (F.col("waits") - before("waits", F.lit(0)) - 1).alias("transfers"),
                       F.floor(F.col("waited") - before("waited", F.lit(0))).cast("bigint").alias("waited_s"), "outcome")


def agents_needed(load: float, handling_time: float, target: float, seconds: float) -> tuple[int, float]:
    """The fewest agents, more than ``load``, that serve the share ``target`` of
    customers within ``seconds``, and the share they serve (Erlang C)."""
    busy, n = 1.0, 0  # the probability that all of n agents are busy and callers are turned away
    while True:
        n += 1
        busy = load * busy / (n + load * busy)
        if n > load:
            waiting = busy / (1 - load / n * (1 - busy))
            served = 1 - waiting * np.exp(-(n - load) * seconds / handling_time)
            if served >= target:
                return n, float(served)


def staffing_plan(queues: dict[S.Channel, DataFrame], feeds: dict[S.Channel, DataFrame], calendar: DataFrame,
                  target: float = 0.8, seconds: int = ANSWER_TARGET) -> DataFrame:
    """Agents needed per live channel, month, weekday and half hour.

    Arrivals are waits per day on which the channel has any; handling times are
    monthly means of each contact's latest delivery.  Only these averages, one
    row per half hour of the week and month, reach Python.
    """
    days = calendar.select("dates", "years", "months", "days_week")
    begun = (waits(queues).groupBy("channel", F.to_date("queued_at").alias("dates"), F.date_format("queued_at", "HH").alias("hour"),
                                   (F.minute("queued_at") >= 30).alias("late_half")).agg(F.count("*").alias("n"))
             .join(F.broadcast(days), "dates"))
    weekday = ["channel", "years", "months", "days_week"]
    open_days = begun.groupBy(*weekday).agg(F.count_distinct("dates").alias("open_days"))
    half_hour = F.concat("hour", F.when(F.col("late_half"), ":30").otherwise(":00")).alias("half_hour")
    arrivals = (begun.groupBy(*weekday, half_hour).agg(F.sum("n").alias("n")).join(open_days, weekday)
                .withColumn("arrivals", F.col("n") / F.col("open_days")))

    handled = None
    for channel, feed in feeds.items():
        part = feed.select(F.lit(channel.lob).alias("channel"), "contact_id", "received_at", F.struct("date_idx", hms_seconds("aht").alias("aht")).alias("v"))
        handled = part if handled is None else handled.unionAll(part)
    times = (handled.groupBy("channel", "contact_id").agg(F.max_by("v", "received_at").alias("v")).select("channel", "v.*")
             .join(day_attributes(calendar, "years", "months"), "date_idx")
             .groupBy("channel", "years", "months").agg(F.avg("aht").alias("handling_time")))

    @pandas_udf("agents bigint, service_level double")
    def needed(load: pd.Series, handling_time: pd.Series) -> pd.DataFrame:
        found = [(None, None) if pd.isna(a) else agents_needed(a, t, target, seconds) for a, t in zip(load, handling_time)]
        return pd.DataFrame({"agents": pd.array([n for n, _ in found], dtype="Int64"), "service_level": [s for _, s in found]})

    load = F.when(F.col("handling_time") > 0, F.col("arrivals") * F.col("handling_time") / 1800)
    return (arrivals.join(times, ["channel", "years", "months"], "left").withColumn("load", load)
            .withColumn("needed", needed("load", "handling_time"))
            .select(*weekday, "half_hour", "arrivals", "handling_time", "load", "needed.agents", "needed.service_level"))
