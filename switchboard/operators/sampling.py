"""Schedules and simulated activity over any roster and calendar.

Every draw is a hash of (seed, tag, row key) -- see ``functions.draws`` --
so results are repeatable and do not depend on partitioning or retries.
Expansions (roster x workdays, present days x contacts) run as generators
over a hash-partitioned roster: each roster row explodes the bounded list of
calendar days (a scalar subquery) locally and keeps the days since hire, so there is no
nested-loop join and the output spreads over all partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.draws import randint, uniform
from switchboard.functions.text import fold_accents, initial
from switchboard.operators.calendar import eligible_days, hire_cohort_dates

# Contacts a present agent handles per day, inclusive ranges by line of business.
DAILY_CONTACTS = {"Email": (56, 96), "Chat": (20, 40), "Phone": (20, 40)}
# Handling time of a chat or call: whole minutes and extra seconds, inclusive.
HANDLE_MINUTES = (5, 19)
HANDLE_SECONDS = (0, 58)
ON_TIME_SHARE = 0.85
ABSENCES_PER_MONTH = (1, 3)
SCORE_RANGE = (50, 100)
CATEGORY_COUNT = 9


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _day_list(days: DataFrame) -> Column:
    """The sorted idx list of a bounded set of calendar days, as a scalar."""
    return days.select(F.sort_array(F.collect_list(F.col("idx").cast("bigint")))).scalar()


def roster_days(agents: DataFrame, days: DataFrame, day_columns=("years", "months")) -> DataFrame:
    """Each roster row paired with every listed day on or after its hire date.

    The roster is hash-partitioned by its key first, so the expansion (about
    250 rows per agent a year) is spread over all tasks, and the output stays
    partitioned by ``agent_idx`` for per-agent windows downstream.
    """
    spread = agents.filter(F.col("hire_date").isNotNull()) \
        .repartition(_partitions(agents), "idx")
    expanded = (spread.select(F.col("idx").alias("agent_idx"), "emp_code", "hire_date",
                              F.explode(_day_list(days)).alias("date_idx"))
                .filter(F.col("date_idx") >= F.col("hire_date")))
    attrs = F.broadcast(days.select(F.col("idx").cast("bigint").alias("date_idx"), *day_columns))
    return expanded.join(attrs, "date_idx").select("agent_idx", "emp_code", "date_idx", *day_columns)


def schedule_roster_days(agents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every roster row with each scheduled workday on or after its hire date."""
    return roster_days(agents, eligible_days(calendar, (1, 2, 3, 4, 5)))


def sample_monthly_absences(agents: DataFrame, calendar: DataFrame, seed: int,
                            p_on_time: float = ON_TIME_SHARE) -> DataFrame:
    """Simulated attendance: per agent and month, k in 1-3 distinct absent
    days drawn without replacement; other days on time or late.

    The window partitions by agent and month, groups of at most a month of
    workdays, and reuses the schedule's partitioning by agent.
    """
    sched = schedule_roster_days(agents, calendar)
    month = Window.partitionBy("agent_idx", "years", "months") \
        .orderBy(uniform(seed, "absence-order", "agent_idx", "date_idx"), "date_idx")
    k = randint(ABSENCES_PER_MONTH[0], ABSENCES_PER_MONTH[1], seed, "absence-count",
                "agent_idx", "years", "months")
    absent = F.row_number().over(month) <= k
    status = F.when(absent, F.lit("absent")) \
        .when(uniform(seed, "punctuality", "agent_idx", "date_idx") < p_on_time, F.lit("on time")) \
        .otherwise(F.lit("late"))
    return sched.select("agent_idx", "emp_code", "date_idx", status.alias("attendance_status"))


def schedule_qa_audits(agents: DataFrame, calendar: DataFrame, seed: int) -> DataFrame:
    """One audit per roster row and eligible Friday since hire, with two
    independent scores uniform over 50-100."""
    audits = roster_days(agents, eligible_days(calendar, (5,)), ())
    lo, hi = SCORE_RANGE
    return audits.select(
        "agent_idx", "emp_code", "date_idx",
        randint(lo, hi, seed, "score1", "agent_idx", "date_idx").alias("score1"),
        randint(lo, hi, seed, "score2", "agent_idx", "date_idx").alias("score2"))


def dirichlet_weights(seed: int, tag: str, n: int) -> list[float]:
    """One flat Dirichlet draw of ``n`` weights, repeatable for the seed.

    Exponential variates from hashed uniforms, normalised; computed once per
    run on the driver (n numbers, not data).
    """
    import hashlib
    draws = []
    for i in range(n):
        h = hashlib.sha256(f"{seed}|{tag}|{i}".encode()).digest()
        u = int.from_bytes(h[:7], "big") / float(1 << 56)
        draws.append(-math.log(1.0 - u))
    total = sum(draws)
    return [d / total for d in draws]


def weighted_choice(u: Column, weights: list[float], first: int = 1) -> Column:
    """The label (first, first+1, ...) whose cumulative weight band holds u."""
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        bounds.append(acc)
    arr = F.array(*[F.lit(b) for b in bounds])
    return (F.lit(first) + F.size(F.filter(arr, lambda b: b <= u))).cast("bigint")


def expand_daily_contacts(attendances: DataFrame, seed: int) -> DataFrame:
    """Simulated contacts for every present agent-day.

    Each distinct present (date_idx, emp_code, lob) gives n contacts (n by
    line of business), each with a category from one weight vector per run,
    a rating from one weight pair per run, and a handling time for chat and
    phone.  The distinct step shuffles by agent-day, so the expansion runs
    spread over all partitions.
    """
    present = (attendances
               .filter(F.col("attendance_status").isin("on time", "late")
                       & F.col("lob").isin(list(DAILY_CONTACTS)))
               .select(F.col("date_idx").cast("bigint").alias("date_idx"), "emp_code", "lob")
               .distinct())
    low = F.lit(None).cast("bigint")
    high = F.lit(None).cast("bigint")
    for lob, (lo, hi) in DAILY_CONTACTS.items():
        low = F.when(F.col("lob") == lob, F.lit(lo)).otherwise(low)
        high = F.when(F.col("lob") == lob, F.lit(hi)).otherwise(high)
    n = randint(low, high, seed, "daily-volume", "lob", "date_idx", "emp_code")
    rows = present.select(F.col("lob").alias("channel"), "date_idx", "emp_code",
                          F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("seq"))
    key = ("channel", "date_idx", "emp_code", "seq")
    category = weighted_choice(uniform(seed, "category", *key),
                               dirichlet_weights(seed, "category", CATEGORY_COUNT))
    rating = weighted_choice(uniform(seed, "rating", *key), dirichlet_weights(seed, "rating", 2), 0)
    voice = F.col("channel").isin("Chat", "Phone")
    aht = (randint(*HANDLE_MINUTES, seed, "aht-minutes", *key) * 60
           + randint(*HANDLE_SECONDS, seed, "aht-seconds", *key))
    return rows.select("channel", "date_idx", "emp_code", F.col("seq").cast("int").alias("seq"),
                       category.alias("catg_id"), rating.cast("int").alias("rating"),
                       F.when(voice, aht).cast("bigint").alias("aht_seconds"))


def number_by_group(df: DataFrame, group: str, tiebreak: list[str], out: str = "number",
                    buckets: int = 256) -> DataFrame:
    """Number rows 1..n in ``group`` order (ties in any order) without a
    global window.

    Rows fall into cells (group, hash bucket of the tiebreak columns); the
    cells are counted, a small table of (groups x buckets) offsets is
    broadcast, and rows are numbered inside their cell.  Cells are a pure
    function of the row, so numbering does not depend on how partitions are
    placed or re-read, nor on the session's partition count.  ``group`` must
    have few values; ``buckets`` sets how many tasks share each group.
    """
    cell = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(buckets))
    tagged = df.withColumn("_cell", cell)
    cells = tagged.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    offsets = cells.select(group, "_cell", (F.sum("_n").over(Window.orderBy(group, "_cell"))
                                            - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(group, "_cell").orderBy(*tiebreak)
    return (tagged.join(F.broadcast(offsets), [group, "_cell"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_cell", "_offset"))


def assign_roster(people: DataFrame, calendar: DataFrame, seed: int,
                  lobs=("Chat", "Email", "Phone")) -> DataFrame:
    """Turn (first_name, last_name) pairs into a roster: a uniform line of
    business and hire cohort each, numbers ordered by hire date, codes built
    from number and initials, status 1."""
    cohorts = hire_cohort_dates(calendar).select(F.col("hire_idx").alias("idx"))
    cohort_list = _day_list(cohorts)
    key = ("first_name", "last_name")
    drawn = people.select(
        *key,
        F.element_at(F.array(*[F.lit(x) for x in lobs]),
                     randint(1, len(lobs), seed, "lob", *key).cast("int")).alias("lob"),
        F.element_at(cohort_list, randint(F.lit(1), F.size(cohort_list), seed, "cohort", *key)
                     .cast("int")).alias("hire_date"))
    numbered = number_by_group(drawn, "hire_date", list(key))
    code = F.concat(F.col("number").cast("string"), initial(fold_accents("first_name")),
                    initial(fold_accents("last_name")))
    return numbered.select("number", "first_name", "last_name", code.alias("emp_code"), "lob",
                           F.col("hire_date").cast("bigint").alias("hire_date"),
                           F.lit(1).cast("bigint").alias("acct_status"))
