"""Validated loading: check every row of the nine tables, conform the good
ones to their typed schemas and keep the bad ones with every rule they break.

Parents are checked before children, and children are checked against the
*accepted* parent rows.  Each rule is a column predicate; reference rules
are left joins to one row per parent key (never multiplying child rows),
with the bounded calendar broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds

# Character limits applied on load, by column name in any table.
LOAD_LIMITS = {"first_name": 50, "last_name": 50, "emp_code": 25, "attendance_status": 25,
               "lob": 5, "category_name": 15, "status_type": 11}

# Unique keys whose every holder is rejected.
LOAD_UNIQUE = {S.CALENDAR: ("idx", "dates"), S.CATEGORY: ("idx", "category_name"),
               S.ACCOUNT_STATES: ("idx", "status_type"), S.AGENTS: ("idx", "emp_code")}

# References checked on load: (table, column, parent table, parent column).
LOAD_REFERENCES = (
    (S.AGENTS, "hire_date", S.CALENDAR, "idx"),
    (S.AGENTS, "acct_status", S.ACCOUNT_STATES, "idx"),
    (S.ATTENDANCES, "date_idx", S.CALENDAR, "idx"),
    (S.ATTENDANCES, "emp_code", S.AGENTS, "emp_code"),
    (S.QA_SCORE, "date_idx", S.CALENDAR, "idx"),
    (S.QA_SCORE, "emp_code", S.AGENTS, "emp_code"),
) + tuple((c.table, col, parent, pcol) for c in S.CHANNELS
          for col, parent, pcol in (("date_idx", S.CALENDAR, "idx"),
                                    ("catg_id", S.CATEGORY, "idx"),
                                    ("emp_code", S.AGENTS, "emp_code")))

# Order in which tables are checked: every parent before its children; the
# tables of one level are independent of each other.
LOAD_LEVELS = ((S.CALENDAR, S.CATEGORY, S.ACCOUNT_STATES), (S.AGENTS,),
               (S.ATTENDANCES, S.QA_SCORE, S.WK_CHATS, S.WK_PHONE, S.WK_EMAIL))
LOAD_ORDER = tuple(t for level in LOAD_LEVELS for t in level)


def _rule(cond: Column, message: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(message))


def validate_rows(table: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a ``violations`` array naming every broken rule."""
    rules: list[Column] = []
    rows = df
    for col in df.columns:
        if (table, col) not in S.OPTIONAL_COLUMNS:
            rules.append(_rule(F.col(col).isNull(), f"{col} required"))
        if col in LOAD_LIMITS:
            rules.append(_rule(F.length(col) > LOAD_LIMITS[col], f"{col} too long"))
    if "aht" in df.columns:
        rules.append(_rule(F.col("aht").isNotNull() & hms_seconds(F.col("aht")).isNull(),
                           "aht not h:m:s"))
    if table == S.QA_SCORE:
        for col in ("score1", "score2"):
            rules.append(_rule(~F.col(col).between(S.SCORE_MIN, S.SCORE_MAX),
                               f"{col} outside {S.SCORE_MIN}-{S.SCORE_MAX}"))
    for i, key in enumerate(LOAD_UNIQUE.get(table, ())):
        flag = f"_dup{i}"
        dups = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key, F.lit(True).alias(flag)))
        rows = rows.join(dups, key, "left")
        rules.append(_rule(F.col(flag), f"{key} not unique"))
    channel = next((c for c in S.CHANNELS if c.table == table), None)
    for i, (child, col, parent, pcol) in enumerate(r for r in LOAD_REFERENCES if r[0] == table):
        flag = f"_ref{i}"
        # Accepted parent keys are unique; the roster also tells a contact's department and state.
        about = [F.col("lob").alias("_lob"), F.col("acct_status").alias("_status")] if channel and parent == S.AGENTS else []
        keys = accepted[parent].select(F.col(pcol).alias(col), F.lit(True).alias(flag), *about)
        if parent == S.CALENDAR:
            keys = F.broadcast(keys)
        rows = rows.join(keys, col, "left")
        rules.append(_rule(F.col(col).isNotNull() & F.col(flag).isNull(),
                           f"{col} not in {parent}"))
    if channel is not None:
        rules.append(_rule(F.col("_lob").isNotNull() & (F.col("_lob") != channel.lob),
                           f'agent not in the "{channel.lob}" department'))
        rules.append(_rule(F.col("_status") > S.BLOCKED_STATUS_ABOVE, "agent account blocked"))
    violations = F.array_compact(F.array(*rules))
    return rows.select(*df.columns, violations.alias("violations"))


def typed_columns(table: str) -> list[tuple[str, str]]:
    """Columns and types of a loaded table; attendance drops its copy of the line of business."""
    return [(c, t) for c, t in S.CONFORMED_COLUMNS[table] if (table, c) != (S.ATTENDANCES, "lob")]


# Sort order of the facts within their files: by day, then agent, so that
# Parquet min/max statistics let readers skip row groups by day or agent.
SORT_KEYS = {table: ("date_idx", "emp_code") for table in (S.ATTENDANCES, S.QA_SCORE, *(c.table for c in S.CHANNELS))}


def verdict() -> Column:
    """Whether a checked row is accepted or rejected, as the name of its folder."""
    return F.when(F.size("violations") == 0, "accepted").otherwise("rejected").alias("verdict")


def judged(table: str, checked: DataFrame) -> DataFrame:
    """Every checked row in the table's typed schema with its ``verdict``.

    A rejected row also has the rules it broke and, in ``arrived``, the row as
    it was delivered.
    """
    good = F.size("violations") == 0
    typed = [F.when(good, F.col(c).cast(t) if c != "aht" else hms_seconds("aht")).alias(c) for c, t in typed_columns(table)]
    delivered = F.struct(*(c for c in checked.columns if c != "violations"))
    rows = checked.select(*typed, "violations", F.when(~good, delivered).alias("arrived"), verdict())
    return rows.sortWithinPartitions("verdict", *SORT_KEYS[table]) if table in SORT_KEYS else rows


def accepted(table: str, loaded: DataFrame) -> DataFrame:
    """The accepted rows of a loaded table, typed; handling time in whole seconds."""
    return loaded.filter("verdict = 'accepted'").select(*(c for c, _ in typed_columns(table)))


def rejected(loaded: DataFrame) -> DataFrame:
    """The rejected rows of a loaded table as they arrived, with the rules they broke."""
    return loaded.filter("verdict = 'rejected'").select("arrived.*", "violations")
