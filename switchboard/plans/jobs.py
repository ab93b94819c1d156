"""Jobs that write: loads, publishing, exports, key changes, guarded appends,
the redelivery merge and the dashboard refresh.

Each job writes under ``out`` (default: a folder for the job under the
session's checkpoint directory, see ``switchboard.session``) through a
``SnapshotStore``: tables land in a new version folder and become current
with one commit row after every write succeeded.  Each job returns a small
DataFrame reporting what it wrote, read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.functions.durations import hms_seconds
from switchboard.operators import calendar as cal
from switchboard.operators import changes, contacts, loading, lookups, measures, periods, quality, reports
from switchboard.operators import rollups
from switchboard.plans import common
from switchboard.session import new_run_dir
from switchboard.sources import csv as csvio
from switchboard.sources.snapshots import SnapshotStore, new_version, run_concurrently
from switchboard.sources.tables import Tables
from switchboard.streaming.deliveries import deliveries, take_deliveries


def _store(spark: SparkSession, job: str, out: str | None) -> SnapshotStore:
    return SnapshotStore(spark, out or new_run_dir(spark, job))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(store: SnapshotStore, names: list[str], version: str, label: str) -> DataFrame:
    return _union([store.read(n, version).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias(label), "row_count") for n in names])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of each of the nine tables (0 for an empty table)."""
    t = Tables(spark, root)
    return _union([t.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table"), "row_count") for n in S.TABLES])


def export_tables_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the nine tables as CSV folders with the project's headers; report
    each file's header line (read back) and the data lines written."""
    t = Tables(spark, root)
    folder = out or new_run_dir(spark, "export_tables_csv")

    def export(spec: csvio.CsvFile) -> tuple:
        path, data_rows = csvio.write_csv(t.read(spec.table), spec, folder)
        first = spark.read.text(path).first()
        header = None if first is None else first[0].lstrip(csvio.BOM)
        return spec.file, header, data_rows

    parts = run_concurrently([lambda s=s: export(s) for s in csvio.CSV_FILES], 4)
    return spark.createDataFrame(parts, "file string, header string, data_rows bigint")


def reload_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the nine tables as CSV, load the files into typed tables and
    compare: rows written and loaded, NULLs, and written rows that no loaded
    row equals, repeated rows paired one by one."""
    t = Tables(spark, root)
    folder = new_run_dir(spark, "reload_csv_export")
    files = run_concurrently([lambda s=s: csvio.write_csv(t.read(s.table), s, folder)
                              for s in csvio.CSV_FILES], 4)
    store = _store(spark, "reload_csv_export", out)
    version = store.publish({s.table: csvio.read_csv(spark, path, s)
                             for s, (path, _) in zip(csvio.CSV_FILES, files)})

    def compare(spec: csvio.CsvFile, written: int) -> DataFrame:
        loaded = store.read(spec.table, version)
        types = dict(loaded.dtypes)
        source = t.read(spec.table).select(*[
            (hms_seconds(F.col(c)) if c == "aht" else F.col(c)).cast(types[c]).alias(c)
            for c in spec.columns])
        changed = source.exceptAll(loaded).agg(F.count(F.lit(1)).alias("rows_changed"))
        nulls = sum((F.count_if(F.col(c).isNull()) for c in spec.columns), F.lit(0).cast("bigint"))
        return (loaded.agg(F.count(F.lit(1)).alias("rows_loaded"), nulls.alias("nulls")).join(changed)
                .select(F.lit(spec.file).alias("file"), F.lit(written).cast("bigint").alias("rows_written"),
                        "rows_loaded", "nulls", "rows_changed"))

    return _union([compare(s, n) for s, (_, n) in zip(csvio.CSV_FILES, files)])


def publish_rollups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the eight reporting views as one new version; report row counts."""
    t = Tables(spark, root)
    feeds = common.feeds(t)
    views = {
        "daily_summary": rollups.daily_summary(feeds),
        "calendar_week_help": cal.calendar_week_help(t.calendar),
        "week_attendance": rollups.week_attendance(t.attendances, t.calendar, t.agents),
        "week_calls": rollups.week_calls(t.wk_phone, t.calendar),
        "week_chats": rollups.week_chats(t.wk_chats, t.calendar),
        "week_emails": rollups.week_emails(t.wk_email, t.calendar),
        "week_qa_score": rollups.week_qa_score(t.qa_score),
        "work_calendar": cal.work_calendar(t.calendar, list(feeds.values())),
    }
    store = _store(spark, "publish_rollups", out)
    version = store.publish(views)
    return _counts(store, list(views), version, "view")


def merge_contact_redeliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current row per contact, the latest delivery winning; returns the merged table.

    Feed files that have landed since the last merge are taken over first (see
    ``switchboard.streaming.deliveries``), so no delivery counts twice and
    contacts outlive their feed files.  The table stays if it holds all of them.
    """
    store = _store(spark, "merge_contact_redeliveries", out)
    take_deliveries(spark, root, store.base)
    taken, last = deliveries(spark, store.base), store.latest("contacts")
    if last is None or store.read("contacts", last).agg(F.sum("deliveries")).first()[0] != (taken.count() or None):
        last = store.publish({"contacts": contacts.latest_deliveries(taken)})
    return store.read("contacts", last)


UNASSIGNED = "unassigned"


def route_contacts_to_departments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all contacts into one table per department, by the agent who handled them.

    One pass over the feeds writes every row into its department's folder; rows
    without a department are set aside in a folder of their own.  Returns the
    rows written per feed and department.
    """
    t = Tables(spark, root)
    store = _store(spark, "route_contacts_to_departments", out)
    version = new_version()
    rows = lookups.routed(common.feeds(t), t.agents)
    store.write("departments", rows.fillna(UNASSIGNED, ["department"]), version, parts="department")
    store.commit(version, ["departments"])
    return (store.read("departments", version)
            .groupBy("feed", F.nullif("department", F.lit(UNASSIGNED)).alias("department"))
            .agg(F.count(F.lit(1)).alias("contacts")))


def department_table(store: SnapshotStore, channel: S.Channel, version: str | None = None) -> DataFrame:
    """One department's contacts in the layout of its feed; email has no handling time."""
    columns = [c for c, _ in S.CONFORMED_COLUMNS[channel.table]]
    return store.read("departments", version).filter(F.col("department") == channel.lob).select(*columns)


def load_validated_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, conform and publish the nine tables.

    One write per table puts its accepted and its rejected rows, these with the
    rules they broke, into a folder each; ``loading.accepted`` and
    ``loading.rejected`` read them.  Nothing becomes current unless every table
    is written.
    """
    t = Tables(spark, root)
    store = _store(spark, "load_validated_tables", out)
    version = new_version()
    accepted: dict[str, DataFrame] = {}

    def load(table: str) -> None:
        checked = loading.validate_rows(table, t.read(table), accepted)
        store.write(table, loading.judged(table, checked), version, parts="verdict")

    # Tables of one level depend only on accepted tables of earlier levels,
    # so each level's tables load concurrently.
    for level in loading.LOAD_LEVELS:
        run_concurrently([lambda tb=tb: load(tb) for tb in level], len(level))
        accepted |= {table: loading.accepted(table, store.read(table, version)) for table in level}
    store.commit(version, list(loading.LOAD_ORDER))
    return _union([store.read(n, version).agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("verdict") == "accepted").alias("rows_accepted"),
                                              F.count_if(F.col("verdict") == "rejected").alias("rows_rejected"))
                   .select(F.lit(n).alias("table"), "rows_read", "rows_accepted", "rows_rejected") for n in loading.LOAD_ORDER])


def cascade_key_update(spark: SparkSession, root: str, out: str | None = None,
                       weekday: int = 1, offset: int = 1000) -> DataFrame:
    """Renumber the calendar keys of one weekday (``idx -> idx + offset``).

    Hire dates and attendance follow the change; audits and contacts
    restrict it.  When any restricting row refers to a changed key, or two days
    would get the same key, nothing is written and the blocking columns are
    reported; otherwise the renumbered
    calendar, roster and attendance are published and the cascaded rows
    counted.
    """
    t = Tables(spark, root)
    mapping = (t.calendar.filter(F.col("days_week") == weekday)
               .select(F.col("idx").alias("old"), (F.col("idx") + offset).alias("new")))
    restricting = {"qa_score.date_idx": (t.qa_score, "date_idx")}
    restricting.update({f"{c.table}.date_idx": (t.feed(c), "date_idx") for c in S.CHANNELS})
    cascading = {"agents.hire_date": (t.agents, "hire_date"),
                 "attendances.date_idx": (t.attendances, "date_idx")}
    twice = (changes.apply_mapping(t.calendar, "idx", mapping).groupBy("idx").count().filter("count > 1")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("calendar.idx").alias("column"), "rows"))
    blocks = (changes.referencing_counts(restricting, mapping).unionByName(twice)
              .filter(F.col("rows") > 0).collect())
    if blocks:
        return spark.createDataFrame([("blocked", r["column"], r["rows"]) for r in blocks],
                                     "outcome string, column string, rows bigint")
    counts = changes.referencing_counts(cascading, mapping).collect()
    store = _store(spark, "cascade_key_update", out)
    store.publish({
        S.CALENDAR: changes.apply_mapping(t.calendar, "idx", mapping),
        S.AGENTS: changes.apply_mapping(t.agents, "hire_date", mapping),
        S.ATTENDANCES: changes.apply_mapping(t.attendances, "date_idx", mapping),
    })
    return spark.createDataFrame([("applied", r["column"], r["rows"]) for r in counts],
                                 "outcome string, column string, rows bigint")


def guarded_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit each feed as a batch into the channel's table after validation.

    'quarantine' appends the good rows and sets the bad ones aside with their
    rules, both in one write, into the folders ``verdict=accepted`` and
    ``verdict=rejected``.  'fail' appends the whole batch only when no row is bad.
    """
    t = Tables(spark, root)
    base = out or new_run_dir(spark, "guarded_append")

    def admit(channel: S.Channel) -> list[tuple]:
        feed, tally, good = t.feed(channel), Observation(), F.col("verdict") == "accepted"
        (quality.contact_violations(feed, channel, t.calendar, t.category, t.agents)
         .select("*", loading.verdict())
         .observe(tally, F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
         .write.mode("append").partitionBy("verdict").parquet(f"{base}/quarantine/{channel.table}"))
        good, bad = tally.get["good"], tally.get["bad"]
        if not bad:
            feed.write.mode("append").parquet(f"{base}/fail/{channel.table}")
        return [(channel.lob, "fail", good, bad, 0 if bad else good), (channel.lob, "quarantine", good, bad, good)]

    # The three channels are independent batches; they are admitted concurrently.
    results = [r for rs in run_concurrently([lambda c=c: admit(c) for c in S.CHANNELS], 3)
               for r in rs]
    return spark.createDataFrame(results, "channel string, mode string, accepted bigint, "
                                          "rejected bigint, written bigint")


def kpi_report_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh every dashboard dataset at once.

    The facts are aggregated once into the rollups, which are written first;
    every dataset is then computed from the written rollups (a few thousand
    rows per week) instead of rescanning the feeds, and all datasets are
    published together as one version.
    """
    t = Tables(spark, root)
    feeds = common.feeds(t)
    store = _store(spark, "kpi_report_refresh", out)
    base = store.publish({
        "daily": rollups.daily_summary(feeds),
        "weekly": rollups.weekly_channel_rows(feeds, t.calendar),
        "week_attendance": rollups.week_attendance(t.attendances, t.calendar, t.agents),
        "week_qa_score": rollups.week_qa_score(t.qa_score),
        "work_calendar": cal.work_calendar(t.calendar, list(feeds.values())),
    })
    daily, weekly = store.read("daily", base), store.read("weekly", base)
    att, qa = store.read("week_attendance", base), store.read("week_qa_score", base)
    work = store.read("work_calendar", base)
    voice = weekly.filter(F.col("channel").isin("calls", "chats"))
    departments = ("calls", "chats", "emails")
    datasets = {
        "monthly_overview": reports.monthly_overview(weekly, daily, qa, t.calendar),
        "channel_kpi_cards": reports.channel_kpi_cards(
            weekly, att, qa, t.agents, t.calendar,
            {c.department: c.lob for c in (S.EMAIL, S.CHAT, S.PHONE)}),
        "agent_week_scorecard": reports.agent_week_scorecard(weekly, att, qa),
        "qa_by_team": reports.qa_by_team(qa, t.agents),
        "qa_leaderboard": reports.qa_leaderboard(qa),
        "qa_monthly_trend": reports.qa_monthly_trend(qa, t.calendar),
        "qa_trailing_weeks": periods.qa_trailing_weeks(qa, t.calendar, work),
        "kpi_alerts": periods.kpi_alerts(daily, qa, t.calendar),
        "contacts_by_category": measures.contacts_by_category(daily, t.category),
        "contacts_by_weekday": reports.contacts_by_weekday(daily, t.calendar),
        "attendance_mix": reports.attendance_mix(att),
        "extreme_days": periods.extreme_days(daily, t.calendar),
        "prior_week_rate": periods.prior_week_rate(weekly, t.calendar, departments),
        "period_variance": periods.period_variance(weekly, t.calendar, departments),
        "variance_direction": periods.variance_direction(weekly, t.calendar, departments),
        "prior_handle_time": periods.prior_handle_time(voice, t.calendar, ("calls", "chats")),
        "rating_status": measures.rating_status(weekly),
        "category_mix_by_channel": reports.category_mix_by_channel(daily, t.calendar, t.category),
        "attendance_punctuality_trend": reports.attendance_punctuality_trend(
            t.attendances, t.agents, t.calendar),
        "agent_tenure_scorecard": reports.agent_tenure_scorecard(weekly, t.agents, t.calendar),
    }
    version = store.publish(datasets)
    return _counts(store, list(datasets), version, "dataset") \
        .withColumn("version", F.lit(version))
