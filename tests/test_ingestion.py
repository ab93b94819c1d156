"""Streaming and incremental ingestion: final results against reference SQL,
restarts, re-runs and batch-size independence."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from switchboard import schema as S
from switchboard.plans import ingestion, reference
from switchboard.sources.tables import Tables
from switchboard.streaming import deliveries
from switchboard.streaming.ingest import run_contact_stream
from tests.helpers import assert_same_rows, normalized


def _dir(prefix):
    return tempfile.mkdtemp(prefix=f"switchboard-{prefix}-")


def test_incremental_load_matches_full_merge(spark, small_root):
    assert_same_rows(ingestion.incremental_contact_load(spark, small_root, _dir("inc")),
                     reference.reference_sql("incremental_contact_load"), small_root)


def _land(spark, source, target, condition, files=1):
    """Add the feed rows that meet a condition to the feeds in another folder."""
    for c in S.CHANNELS:
        (Tables(spark, source).feed(c).filter(condition).repartition(files)
         .write.mode("append").parquet(os.path.join(target, f"{c.table}.parquet")))


def test_incremental_load_survives_stops_and_reruns(spark, small_root, monkeypatch):
    full = normalized(ingestion.incremental_contact_load(spark, small_root, _dir("inc-full")).collect())
    src, base = _dir("inc-stop-src"), _dir("inc-stop")
    _land(spark, small_root, src, F.lit(True), files=6)
    rows = deliveries.conform_feed
    # The third of six batches meets a row that ends the run.
    # Files are taken by their time, which may be the same for all that were written together.
    landed = sorted(Path(src, "wk_chats.parquet").glob("*.parquet"))
    for i, path in enumerate(landed):
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    third = landed[2].name
    broken = lambda feed, c: rows(feed, c).withColumn("rating", F.when(
        F.input_file_name().endswith(third), F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("rating")))
    monkeypatch.setattr(deliveries, "conform_feed", broken)
    with pytest.raises(StreamingQueryException):
        deliveries.take_deliveries(spark, src, base, max_files=1)
    monkeypatch.undo()
    assert 0 < deliveries.deliveries(spark, base).count() < spark.read.parquet(*(f"{src}/{c.table}.parquet" for c in S.CHANNELS)).count()
    assert normalized(ingestion.incremental_contact_load(spark, src, base, 2).collect()) == full
    assert deliveries.take_deliveries(spark, src, base) == 0
    assert normalized(ingestion.incremental_contact_load(spark, src, base).collect()) == full


def test_incremental_load_takes_rows_that_land_after_their_day_was_loaded(spark, small_root):
    src, base = _dir("inc-late-src"), _dir("inc-late")
    early = (F.hour("received_at") < 12) & (F.col("received_at") < "2015-07-01")
    _land(spark, small_root, src, early)
    ingestion.incremental_contact_load(spark, src, base)
    _land(spark, small_root, src, ~early)
    assert normalized(ingestion.incremental_contact_load(spark, src, base).collect()) == \
        normalized(ingestion.incremental_contact_load(spark, small_root, _dir("inc-late-full")).collect())


def test_incremental_load_ignores_a_half_written_batch(spark, small_root):
    base = _dir("inc-half")
    full = normalized(ingestion.incremental_contact_load(spark, small_root, base).collect())
    # What a crash leaves: part files that no finished batch lists.
    some = deliveries.deliveries(spark, base).limit(3).withColumn("contact_id", -F.col("contact_id")).collect()
    spark.createDataFrame(some, deliveries.DELIVERIES).drop("arrived").write.parquet(f"{base}/deliveries/arrived=2015-01-01/half")
    assert normalized(ingestion.incremental_contact_load(spark, small_root, base).collect()) == full


def test_incremental_load_keeps_rows_without_arrival_time_and_takes_empty_feeds(spark, small_root):
    src, base = _dir("inc-null-src"), _dir("inc-null")
    _land(spark, small_root, src, F.lit(False))
    assert ingestion.incremental_contact_load(spark, src, base).count() == 0
    feed = Tables(spark, small_root).wk_chats.limit(5).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    feed.write.mode("append").parquet(os.path.join(src, "wk_chats.parquet"))
    assert ingestion.incremental_contact_load(spark, src, base).count() == feed.select("contact_id").distinct().count()


def test_stream_summary_matches_sql(spark, small_root):
    assert_same_rows(ingestion.contact_stream_ingest(spark, small_root, _dir("stream")),
                     reference.reference_sql("contact_stream_ingest"), small_root)


def test_stream_keeps_state_across_restarts(spark, small_root):
    """Feed the stream in two arrival halves with a restart between them."""
    src = _dir("stream-src")
    t = Tables(spark, small_root)
    cut = "2015-07-01"
    for c in S.CHANNELS:
        feed = t.feed(c)
        feed.filter(F.col("received_at") < cut).write.parquet(os.path.join(src, f"{c.table}.parquet"))
    base = _dir("stream-state")
    run_contact_stream(spark, src, base)
    for c in S.CHANNELS:
        t.feed(c).filter(F.col("received_at") >= cut).write.mode("append") \
            .parquet(os.path.join(src, f"{c.table}.parquet"))
    resumed = run_contact_stream(spark, src, base)
    rerun = run_contact_stream(spark, src, base)
    full = ingestion.contact_stream_ingest(spark, small_root, _dir("stream-full"))
    assert normalized(resumed.collect()) == normalized(full.collect())
    assert normalized(rerun.collect()) == normalized(full.collect())


def test_stream_redelivery_moves_a_contact_between_groups(spark, small_root):
    """Made-up deliveries: a later delivery replaces the stored one even when
    it changes the day, category and rating; an older one is ignored."""
    import datetime as dt
    src = _dir("stream-redeliver")
    t = Tables(spark, small_root)
    schema = "contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, aht string, " \
             "rating int, received_at timestamp_ntz"
    email_schema = "contact_id bigint, date_idx bigint, emp_code string, catg_id bigint, " \
                   "rating int, received_at timestamp_ntz"
    t0 = dt.datetime(2015, 3, 2, 9)
    first = [(1, 60, "1AB", 1, "00:05:00", 1, t0), (2, 60, "1AB", 1, "00:06:00", None, t0)]
    second = [(1, 61, "1AB", 2, "00:05:00", 0, t0 + dt.timedelta(days=1)),
              (2, 60, "1AB", 3, "00:06:00", 0, t0 - dt.timedelta(days=1))]
    for c in S.CHANNELS:
        path = os.path.join(src, f"{c.table}.parquet")
        if c.has_aht and c.lob == "Phone":
            spark.createDataFrame(first, schema).write.parquet(path)
        elif c.has_aht:
            spark.createDataFrame([], schema).write.parquet(path)
        else:
            spark.createDataFrame([], email_schema).write.parquet(path)
    base = _dir("stream-redeliver-state")
    before = {(r.date_idx, r.catg_id): (r.yes_rate, r.no_rate, r.rates)
              for r in run_contact_stream(spark, src, base).collect()}
    assert before == {(60, 1): (0, 1, 1)}
    spark.createDataFrame(second, schema).write.mode("append").parquet(os.path.join(src, "wk_phone.parquet"))
    after = {(r.date_idx, r.catg_id): (r.yes_rate, r.no_rate, r.rates)
             for r in run_contact_stream(spark, src, base).collect()}
    assert after == {(60, 1): (0, 0, 0), (61, 2): (1, 0, 1)}
