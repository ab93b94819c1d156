"""Weekly rollups refreshed by the weeks that deliveries touch."""

import datetime as dt
from pathlib import Path

import pytest
from switchboard.plans import common, ingestion, reference
from switchboard.sources.tables import Tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_refreshed_weeks_equal_a_full_rebuild(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    assert_same_rows(ingestion.refresh_affected_weeks(spark, root, str(tmp_path)), reference.reference_sql("refresh_affected_weeks"), root)


def files(base):
    return {str(p): p.stat().st_mtime_ns for p in Path(base, "rollups").rglob("*.parquet")}


def test_contacts_of_touched_weeks_are_not_stored_again(spark, small_root, tmp_path):
    feeds = common.feeds(Tables(spark, small_root))
    ingestion.refresh_affected_weeks(spark, small_root, str(tmp_path))
    stored = [spark.read.parquet(str(p)) for p in tmp_path.rglob("*.parquet")]
    contacts = sum(rows.count() for rows in stored if "contact_id" in rows.columns)
    # A delivery enters once, and takes out at most one that held before.
    assert 0 < contacts <= 2 * sum(feed.count() for feed in feeds.values())
