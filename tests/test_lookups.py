"""Lookup dimensions and channel routing round trips."""

from switchboard.functions.durations import hms_seconds
from switchboard.operators import contacts, lookups
from switchboard.plans import common
from switchboard.sources.tables import Tables
from tests.helpers import normalized


def test_lookups_equal_stored_tables(spark, small_root):
    t = Tables(spark, small_root)
    assert normalized(lookups.category_dim(spark).collect()) == normalized(t.category.collect())
    assert normalized(lookups.status_dim(spark).collect()) == normalized(t.account_states.collect())


def test_split_by_channel_round_trip(spark, odd_root):
    t = Tables(spark, odd_root)
    stacked = contacts.conform_contacts(common.feeds(t))
    routed = lookups.split_by_channel(stacked)
    for channel, df in routed.items():
        src = t.feed(channel)
        if channel.has_aht:
            src = src.withColumn("aht", hms_seconds("aht"))
            df = df.withColumn("aht", hms_seconds("aht"))
        assert normalized(df.select(*src.columns).collect()) == normalized(src.collect())
