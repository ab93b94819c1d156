"""Distributed ranking and numbering against brute force, under several
partition counts."""

import pytest
from pyspark.sql import functions as F

from switchboard.operators.ranking import competition_rank
from switchboard.operators.sampling import number_by_group
from switchboard.plans import pages


def _with_partitions(spark, n, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_competition_rank_matches_brute_force(spark, partitions):
    # Made-up scores with many ties and a hot value held by a third of the rows.
    df = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(0.5))
                                  .otherwise((F.col("id") % 97) / 97.0).alias("score"))
    got = _with_partitions(spark, partitions,
                           lambda: {r.id: r.rank for r in competition_rank(df, "score").collect()})
    scores = {r.id: r.score for r in df.collect()}
    ordered = sorted(scores.values(), reverse=True)
    for i, s in scores.items():
        assert got[i] == 1 + sum(1 for x in ordered if x > s)


@pytest.mark.parametrize("partitions", [1, 5])
def test_number_by_group_is_dense_and_ordered(spark, partitions):
    df = spark.range(5000).select(F.col("id"), (F.col("id") * 7 % 4).alias("g")).repartition(6)
    rows = _with_partitions(spark, partitions,
                            lambda: number_by_group(df, "g", ["id"]).collect())
    nums = sorted(r.number for r in rows)
    assert nums == list(range(1, 5001))
    by_number = sorted(rows, key=lambda r: r.number)
    assert [r.g for r in by_number] == sorted(r.g for r in rows)


def test_leaderboard_same_under_partitioning(spark, mid_root):
    a = _with_partitions(spark, 1, lambda: sorted(map(tuple, pages.qa_leaderboard(spark, mid_root).collect())))
    b = _with_partitions(spark, 11, lambda: sorted(map(tuple, pages.qa_leaderboard(spark, mid_root).collect())))
    assert a == b


@pytest.mark.parametrize("partitions", [8, 400, 4000])
def test_many_distinct_scores_under_any_partition_count(spark, partitions):
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_000).cast("double").alias("score"))
    wrong = _with_partitions(spark, partitions, lambda: competition_rank(df, "score").where("rank != 50000 - score").count())
    assert wrong == 0
