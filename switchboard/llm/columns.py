"""Column helpers shared by the text operators, and tables written between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from switchboard.session import new_run_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def neighbours(values: Column, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each element and the one ``step`` places on; the last ``step`` ones get null."""
    return let(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), combine))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then start from files that outlive any executor instead of
    computing the table again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, keys: list[str], buckets: int, job: str) -> DataFrame:
    """Write a table to shared storage in buckets by ``keys``, sorted by them, and read it back.

    Tables with as many buckets by the same keys are joined without a shuffle.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", new_run_dir(spark, job)).saveAsTable(name))
    table = spark.table(name)
    # The files stay; only their name in the catalog goes.
    spark.sql(f"DROP TABLE {name}")
    return table
