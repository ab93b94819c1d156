"""Versioned table sets with an append-only commit log.

A publish writes every table of a set to a new ``version=<id>`` folder and
only then appends one row to ``_commits``.  Readers take the latest
committed version, so a run that fails part-way leaves the published tables
as they were, and a new version replaces the previous one as a whole.  Old
versions are kept; nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_concurrently(tasks: list, workers: int = 4) -> list:
    """Run callables that each submit Spark jobs from their own thread; any
    failure is raised after all have finished."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """A set of tables published together under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str, version: str) -> str:
        return f"{self.base}/{name}/version={version}"

    def write(self, name: str, df: DataFrame, version: str, parts: str | None = None) -> str:
        """Write one table of a pending version; invisible until committed.

        ``parts`` names a column whose values get folders of their own.
        """
        target = self.path(name, version)
        df.write.mode("errorifexists").parquet(target, partitionBy=parts)
        return target

    def commit(self, version: str, names: list[str]) -> None:
        """Make ``version`` current for ``names`` with one appended log row."""
        log = self.spark.createDataFrame(
            [(version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), sorted(names))],
            "version string, committed_at timestamp_ntz, tables array<string>")
        log.coalesce(1).write.mode("append").parquet(f"{self.base}/_commits")

    def write_all(self, tables: dict[str, DataFrame], version: str, workers: int = 4) -> None:
        """Write independent tables of one version as concurrent Spark jobs,
        so small outputs share the cluster instead of queueing one by one."""
        run_concurrently([lambda n=n, df=df: self.write(n, df, version)
                          for n, df in tables.items()], workers)

    def publish(self, tables: dict[str, DataFrame], workers: int = 4) -> str:
        version = new_version()
        self.write_all(tables, version, workers)
        self.commit(version, list(tables))
        return version

    def latest(self, name: str | None = None) -> str | None:
        """The latest committed version (holding ``name`` when given)."""
        try:
            log = self.spark.read.parquet(f"{self.base}/_commits")
        except AnalysisException:
            return None
        if name is not None:
            log = log.filter(F.array_contains("tables", name))
        row = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version").first()
        return None if row is None else row[0]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.base}")
        return self.spark.read.parquet(self.path(name, version))
