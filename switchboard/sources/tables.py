"""Read the model's tables from a folder of Parquet files.

Each table is ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads are lazy: Catalyst prunes the columns and pushes the filters of
whatever plan uses them into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from switchboard import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the nine tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def feed(self, channel: S.Channel) -> DataFrame:
        return self.read(channel.table)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read(S.CALENDAR)

    @cached_property
    def category(self) -> DataFrame:
        return self.read(S.CATEGORY)

    @cached_property
    def account_states(self) -> DataFrame:
        return self.read(S.ACCOUNT_STATES)

    @cached_property
    def agents(self) -> DataFrame:
        return self.read(S.AGENTS)

    @cached_property
    def attendances(self) -> DataFrame:
        return self.read(S.ATTENDANCES)

    @cached_property
    def qa_score(self) -> DataFrame:
        return self.read(S.QA_SCORE)

    @cached_property
    def wk_chats(self) -> DataFrame:
        return self.read(S.WK_CHATS)

    @cached_property
    def wk_phone(self) -> DataFrame:
        return self.read(S.WK_PHONE)

    @cached_property
    def wk_email(self) -> DataFrame:
        return self.read(S.WK_EMAIL)

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.TABLES}
