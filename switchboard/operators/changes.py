"""Key changes.

A key change is a mapping ``old -> new`` of parent keys.  Cascading
children follow it; restricting children block it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def referencing_counts(children: dict[str, tuple[DataFrame, str]], mapping: DataFrame) -> DataFrame:
    """Rows per child column whose value is a changed key: column, rows.

    ``children`` maps a 'table.column' label to (frame, column); the mapping
    has columns ``old`` and ``new`` and is broadcast (it is bounded by the
    parent, here the calendar).
    """
    out = None
    keys = F.broadcast(mapping.select(F.col("old").alias("_k")).distinct())
    for label, (df, col) in children.items():
        part = (df.join(keys, df[col] == keys["_k"], "left_semi")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(label).alias("column"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def apply_mapping(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Replace ``col`` by its new key where the mapping has one."""
    m = F.broadcast(mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new")))
    out = df.join(m, df[col] == m["_old"], "left")
    return out.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == col else F.col(c)
                        for c in df.columns])
