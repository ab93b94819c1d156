"""Repeatable pseudo-random draws hashed from a seed, a tag and a row key.

``rand(seed)`` depends on how rows are split into partitions; a hash of the
row's own key does not, so a draw is the same on 1 or 1000 executors and
after a task is retried.  Each kind of draw uses its own tag so that draws are
independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_SCALE = float(1 << 52)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, tag, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)


def randint(low: int | Column, high: int | Column, seed: int, tag: str,
            *keys: Column | str) -> Column:
    """A uniform integer in [low, high], both inclusive."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    span = (high_c - low_c + 1).cast("double")
    return (low_c + F.floor(uniform(seed, tag, *keys) * span)).cast("bigint")
