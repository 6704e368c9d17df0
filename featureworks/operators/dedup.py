"""Keeping one row per key.

Both operators are plain aggregations, so Spark combines rows map-side before the shuffle:
a key that holds a third of all rows leaves each map task as a single partial row instead
of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    Rows that tie on the version are whole repeats in the tables this serves; even when
    they are not, the choice is deterministic (the greatest row overall), so re-running on
    any partitioning gives the same table.
    """
    others = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(F.col(version_col).alias(version_col), *[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return latest.select(*[F.col(k) for k in keys],
                         *[F.col(f"__latest.{c}").alias(c) for c in [version_col] + others]
                         ).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows of one key are whole repeats.

    The kept row is the greatest one, so the result does not depend on partitioning.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in others])
    kept = df.groupBy(*keys).agg(F.max(packed).alias("__kept"))
    return kept.select(*[F.col(k) for k in keys],
                       *[F.col(f"__kept.{c}").alias(c) for c in others]).select(*df.columns)
