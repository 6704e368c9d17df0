"""Column-level table steps shared by the jobs.

Spark silently ignores unknown names in ``drop`` and lets ``fillna`` touch only matching
types, so these wrappers check names first: a renamed source column fails the run
instead of passing through unnoticed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; table has {df.columns}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    _require(df, cols)
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Selects and orders columns; names with dots or spaces are quoted."""
    _require(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def fill_missing(df: DataFrame, value: str = "", cols: Sequence[str] | None = None) -> DataFrame:
    """Replaces nulls in string columns (all of them, or ``cols``) with ``value``."""
    if cols is not None:
        _require(df, cols)
    return df.na.fill(value, subset=list(cols) if cols is not None else None)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any of ``cols``."""
    _require(df, cols)
    return df.na.drop(subset=list(cols))


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recodes whole values of ``col`` (exact matches only)."""
    _require(df, [col])
    return df.replace(dict(mapping), subset=[col])


def rule_flag(df: DataFrame, name: str, condition: Column) -> DataFrame:
    """1 where ``condition`` holds, else 0 (a null condition gives 0)."""
    return df.withColumn(name, F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int"))
