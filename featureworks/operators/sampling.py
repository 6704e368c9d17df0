"""Reproducible splits, exact-size holdouts and shuffled training layouts.

Randomness comes from hashing: ``u(seed, key)`` is the first 32 bits of
``md5('<seed>:<key>')`` scaled to [0, 1). A row's side therefore depends only on the seed
and its key, never on partitioning, row order or what else is in the table.

Exact positions in a hash order (needed for an exact test size or a shuffled pass) use
bucket offsets rather than one global window: the hash picks one of many buckets, bucket
sizes give offsets, and a window inside each bucket finishes the ranking. Hash buckets are
balanced by construction, so no bucket holds more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.operators.running import order_ranges
from featureworks.session import materialize

HASH_BUCKETS = 16  # least number of buckets for exact ranking in hash order
ROWS_PER_BUCKET = 50_000  # more buckets are used when a group is larger than this times HASH_BUCKETS


def hash_unit(seed: int | str | Column, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) from ``md5('<seed>:<key>[:<key>...]')``."""
    parts: list[Column] = [seed if isinstance(seed, Column) else F.lit(str(seed))]
    for k in keys:
        parts.append(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_side(seed: int, key: str, test_share: float, test: str = "test", train: str = "train") -> Column:
    """``test`` for about ``test_share`` of keys, chosen by hash; ``train`` for the rest."""
    return F.when(hash_unit(seed, key) < F.lit(test_share), F.lit(test)).otherwise(F.lit(train))


def ranked_in_hash_order(df: DataFrame, seed: int | Column, key: str, buckets: int, partition_by: Sequence[str] = (),
                         extra_keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``rank`` (1-based) within ``partition_by`` in ``(hash, key)`` order: a seeded
    shuffle, exact even when hashes collide. ``extra_keys`` (such as a pass number) are
    hashed in too, giving an independent shuffle per value. All tasks get the sizes of the
    buckets, so there should be few: ``buckets_for`` the rows of a group."""
    parts = list(partition_by)
    h = df.withColumn("__h", hash_unit(seed, *extra_keys, key))
    h = h.withColumn("__b", F.least(F.floor(F.col("__h") * F.lit(buckets)), F.lit(buckets - 1)).cast("int"))
    sizes = h.groupBy(*parts, "__b").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*parts).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "__b", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*parts, "__b").orderBy("__h", key)
    # Spark doesn't see how much an explode before this adds, and might copy the rows to all tasks instead.
    out = h.join(F.broadcast(offsets), [*parts, "__b"], "inner")
    out = out.withColumn("rank", (F.col("__off") + F.row_number().over(within)).cast("long"))
    return out.drop("__h", "__b", "__off")


def buckets_for(rows: int) -> int:
    """Enough hash buckets that none holds much more than ``ROWS_PER_BUCKET`` rows."""
    return max(HASH_BUCKETS, math.ceil(rows / ROWS_PER_BUCKET))


def exact_holdout(df: DataFrame, key: str, seed: int, share: float, held: str = "test",
                  kept: str = "train", size: str | None = None) -> DataFrame:
    """Adds ``side``: exactly ``ceil(n * share)`` rows are ``held`` (the lowest in the
    seeded hash order), the rest ``kept``. ``n`` is the number of rows, one per key. With a ``size`` column,
    each row stands for that many, and the last held one may go beyond the share.

    Counts by the first half of the hash, then by the second half, lead to the last held row.
    Each row then compares itself with that one, so only counts are shuffled.
    """
    hashed = (hash_unit(seed, key) * F.lit(float(1 << 32))).cast("long")
    rows = df.select(hashed.alias("h"), F.col(key).alias("k"), (F.col(size) if size else F.lit(1)).alias("n"))
    counts = _counts(rows, F.shiftright("h", HALF))
    left = math.ceil(sum(counts.values()) * share)
    if not left:
        return df.withColumn("side", F.lit(kept))
    high, left = _value_at(counts, left)
    rows = rows.where(F.shiftright("h", HALF) == high)
    last, left = _value_at(_counts(rows, F.col("h")), left)
    last_key, _ = _value_at(_counts(rows.where(F.col("h") == last), F.col("k")), left)
    is_held = (hashed < last) | ((hashed == last) & (F.col(key) <= F.lit(last_key)))
    return df.withColumn("side", F.when(is_held, F.lit(held)).otherwise(F.lit(kept)))


HALF = 16  # bits in half a hash, so at most 65,536 counts reach the driver


def _counts(rows: DataFrame, value: Column) -> dict:
    return dict(rows.groupBy(value.alias("value")).agg(F.sum("n")).collect())


def _value_at(counts: dict, place: int) -> tuple:
    """The value of the row at 1-based ``place`` in ascending order, and its place among equals."""
    for value in sorted(counts):
        if place <= counts[value]:
            return value, place
        place -= counts[value]
    raise ValueError("place beyond the last row")


def ranked_by_key(df: DataFrame, key: str) -> DataFrame:
    """Adds ``rank`` (1-based) in ascending ``key`` order without a single-partition window: the order is
    cut into ranges of about equal size, whose sizes give offsets."""
    ranged = materialize(order_ranges(df, [key]))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy("__range").orderBy(key)
    out = ranged.join(offsets, "__range").withColumn("rank", (F.col("__off") + F.row_number().over(within)).cast("long"))
    return out.drop("__range", "__off")


def shuffled_passes(ids: DataFrame, key: str, seed: int, positions: int) -> DataFrame:
    """Lays ``positions`` slots over consecutive, independently shuffled passes of ``ids``.

    Returns ``(position, <key>)`` for position 0..positions-1: pass ``p`` covers positions
    ``p*t .. p*t+t-1`` (t ids) in its own seeded order, and the last pass is cut.
    """
    t = ids.count()
    if t == 0:
        return ids.select(F.lit(0).cast("long").alias("position"), key).where(F.lit(False))
    passes = math.ceil(positions / t)
    expanded = ids.select(key).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    ranked = ranked_in_hash_order(expanded, seed, key, buckets_for(t), partition_by=["pass"], extra_keys=["pass"])
    laid = ranked.withColumn("position", F.col("pass").cast("long") * F.lit(t) + F.col("rank") - 1)
    return laid.where(F.col("position") < F.lit(positions)).select("position", key)
