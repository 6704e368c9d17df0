"""Running totals over an ordered table, computed in parallel.

A plain ``sum().over(Window.orderBy(...))`` moves every row into one task. Here the order
is cut into ranges that hold about equally many rows, whatever the dates and tie-break texts
look like: Spark samples the rows to choose the edges. Each range is summed on its own, an exclusive prefix over the
small table of ranges gives every range its starting offsets, and a window per range adds
the offset to the local running sum. The rows are stored once, in their ranges, and exchanged once more for the windows.

Terms are summed as exact decimals so that the result does not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.rounding import EXACT
from featureworks.session import stored

_DAY_LAST = 2_147_483_647  # sorts null days after every real one


def running_totals(
    df: DataFrame,
    order_date: str,
    tiebreak: str,
    terms: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    integer_terms: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Inclusive running sums of ``terms`` in ``(order_date, tiebreak)`` order.

    ``order_date`` is a date column (nulls sort last), ``tiebreak`` a string column that
    makes the order total within ``partition_by``. Each term sums into a column of the same
    name: an exact decimal, or a long for the names in ``integer_terms``. A null term gives
    null on its own row and adds nothing afterwards. ``position`` is the 1-based place
    within the partition. The order is cut into ``buckets`` ranges, or as many as the session
    has shuffle partitions. With ``in_order``, the rows come in the order of the sums, without a further shuffle.
    """
    parts = list(partition_by)
    day_key = F.coalesce(F.datediff(F.col(order_date), F.lit("1970-01-01").cast("date")),
                         F.lit(_DAY_LAST))
    # The ranges feed the totals and the windows: compute them once. Terms are cheap to compute again.
    base = stored(order_ranges(df.withColumn("__day", day_key), [*parts, "__day", tiebreak], buckets))
    for name, term in terms.items():
        base = base.withColumn(f"__t_{name}", term)
    bucket = [*parts, "__range"]

    # Totals per bucket, then the exclusive prefix over the (small) bucket table.
    sums = [F.sum(_as_sum(F.col(f"__t_{n}"), n in integer_terms)).alias(f"__s_{n}") for n in terms]
    totals = base.groupBy(*bucket).agg(F.count(F.lit(1)).alias("__s_rows"), *sums)
    before = (Window.partitionBy(*parts).orderBy("__range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *bucket,
        F.coalesce(F.sum("__s_rows").over(before), F.lit(0)).alias("__o_rows"),
        *[F.coalesce(F.sum(f"__s_{n}").over(before), _zero(n in integer_terms)).alias(f"__o_{n}")
          for n in terms],
    )

    within = (Window.partitionBy(*bucket).orderBy(F.col(order_date).asc_nulls_last(), F.col(tiebreak))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Dealt by range number, whole ranges lie together and in order: the windows and the sort move no rows again.
    rows = base.repartitionByRange("__range") if in_order else base
    # Without ``partition_by`` there is one offset for each range. With it, Spark decides by their size.
    joined = rows.join(offsets if parts else F.broadcast(offsets), on=bucket, how="inner")
    out = joined.withColumn("position", F.col("__o_rows") + F.row_number().over(within))
    for n in terms:
        t = F.col(f"__t_{n}")
        running = F.col(f"__o_{n}") + F.sum(_as_sum(t, n in integer_terms)).over(within)
        out = out.withColumn(n, F.when(t.isNotNull(), running))
    if in_order:
        out = out.orderBy("__range", *parts, "position")
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)


def _as_sum(c: Column, integer: bool) -> Column:
    return c.cast("long") if integer else c.cast(EXACT)


def _zero(integer: bool) -> Column:
    return F.lit(0).cast("long") if integer else F.lit(0).cast(EXACT)


def order_ranges(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``df`` with the number of its range (``__range``) in the order of ``keys``."""
    dealt = df.repartitionByRange(*([buckets] if buckets else []), *keys)
    return dealt.withColumn("__range", F.spark_partition_id())
