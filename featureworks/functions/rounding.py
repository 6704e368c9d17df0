"""Rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, half to even on the scaled value.

    ``rint(x * 10**d) / 10**d`` rounds the way the report's numeric library rounds a double
    (2.675 -> 2.68, 1.015 -> 1.01, 0.125 -> 0.12), which ``round`` and ``bround`` on the
    decimal expansion do not. Adding 0.0 turns -0.0 into 0.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_decimal_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal (such as an exact running sum) half to even, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, digits).cast("double") + F.lit(0.0)


EXACT = DecimalType(38, 18)


def exact(col: Column | str) -> Column:
    """A double term as an exact decimal, for sums whose order must not change the result."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)
