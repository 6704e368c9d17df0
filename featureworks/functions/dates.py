"""Calendar fields of sale dates held as ``M/d/yyyy`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month 1-12, one- or two-digit day, four-digit year, nothing else.
SALE_DATE_PATTERN = r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}$"
SALE_DATE_FORMAT = "M/d/yyyy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_sale_date(col: Column | str) -> Column:
    """True when the text is exactly ``M/d/yyyy`` and names a real calendar day; false for
    malformed text, impossible days (2/30) and null."""
    c = _c(col)
    return F.coalesce(
        c.rlike(SALE_DATE_PATTERN) & F.try_to_date(c, SALE_DATE_FORMAT).isNotNull(),
        F.lit(False),
    )


def parse_sale_date(col: Column | str) -> Column:
    """The date of a valid ``M/d/yyyy`` text, else null (never an error)."""
    c = _c(col)
    return F.when(c.rlike(SALE_DATE_PATTERN), F.try_to_date(c, SALE_DATE_FORMAT))


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number (1..53): 2019-12-30 is week 1."""
    return F.weekofyear(_c(date))


def iso_week_year(date: Column | str) -> Column:
    """ISO 8601 week-based year: 2019-12-30 belongs to 2020."""
    return F.extract(F.lit("YEAROFWEEK"), _c(date))


def month_name(date: Column | str) -> Column:
    """Full English month name, such as ``December``."""
    return F.date_format(_c(date), "MMMM")


def calendar_year(date: Column | str) -> Column:
    """Calendar year: 2019-12-30 gives 2019 even though its ISO week is in 2020."""
    return F.year(_c(date))


def sale_instant(date: Column | str, time_text: Column | str) -> Column:
    """Timestamp of a sale: the date at ``HH:mm`` UTC, or midnight when the time is null or
    malformed."""
    d = _c(date)
    t = _c(time_text)
    ok = t.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")
    hour = F.when(ok, F.substring(t, 1, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(ok, F.substring(t, 4, 2).cast("int")).otherwise(F.lit(0))
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), hour, minute,
                            F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
