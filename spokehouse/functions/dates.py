"""Calendar expressions with the warehouse's conventions.

Weekdays count from Sunday = 0. Month differences count month boundaries crossed
(Jan 31 to Feb 1 is one month), not elapsed time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_sunday0(col: Column | str) -> Column:
    """Day of the week, 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col).cast("date"), "month")


def year_start(col: Column | str) -> Column:
    return F.trunc(_c(col).cast("date"), "year")


def months_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries from ``start`` to ``end``: 12 x years + months."""
    s, e = _c(start), _c(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date")).cast("int")


def month_name(col: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_c(col), "MMMM")


def day_name(col: Column | str) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(_c(col), "EEEE")
