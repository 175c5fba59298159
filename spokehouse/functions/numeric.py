"""Exact money arithmetic as column expressions.

Money stays decimal end to end. Rounding is half away from zero, which is what
Spark's ``round`` does for decimals. Ratios are computed by integer division so
that a quotient is rounded once, never first to an intermediate scale and again
to the reported one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def round_money(col: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and widen it to decimal(38, digits)."""
    return F.round(col, digits).cast(dec(38, digits))


# Both operands are scaled by 10**_SCALE to become integers; inputs carry at most
# six decimals (money has four, line totals six).
_SCALE = 6


def _as_integer(col: Column) -> Column:
    return (col.cast(dec(38, _SCALE)) * F.lit(10**_SCALE)).cast(dec(38, 0))


def ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    NULL when either side is NULL or ``den`` is zero. The result is
    decimal(38, digits).
    """
    n = _as_integer(num) * F.lit(10**digits)
    d = _as_integer(den)
    n_abs, d_abs = F.abs(n), F.abs(d)
    # round(|n| / |d|) = floor((2|n| + |d|) / (2|d|)) for positive operands
    q = F.call_function("div", n_abs * 2 + d_abs, d_abs * 2).cast(dec(38, 0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = (signed * F.lit(Decimal(1).scaleb(-digits))).cast(dec(38, digits))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(dec(38, digits))).otherwise(value)


def percent_change(current: Column, previous: Column, digits: int = 1) -> Column:
    """100 x (current - previous) / previous, rounded exactly; NULL when previous is 0 or NULL."""
    return ratio((current - previous) * F.lit(100), previous, digits)
