"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def dec(value, precision: int = 14, scale: int = 2) -> Column:
    """A decimal literal of a fixed type (never a double)."""
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def exact_mean(total, count, scale: int = 2) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals; NULL when count is 0.

    Decimal division keeps 18 fractional digits here, so the one rounding
    step is exact for any realistic count (Spark's ``avg`` of a decimal keeps
    only six digits and would round twice on very large groups).
    """
    total, count = as_col(total), as_col(count)
    q = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.when(count > 0, F.round(q, scale))


def percent(part, whole, scale: int = 2) -> Column:
    """``100 × part / whole`` rounded half up; NULL when whole is 0 or NULL."""
    part, whole = as_col(part), as_col(whole)
    q = F.try_divide(part * F.lit(100), whole)
    return F.when(whole != 0, F.round(q, scale))


def is_present(c) -> Column:
    """Not NULL and not empty after trimming spaces; never NULL."""
    return F.coalesce(F.trim(as_col(c)), F.lit("")) != F.lit("")


def is_blank(c) -> Column:
    """NULL or empty after trimming spaces; never NULL."""
    return ~is_present(c)
