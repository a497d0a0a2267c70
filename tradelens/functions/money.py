"""Money arithmetic: exact decimal sums, conversion to double, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    """Replace a null amount by 0, keeping the amount's type."""
    return F.coalesce(_col(c), F.lit(0))


def as_double(c: Column | str) -> Column:
    """Cast an exact amount to double (after summing, never before)."""
    return _col(c).cast("double")


def net_of_tax(c: Column | str, divisor: float) -> Column:
    """Remove the tax from a gross amount: the double value divided by ``divisor``."""
    return as_double(c) / F.lit(float(divisor))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; null when ``den`` is null or zero."""
    return F.try_divide(as_double(num), as_double(den))


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1``; null when ``previous`` is null or zero."""
    return safe_ratio(current, previous) - F.lit(1.0)
