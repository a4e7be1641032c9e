"""Null-aware arithmetic used throughout the editions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL.

    ``try_divide`` never raises under ANSI mode and yields NULL for a zero divisor.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def sum_or_zero(c: Column | str) -> Column:
    """Sum ignoring NULLs; 0 when there is nothing to sum. Decimal sums keep their scale."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def sum_where(condition: Column, c: Column | str) -> Column:
    """Sum of ``c`` over rows meeting ``condition``; 0 when none qualifies."""
    return F.coalesce(F.sum(F.when(condition, _col(c))), F.lit(0))


def clamp_non_negative(c: Column | str) -> Column:
    """Negative values become 0 and NaN becomes NULL; NULL stays NULL.

    ``greatest`` is not used because it would turn NULL into 0.
    """
    value = _col(c)
    return F.when(F.isnan(value), F.lit(None).cast("double")).when(value < 0, F.lit(0.0)).otherwise(
        value
    )
