"""Display formatting of KPI values as Spark column expressions.

Values are rounded explicitly (half up) before ``format_string`` so that the text does not
depend on binary rounding, and NULL is tested first (``format_string`` would print ``null``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed(value: Column, places: int) -> Column:
    return F.format_string(f"%.{places}f", F.round(value.cast("double"), places))


def percent(c: Column | str, places: int = 1) -> Column:
    """A ratio as a percentage: 0.0667 -> ``6.7%``."""
    value = _col(c)
    return F.when(value.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(_fixed(value * 100, places), F.lit("%"))
    )


def money(c: Column | str, places: int = 2) -> Column:
    """Money scaled to ten-thousands (``W``) from 10,000 and to thousands (``k``) from 1,000."""
    value = _col(c).cast("double")
    magnitude = F.abs(value)
    return (
        F.when(value.isNull(), F.lit(NOT_AVAILABLE))
        .when(magnitude >= 10000, F.concat(_fixed(value / 10000, places), F.lit("W")))
        .when(magnitude >= 1000, F.concat(_fixed(value / 1000, places), F.lit("k")))
        .otherwise(_fixed(value, places))
    )


def thousands(c: Column | str, places: int = 1) -> Column:
    """A count or amount in thousands: 12345 -> ``12.3k``."""
    value = _col(c)
    return F.when(value.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(_fixed(value.cast("double") / 1000, places), F.lit("k"))
    )


def change(c: Column | str, places: int = 1) -> Column:
    """A relative change as words: ``up 25.0%``, ``down 3.1%``, ``flat`` or ``n/a``."""
    value = _col(c)
    size = percent(F.abs(value), places)
    return (
        F.when(value.isNull(), F.lit(NOT_AVAILABLE))
        .when(value > 0, F.concat(F.lit("up "), size))
        .when(value < 0, F.concat(F.lit("down "), size))
        .otherwise(F.lit("flat"))
    )
