"""Per-account edition dates: ``as_of``, month bounds, forecast days and trailing weeks.

The as-of day comes from the data (the latest day present), never from the wall clock, so
accounts with different latest days are given side by side in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace import labels


def as_of_date(current: DataFrame) -> DataFrame:
    """Per account: ``as_of`` (latest ``daily`` day) and ``period_as_of`` (latest ``this_month`` day).

    One aggregation with map-side partial maxima; accounts without daily rows have no row.
    """
    return (
        current.filter(F.col("category").isin("daily", "this_month"))
        .groupBy("account_id")
        .agg(
            F.max(F.when(F.col("category") == "daily", F.col("day"))).alias("as_of"),
            F.max(F.when(F.col("category") == "this_month", F.col("day"))).alias("period_as_of"),
        )
        .filter(F.col("as_of").isNotNull())
    )


def month_calendar(as_of: DataFrame, day_column: str = "as_of") -> DataFrame:
    """Month bounds, days in month, days left and elapsed share of the month per account."""
    day = F.col(day_column)
    return as_of.select(
        "account_id",
        day.alias("as_of"),
        F.trunc(day, "month").alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.dayofmonth(F.last_day(day)).alias("total_days"),
        F.datediff(F.last_day(day), day).alias("days_left"),
        F.date_add(day, 1).alias("first_forecast_day"),
        (F.dayofmonth(day) / F.dayofmonth(F.last_day(day))).alias("time_progress"),
    )


def previous_month(as_of: DataFrame) -> DataFrame:
    """First day, last day and length of the month before each account's ``as_of`` month."""
    month_start = F.trunc(F.col("as_of"), "month")
    last_end = F.date_sub(month_start, 1)
    return as_of.select(
        "account_id",
        F.add_months(month_start, -1).alias("last_month_start"),
        last_end.alias("last_month_end"),
        F.dayofmonth(last_end).alias("last_month_days"),
    )


def forecast_dates(calendar: DataFrame) -> DataFrame:
    """One row per account and day after ``as_of`` through month end (none at month end).

    ``sequence`` counts down when start > stop, so it is only built when days remain.
    """
    days = F.when(
        F.col("as_of") < F.col("month_end"),
        F.sequence(F.date_add(F.col("as_of"), 1), F.col("month_end")),
    )
    return calendar.select("account_id", F.explode(days).alias("dates"))


def trailing_weeks(as_of: DataFrame, day_column: str = "period_as_of") -> DataFrame:
    """The five Sunday-to-Saturday weeks a weekly edition covers, newest first.

    With ``wd`` the weekday of the as-of day (Monday 0 .. Sunday 6), week ``n`` starts
    ``1 + 7n + wd`` days before it: a Saturday's week 0 ends that day, a Sunday's week 0 is the week that ended the day before.
    """
    day = F.col(day_column)
    names = F.array(*[F.lit(name) for name in labels.WEEK_LABELS])
    weeks = as_of.filter(day.isNotNull()).select(
        "account_id",
        day.alias("_day"),
        F.explode(F.sequence(F.lit(0), F.lit(4))).alias("week_index"),
    )
    start = F.date_sub(F.col("_day"), 1 + 7 * F.col("week_index") + F.weekday(F.col("_day")))
    return weeks.select(
        "account_id",
        F.col("week_index").cast("int").alias("week_index"),
        F.element_at(names, F.col("week_index") + 1).alias("week_category"),
        start.alias("week_start"),
        F.date_add(start, 6).alias("week_end"),
    )
