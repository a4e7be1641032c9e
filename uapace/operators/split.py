"""Typed logical tables cut out of the current export by ``category``.

Each function takes the current export (see :func:`uapace.operators.export.current`) and
returns one logical table. Filters on ``category`` are pushed to the scan when the export is
read from storage; only the listed columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels
from uapace.sources.schemas import COHORT_PAYER_COLUMNS, COHORT_REVENUE_COLUMNS

COHORT_COLUMNS = COHORT_PAYER_COLUMNS + COHORT_REVENUE_COLUMNS
FACT_MEASURES = ["spending", "num_dev", "num_rech_dev", "price"]


def daily_facts(current: DataFrame) -> DataFrame:
    """Daily facts: one row per current ``daily`` row, ``dates`` typed as a date."""
    return current.filter(F.col("category") == "daily").select(
        "account_id",
        F.col("day").alias("dates"),
        "channel_type",
        "channel_name",
        "region",
        *FACT_MEASURES,
    )


def weekly_rows(current: DataFrame, with_revenue: bool = True) -> DataFrame:
    """Weekly activation cohorts; ``dates`` becomes ``act_weeks`` and stays a label.

    The daily edition's copy (``with_revenue=False``) leaves out payers and revenue.
    """
    measures = ["spending", "num_dev"] + (["num_rech_dev", "price"] if with_revenue else [])
    return current.filter(F.col("category") == "weekly").select(
        "account_id",
        F.col("dates").alias("act_weeks"),
        "channel_type",
        *measures,
        *COHORT_COLUMNS,
    )


def same_period_rows(current: DataFrame) -> DataFrame:
    """Upstream totals of the same elapsed period for this month, last month, last year."""
    return current.filter(F.col("category") == "now_month").select(
        "account_id",
        F.col("dates").alias("month_category"),
        "channel_type",
        *FACT_MEASURES,
    )


def period_daily_rows(current: DataFrame) -> DataFrame:
    """Daily rows of this month, last month and the same month last year, tagged."""
    return current.filter(F.col("category").isin(*labels.PERIOD_LABELS)).select(
        "account_id",
        F.col("category").alias("month_category"),
        F.col("day").alias("dates"),
        "channel_type",
        "spending",
        "num_dev",
        "price",
    )


def month_revenue_rows(current: DataFrame) -> DataFrame:
    """Gross revenue per period with the elapsed day count (last year's period left out)."""
    return current.filter(
        (F.col("category") == "month_amount")
        & ~F.col("channel_type").eqNullSafe(F.lit("last_year_month"))
    ).select(
        "account_id",
        F.col("channel_type").alias("month_category"),
        F.expr("try_cast(dates AS INT)").alias("now_days"),
        "num_rech_dev",
        F.col("price").alias("month_price"),
    )


def forecast_mode(current: DataFrame) -> DataFrame:
    """Per account: forecast the month end (it has ``price`` training rows) or not."""
    return current.groupBy("account_id").agg(
        F.bool_or(F.col("category") == "price").alias("forecast_mode")
    )


def training_series(current: DataFrame, as_of: DataFrame, mode: DataFrame) -> DataFrame:
    """Daily spend, paid revenue and organic revenue histories of forecast-mode accounts.

    Long form ``(account_id, series, dates, value)``; one row per day present, summed over
    that day's rows; rows after the account's ``as_of`` are cut.

    Days are summed before anything is joined by account, so that a large account has as many rows as any other.
    """
    series = (
        F.when(F.col("category") == "spending", F.lit("spend"))
        .when((F.col("category") == "price") & (F.col("channel_type") == labels.PAID), "ad_price")
        .when((F.col("category") == "price") & (F.col("channel_type") == labels.ORGANIC), "or_price")
    )
    value = F.when(F.col("category") == "spending", F.col("spending")).otherwise(F.col("price"))
    rows = (
        current.filter(F.col("category").isin("spending", "price"))
        .select("account_id", series.alias("series"), F.col("day").alias("dates"), value.alias("value"))
        .filter(F.col("series").isNotNull())
    )
    days = rows.groupBy("account_id", "series", "dates").agg(F.sum("value").cast("double").alias("value"))
    accounts = as_of.join(mode.filter(F.col("forecast_mode")), "account_id", "left_semi")
    return (
        days.join(accounts.select("account_id", "as_of"), "account_id")
        .filter(F.col("dates") <= F.col("as_of"))
        .select("account_id", "series", "dates", "value")
    )


def series_date_spine(training: DataFrame, as_of: DataFrame) -> DataFrame:
    """Training series on a gap-free calendar from each series' first day to ``as_of``.

    Missing days, and days whose value is NULL, become 0 with ``filled = true``.

    Each day is followed by the missing ones up to the series' next day, so series are shuffled once and
    stay together for what follows.
    """
    days = training.join(as_of.select("account_id", "as_of"), "account_id").filter(F.col("dates") <= F.col("as_of"))
    following = F.lead("dates").over(Window.partitionBy("account_id", "series").orderBy("dates"))
    length = F.date_diff(F.coalesce(following, F.date_add("as_of", 1)), "dates")
    days = days.withColumn("_last", F.greatest(length, F.lit(1)) - 1)
    spine = days.withColumn("_later", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    value = F.when(F.col("_later") == 0, F.col("value"))
    return spine.select(
        "account_id",
        "series",
        F.date_add("dates", F.col("_later")).alias("dates"),
        F.coalesce(value, F.lit(0.0)).alias("value"),
        value.isNull().alias("filled"),
    )
