"""Monthly plan sheets: channel plan rows, the gross revenue target and weekly targets.

A plan sheet has one row per channel and region of a month, plus one sentinel row whose
``month_price`` is the gross monthly revenue target. Plans are keyed by the first day of the
month they plan (``plan_month``), so sheets of different years never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import ratio, sum_or_zero, sum_where

INFORMATIONAL = ["cpi", "spend_share", "ndev_share", "price_share"]
PLAN_COLUMNS = [
    "account_id",
    "plan_month",
    "channel_name",
    "region",
    "month_spend",
    "month_ndev",
    "month_price",
    "spend_daily",
    "ndev_daily",
    "month_ROI",
    "week_ROI",
    "retent_rate",
]


def _sheet_rows(plan: DataFrame) -> DataFrame:
    """Plan rows with re-uploads of the same row counted once."""
    return plan.dropDuplicates([c for c in plan.columns if c != "uploaded_at"])


def plan_channels(plan: DataFrame) -> DataFrame:
    """Channel plan rows: the sentinel separated out, informational columns dropped."""
    return (
        _sheet_rows(plan)
        .filter(~F.col("channel_name").eqNullSafe(F.lit(labels.REVENUE_SENTINEL)))
        .select(*PLAN_COLUMNS)
    )


def sentinel_counts(plan: DataFrame) -> DataFrame:
    """Per account-month of the plan: distinct sentinel values (NULL counts as a value)."""
    is_sentinel = F.col("channel_name") == labels.REVENUE_SENTINEL
    return plan.groupBy("account_id", "plan_month").agg(
        (
            F.count_distinct(F.when(is_sentinel, F.col("month_price")))
            + F.max(F.when(is_sentinel & F.col("month_price").isNull(), 1).otherwise(0))
        ).alias("n_sentinels"),
        F.max(F.when(is_sentinel, F.col("month_price"))).alias("amount_target"),
    )


def revenue_targets(plan: DataFrame) -> DataFrame:
    """Gross monthly revenue target of every account-month with exactly one sentinel value."""
    return (
        sentinel_counts(plan)
        .filter(F.col("n_sentinels") == 1)
        .select("account_id", "plan_month", "amount_target")
    )


def sentinel_check(plan: DataFrame) -> DataFrame:
    """Account-months whose sentinel is missing (0 values) or conflicting (2 or more)."""
    return (
        sentinel_counts(plan)
        .filter(F.col("n_sentinels") != 1)
        .select(
            "account_id",
            "plan_month",
            F.col("n_sentinels").cast("long").alias("n_sentinels"),
            F.when(F.col("n_sentinels") == 0, "missing").otherwise("conflicting").alias("problem"),
        )
    )


def month_plan_rows(channels: DataFrame, as_of: DataFrame, months_back: int = 0) -> DataFrame:
    """Channel plan rows of the month ``months_back`` months before each account's as_of month.

    The plan is a small dimension (tens of rows per account); the join on account and month
    is an equi-join that adaptive execution broadcasts while the plan stays small.
    """
    wanted = as_of.select(
        "account_id",
        F.add_months(F.trunc(F.col("as_of"), "month"), -months_back).alias("plan_month"),
    )
    return channels.join(wanted, ["account_id", "plan_month"], "left_semi")


def target_totals(month_rows: DataFrame) -> DataFrame:
    """Monthly plan totals per account, revenue split organic and paid, and target ROIs."""
    organic = F.col("channel_name") == labels.ORGANIC_CHANNEL
    totals = month_rows.groupBy("account_id").agg(
        sum_or_zero("month_spend").cast("decimal(28,2)").alias("month_spend_target"),
        sum_or_zero("month_ndev").cast("long").alias("month_ndev_target"),
        sum_or_zero("month_price").cast("decimal(28,2)").alias("month_price_target"),
        sum_where(~organic, "month_price").cast("decimal(28,2)").alias("ad_price_target"),
        sum_where(organic, "month_price").cast("decimal(28,2)").alias("or_price_target"),
    )
    return totals.select(
        "account_id",
        "month_spend_target",
        "month_ndev_target",
        "month_price_target",
        "ad_price_target",
        "or_price_target",
        ratio("month_price_target", "month_spend_target").alias("month_ROI_target"),
        ratio("ad_price_target", "month_spend_target").alias("ad_ROI_target"),
    )


def weekly_revenue_target(channels: DataFrame) -> DataFrame:
    """Weekly paid revenue target of each plan row: 7 days of daily budget times week ROI."""
    return channels.select(
        "account_id",
        "plan_month",
        "channel_name",
        "region",
        "spend_daily",
        "week_ROI",
        (F.col("spend_daily").cast("double") * 7 * F.col("week_ROI")).alias("week_ad_price"),
    )


def weekly_plan_totals(channels: DataFrame) -> DataFrame:
    """Seven-day spend, volume, organic volume and paid revenue targets per plan month."""
    organic = F.col("channel_name") == labels.ORGANIC_CHANNEL
    rows = channels.withColumn(
        "week_ad_price", F.col("spend_daily").cast("double") * 7 * F.col("week_ROI")
    )
    return rows.groupBy("account_id", "plan_month").agg(
        (7 * sum_or_zero(F.col("spend_daily").cast("double"))).alias("week_spend"),
        (7 * sum_or_zero("ndev_daily")).cast("double").alias("week_ndev"),
        (7 * sum_where(organic, "ndev_daily")).cast("double").alias("week_or_ndev"),
        sum_or_zero("week_ad_price").cast("double").alias("week_ad_price"),
    )
