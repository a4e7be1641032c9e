"""The daily digest: headline KPIs of each account as display text.

All inputs are one row per account, so the joins move small tables; the text is built with
column expressions, one row per account, without collecting anything.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace.functions.formatting import change, money, percent, thousands


def kpi_row(
    calendar: DataFrame,
    pacing: DataFrame,
    revenue: DataFrame,
    totals: DataFrame,
    roi: DataFrame,
    attainment: DataFrame,
    yesterday: DataFrame,
    mix: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Every number the digest shows, one row per account with an as_of."""
    month = (
        revenue.filter(F.col("month_category") == "this_month")
        .groupBy("account_id")
        .agg(
            F.max("month_price").alias("month_price"),
            F.max("month_amount_complete").alias("month_amount_complete"),
        )
    )
    return (
        calendar.select("account_id", "as_of", "time_progress")
        .join(pacing.drop("as_of"), "account_id", "left")
        .join(month, "account_id", "left")
        .join(totals, "account_id", "left")
        .join(roi, "account_id", "left")
        .join(attainment.drop("as_of"), "account_id", "left")
        .join(yesterday.drop("as_of", "num_dev_core"), "account_id", "left")
        .join(mix.drop("num_dev_all", "num_dev_or", "num_dev_bu"), "account_id", "left")
        .join(accounts.select("account_id", "currency"), "account_id", "left")
    )


PERCENTAGES = [
    "time_progress", "plan_ROI_complete", "plan_price_complete", "plan_spend_complete",
    "month_amount_complete", "cumulate_all_ROI", "ROI_complete", "cumulate_ad_ROI", "ad_ROI_complete",
    "price_complete", "or_price_complete", "ad_price_complete", "spend_complete",
    "or_share", "bu_share", "core_share",
]
AMOUNTS = [
    "month_price", "cumulate_all_price", "cumulate_or_price", "cumulate_ad_price", "cumulate_spend",
    "price_all", "price_or", "price_ad", "spend_all",
]
VOLUMES = ["num_dev_all", "num_dev_or", "num_dev_bu", "num_dev_core", "num_dev_or_core", "num_dev_ad_core"]


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Display strings of all KPIs, each kind of value in one format throughout."""
    return kpis.select(
        "account_id",
        "as_of",
        F.coalesce("currency", F.lit("")).alias("currency"),
        *[percent(c).alias(c) for c in PERCENTAGES],
        *[money(c).alias(c) for c in AMOUNTS],
        *[thousands(c).alias(c) for c in VOLUMES],
        change("spend_all_pct").alias("spend_all_change"),
    )


# A block for each subject: its state this month, then the latest day.
DIGEST = """\
{as_of} | {time_progress} of the month gone | amounts in {currency}
REVENUE  month {cumulate_all_price} ({price_complete} of plan), pace {plan_price_complete}; day {price_all}
  paid     month {cumulate_ad_price} ({ad_price_complete}); day {price_ad}
  organic  month {cumulate_or_price} ({or_price_complete}); day {price_or}
  gross    month {month_price} ({month_amount_complete} of target)
SPEND    month {cumulate_spend} ({spend_complete} of plan), pace {plan_spend_complete}; day {spend_all}, {spend_all_change}
RETURN   all {cumulate_all_ROI} ({ROI_complete} of plan), paid {cumulate_ad_ROI} ({ad_ROI_complete}), pace {plan_ROI_complete}
DEVICES  day {num_dev_all}: {or_share} organic, {bu_share} partner, {core_share} core region"""


def daily_digest(formatted: DataFrame) -> DataFrame:
    """One text per account: revenue, spend, return and device mix, to date and on the latest day."""
    parts = [
        F.lit(text) if at % 2 == 0 else F.col(text).cast("string")
        for at, text in enumerate(re.split(r"[{}]", DIGEST))
    ]
    return formatted.select("account_id", "as_of", F.concat(*parts).alias("digest"))
