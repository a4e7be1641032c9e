"""Month-to-date totals, attainment against plan, and the as-of day's headline numbers.

Month-to-date figures leave out all earlier days *before* anything is summed or shuffled: the table of
as-of days has one short row per account and meets the facts where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import ratio, sum_or_zero, sum_where

MONEY_SUM = "decimal(28,2)"


def _paid() -> F.Column:
    return F.col("channel_type") == labels.PAID


def _organic() -> F.Column:
    return F.col("channel_type") == labels.ORGANIC


def _partner() -> F.Column:
    return F.col("channel_name") == labels.PARTNER_CHANNEL


def _core() -> F.Column:
    return F.col("region") == labels.CORE_REGION


def _in_month_to_date(day: str = "dates") -> F.Column:
    return (F.col(day) >= F.trunc(F.col("as_of"), "month")) & (F.col(day) <= F.col("as_of"))


def mtd_rows(facts: DataFrame, as_of: DataFrame) -> DataFrame:
    """Daily facts from the first day of each account's as_of month through as_of."""
    return facts.join(as_of.select("account_id", "as_of"), "account_id").filter(_in_month_to_date())


def mtd_totals(facts: DataFrame, as_of: DataFrame) -> DataFrame:
    """Month-to-date revenue (all, paid, organic) and paid spend per account."""
    return mtd_rows(facts, as_of).groupBy("account_id").agg(
        sum_or_zero("price").cast(MONEY_SUM).alias("cumulate_all_price"),
        sum_where(_paid(), "price").cast(MONEY_SUM).alias("cumulate_ad_price"),
        sum_where(_organic(), "price").cast(MONEY_SUM).alias("cumulate_or_price"),
        sum_where(_paid(), "spending").cast(MONEY_SUM).alias("cumulate_spend"),
    )


def mtd_roi(totals: DataFrame) -> DataFrame:
    """Month-to-date ROI: all revenue and paid revenue over paid spend."""
    return totals.select(
        "account_id",
        ratio("cumulate_all_price", "cumulate_spend").alias("cumulate_all_ROI"),
        ratio("cumulate_ad_price", "cumulate_spend").alias("cumulate_ad_ROI"),
    )


def attainment(as_of: DataFrame, totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Six actual-over-target ratios per account; a missing target gives NULL ratios."""
    joined = (
        as_of.select("account_id", "as_of")
        .join(totals, "account_id", "left")
        .join(mtd_roi(totals), "account_id", "left")
        .join(targets, "account_id", "left")
    )
    return joined.select(
        "account_id",
        "as_of",
        ratio("cumulate_spend", "month_spend_target").alias("spend_complete"),
        ratio("cumulate_all_price", "month_price_target").alias("price_complete"),
        ratio("cumulate_all_ROI", "month_ROI_target").alias("ROI_complete"),
        ratio("cumulate_ad_price", "ad_price_target").alias("ad_price_complete"),
        ratio("cumulate_or_price", "or_price_target").alias("or_price_complete"),
        ratio("cumulate_ad_ROI", "ad_ROI_target").alias("ad_ROI_complete"),
    )


def channel_region_actuals(facts: DataFrame, as_of: DataFrame) -> DataFrame:
    """Month-to-date spend, volume, payers and revenue per channel and region."""
    return (
        mtd_rows(facts.filter(F.col("channel_name").isNotNull() & F.col("region").isNotNull()), as_of)
        .groupBy("account_id", "channel_name", "region")
        .agg(
            sum_or_zero("spending").cast(MONEY_SUM).alias("spending"),
            sum_or_zero("num_dev").cast("long").alias("num_dev"),
            sum_or_zero("num_rech_dev").cast("long").alias("num_rech_dev"),
            sum_or_zero("price").cast(MONEY_SUM).alias("price"),
        )
    )


def target_vs_actual(month_rows: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each channel plan row of the month beside its month-to-date actuals (NULL if none)."""
    return month_rows.join(actuals, ["account_id", "channel_name", "region"], "left").select(
        "account_id",
        "channel_name",
        "region",
        "month_spend",
        "month_ndev",
        "month_price",
        "month_ROI",
        "week_ROI",
        "retent_rate",
        "spending",
        "num_dev",
        "num_rech_dev",
        "price",
    )


def channel_region_attainment(plan_vs_actual: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attainment of spend, volume and revenue and the actual ROI of each planned pair."""
    return plan_vs_actual.join(
        calendar.select("account_id", "time_progress"), "account_id", "left"
    ).select(
        "account_id",
        "channel_name",
        "region",
        ratio("spending", "month_spend").alias("spend_complete"),
        ratio("num_dev", "month_ndev").alias("ndev_complete"),
        ratio("price", "month_price").alias("price_complete"),
        ratio("price", "spending").alias("actual_ROI"),
        "time_progress",
    )


def unplanned_actuals(actuals: DataFrame, month_rows: DataFrame) -> DataFrame:
    """Month-to-date actuals of channel and region pairs missing from the month's plan."""
    planned = month_rows.select("account_id", "channel_name", "region")
    return actuals.join(planned, ["account_id", "channel_name", "region"], "left_anti")


def day_summary(facts: DataFrame) -> DataFrame:
    """One row per account and day with every segment the daily KPIs need.

    Totals cover all channels; the segments are paid and organic revenue, organic volume,
    partner-channel volume, and core-region volume split organic and paid.
    """
    return facts.groupBy("account_id", "dates").agg(
        sum_or_zero("spending").cast(MONEY_SUM).alias("spending"),
        sum_or_zero("num_dev").cast("long").alias("num_dev"),
        sum_or_zero("price").cast(MONEY_SUM).alias("price"),
        sum_where(_paid(), "price").cast(MONEY_SUM).alias("price_ad"),
        sum_where(_organic(), "price").cast(MONEY_SUM).alias("price_or"),
        sum_where(_organic(), "num_dev").cast("long").alias("num_dev_or"),
        sum_where(_partner(), "num_dev").cast("long").alias("num_dev_bu"),
        sum_where(_core(), "num_dev").cast("long").alias("num_dev_core"),
        sum_where(_core() & _organic(), "num_dev").cast("long").alias("num_dev_or_core"),
    )


def daily_totals(summary: DataFrame, as_of: DataFrame) -> DataFrame:
    """Spend, volume and revenue per account and day over all channels; flags the as_of day."""
    return summary.join(as_of.select("account_id", "as_of"), "account_id", "left").select(
        "account_id",
        "dates",
        "spending",
        "num_dev",
        "price",
        F.coalesce(F.col("dates") == F.col("as_of"), F.lit(False)).alias("is_as_of"),
    )


def _grouped_daily(facts: DataFrame, key: str, with_payers: bool = False) -> DataFrame:
    measures = [
        sum_or_zero("spending").cast(MONEY_SUM).alias("spending"),
        sum_or_zero("num_dev").cast("long").alias("num_dev"),
    ]
    if with_payers:
        measures.append(sum_or_zero("num_rech_dev").cast("long").alias("num_rech_dev"))
    measures.append(sum_or_zero("price").cast(MONEY_SUM).alias("price"))
    return facts.filter(F.col(key).isNotNull()).groupBy("account_id", key, "dates").agg(*measures)


def channel_type_daily(facts: DataFrame) -> DataFrame:
    """Spend, volume and revenue per account, channel type and day."""
    return _grouped_daily(facts, "channel_type")


def channel_daily(facts: DataFrame) -> DataFrame:
    """Spend, volume, payers and revenue per account, channel and day."""
    return _grouped_daily(facts, "channel_name", with_payers=True)


def region_daily(facts: DataFrame) -> DataFrame:
    """Spend, volume and revenue per account, region and day."""
    return _grouped_daily(facts, "region")


def as_of_summary(summary: DataFrame, as_of: DataFrame) -> DataFrame:
    """The day summary row of each account's as_of day (zeros if the day has no rows)."""
    return as_of.select("account_id", "as_of").join(
        summary.withColumnRenamed("dates", "as_of"), ["account_id", "as_of"], "left"
    )


def core_region_split(summary: DataFrame, as_of: DataFrame) -> DataFrame:
    """As-of-day volume of the core region, split organic and paid."""
    day = as_of_summary(summary, as_of)
    core = F.coalesce(F.col("num_dev_core"), F.lit(0)).cast("long")
    core_or = F.coalesce(F.col("num_dev_or_core"), F.lit(0)).cast("long")
    return day.select(
        "account_id",
        "as_of",
        core.alias("num_dev_core"),
        core_or.alias("num_dev_or_core"),
        (core - core_or).alias("num_dev_ad_core"),
    )


def volume_mix(summary: DataFrame, as_of: DataFrame) -> DataFrame:
    """Organic, partner and core-region shares of the as_of day's new-device volume."""
    day = as_of_summary(summary, as_of)
    counts = {
        name: F.coalesce(F.col(source), F.lit(0)).cast("long")
        for name, source in [
            ("num_dev_all", "num_dev"),
            ("num_dev_or", "num_dev_or"),
            ("num_dev_bu", "num_dev_bu"),
            ("num_dev_core", "num_dev_core"),
        ]
    }
    return day.select(
        "account_id",
        *[c.alias(n) for n, c in counts.items()],
        ratio(counts["num_dev_or"], counts["num_dev_all"]).alias("or_share"),
        ratio(counts["num_dev_bu"], counts["num_dev_all"]).alias("bu_share"),
        ratio(counts["num_dev_core"], counts["num_dev_all"]).alias("core_share"),
    )


def day_over_day(totals: DataFrame) -> DataFrame:
    """Change of total spend and volume against the previous day present, per account.

    The window holds one row per account and day (already aggregated), so a hot account's
    partition is its number of days, not its number of export rows.
    """
    w = Window.partitionBy("account_id").orderBy("dates")
    prev_spend = F.lag("spending").over(w)
    prev_ndev = F.lag("num_dev").over(w)
    return totals.select(
        "account_id",
        "dates",
        "spending",
        "num_dev",
        (ratio("spending", prev_spend) - 1).alias("spending_pct"),
        (ratio("num_dev", prev_ndev) - 1).alias("num_dev_pct"),
    )


def yesterday_kpis(summary: DataFrame, as_of: DataFrame) -> DataFrame:
    """One row per account with the as_of day's totals, change and segment split."""
    changes = day_over_day(summary).select(
        "account_id",
        F.col("dates").alias("as_of"),
        F.col("spending_pct").alias("spend_all_pct"),
        F.col("num_dev_pct").alias("num_dev_all_pct"),
    )
    day = as_of_summary(summary, as_of).join(changes, ["account_id", "as_of"], "left")

    def zero(c: str, t: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    core = zero("num_dev_core", "long")
    core_or = zero("num_dev_or_core", "long")
    return day.select(
        "account_id",
        "as_of",
        zero("spending", MONEY_SUM).alias("spend_all"),
        zero("num_dev", "long").alias("num_dev_all"),
        zero("price", MONEY_SUM).alias("price_all"),
        "spend_all_pct",
        "num_dev_all_pct",
        zero("price_ad", MONEY_SUM).alias("price_ad"),
        zero("price_or", MONEY_SUM).alias("price_or"),
        zero("num_dev_or", "long").alias("num_dev_or"),
        zero("num_dev_bu", "long").alias("num_dev_bu"),
        core.alias("num_dev_core"),
        core_or.alias("num_dev_or_core"),
        (core - core_or).alias("num_dev_ad_core"),
    )


def channel_pacing(month_rows: DataFrame, actuals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each planned channel and region against its plan's run rate for the elapsed days.

    Expected spend and volume are the plan's daily rates times the days elapsed; expected
    revenue is the monthly revenue target times the elapsed share of the month (the plan
    has no daily revenue rate). Pace = actual / expected, NULL when nothing is expected.
    """
    days = calendar.select(
        "account_id", F.dayofmonth("as_of").alias("elapsed_days"), "total_days"
    )
    rows = (
        month_rows.join(actuals, ["account_id", "channel_name", "region"], "left")
        .join(days, "account_id")
        .withColumn("expected_spend", F.col("spend_daily").cast("double") * F.col("elapsed_days"))
        .withColumn("expected_ndev", F.col("ndev_daily") * F.col("elapsed_days"))
        .withColumn(
            "expected_price",
            F.col("month_price").cast("double") * F.col("elapsed_days") / F.col("total_days"),
        )
    )
    return rows.select(
        "account_id",
        "channel_name",
        "region",
        F.col("elapsed_days").cast("int").alias("elapsed_days"),
        F.coalesce("spending", F.lit(0)).cast(MONEY_SUM).alias("spending"),
        "expected_spend",
        ratio(F.coalesce("spending", F.lit(0)), "expected_spend").alias("spend_pace"),
        F.coalesce("num_dev", F.lit(0)).cast("long").alias("num_dev"),
        "expected_ndev",
        ratio(F.coalesce("num_dev", F.lit(0)), "expected_ndev").alias("ndev_pace"),
        F.coalesce("price", F.lit(0)).cast(MONEY_SUM).alias("price"),
        "expected_price",
        ratio(F.coalesce("price", F.lit(0)), "expected_price").alias("price_pace"),
    )
