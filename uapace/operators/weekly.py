"""Weekly targets and attainment, period comparison and cohort ROI.

A weekly edition covers five Sunday-to-Saturday weeks. Each week takes the plan of the edition
month, or of the month before when most of the week lies in that earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import ratio, sum_or_zero, sum_where

MONEY_SUM = "decimal(28,2)"
TARGETS = ["week_spend", "week_ndev", "week_or_ndev", "week_ad_price"]


def weekly_targets(weeks: DataFrame, as_of: DataFrame, plan_totals: DataFrame) -> DataFrame:
    """Each edition week with the weekly plan totals of the month it takes its plan from.

    With ``m`` the first day of the as-of day's month, a week takes the month before ``m``
    when ``week_start + 3 days < m`` and ``m`` otherwise; it never takes any other month.
    """
    edition_month = as_of.select(
        "account_id", F.trunc(F.col("period_as_of"), "month").alias("_m")
    )
    chosen = weeks.join(edition_month, "account_id").withColumn(
        "plan_month",
        F.when(F.date_add(F.col("week_start"), 3) < F.col("_m"), F.add_months(F.col("_m"), -1))
        .otherwise(F.col("_m")),
    )
    return chosen.join(plan_totals, ["account_id", "plan_month"], "left").select(
        "account_id",
        "week_index",
        "week_category",
        "week_start",
        "plan_month",
        *TARGETS,
    )


def weekly_attainment(facts: DataFrame, as_of: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual spend, volume, organic volume and paid revenue of each week against target.

    Instead of a range join, every fact row computes its week index directly from the
    as-of day, so facts reach the per-account calendar only through an equi-join after a
    map-side partial aggregation to (account, day).
    """
    per_day = facts.groupBy("account_id", "dates").agg(
        sum_or_zero("spending").alias("spending"),
        sum_or_zero("num_dev").alias("num_dev"),
        sum_where(F.col("channel_type") == labels.ORGANIC, "num_dev").alias("or_ndev"),
        sum_where(F.col("channel_type") == labels.PAID, "price").alias("ad_price"),
    )
    day = F.col("period_as_of")
    week0_end = F.date_add(F.date_sub(day, 1 + F.weekday(day)), 6)
    index = F.floor(F.datediff(week0_end, F.col("dates")) / 7).cast("int")
    actuals = (
        per_day.join(as_of.filter(day.isNotNull()).select("account_id", "period_as_of"), "account_id")
        .withColumn("week_index", index)
        .filter(F.col("week_index").between(0, 4))
        .groupBy("account_id", "week_index")
        .agg(
            sum_or_zero("spending").cast(MONEY_SUM).alias("act_spend"),
            sum_or_zero("num_dev").cast("long").alias("act_ndev"),
            sum_or_zero("or_ndev").cast("long").alias("act_or_ndev"),
            sum_or_zero("ad_price").cast(MONEY_SUM).alias("act_ad_price"),
        )
    )
    joined = targets.join(actuals, ["account_id", "week_index"], "left")

    def zero(c: str, t: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    return joined.select(
        "account_id",
        "week_index",
        zero("act_spend", MONEY_SUM).alias("act_spend"),
        zero("act_ndev", "long").alias("act_ndev"),
        zero("act_or_ndev", "long").alias("act_or_ndev"),
        zero("act_ad_price", MONEY_SUM).alias("act_ad_price"),
        ratio(zero("act_spend", MONEY_SUM), "week_spend").alias("spend_complete"),
        ratio(zero("act_ndev", "long"), "week_ndev").alias("ndev_complete"),
        ratio(zero("act_or_ndev", "long"), "week_or_ndev").alias("or_ndev_complete"),
        ratio(zero("act_ad_price", MONEY_SUM), "week_ad_price").alias("ad_price_complete"),
    )


def period_comparison(period_rows: DataFrame, as_of: DataFrame) -> DataFrame:
    """This month to date against the same elapsed days of last month and last year.

    Rows are cut at the as-of day's day of month, summed per period and channel type, and
    compared with this month's sums of the same channel type. The comparison window holds at
    most three rows (one per period), so it is cheap whatever the account's size.
    """
    day = F.col("period_as_of")
    sums = (
        period_rows.filter(F.col("channel_type").isNotNull())
        .join(as_of.filter(day.isNotNull()).select("account_id", "period_as_of"), "account_id")
        .filter(F.dayofmonth(F.col("dates")) <= F.dayofmonth(day))
        .groupBy("account_id", "month_category", "channel_type")
        .agg(
            sum_or_zero("spending").cast(MONEY_SUM).alias("spending"),
            sum_or_zero("num_dev").cast("long").alias("num_dev"),
            sum_or_zero("price").cast(MONEY_SUM).alias("price"),
        )
    )
    w = Window.partitionBy("account_id", "channel_type")
    is_this = F.col("month_category") == "this_month"
    this_spend = F.max(F.when(is_this, F.col("spending"))).over(w)
    this_price = F.max(F.when(is_this, F.col("price"))).over(w)
    return sums.select(
        "account_id",
        "month_category",
        "channel_type",
        "spending",
        "num_dev",
        "price",
        F.when(~is_this, ratio(this_spend, "spending") - 1).alias("spending_vs_this"),
        F.when(~is_this, ratio(this_price, "price") - 1).alias("price_vs_this"),
    )


def cohort_roi(weekly: DataFrame) -> DataFrame:
    """Cumulative ROI and paying rate of each weekly activation cohort after 1 to 5 weeks."""
    return weekly.select(
        "account_id",
        "act_weeks",
        "channel_type",
        "spending",
        "num_dev",
        *[ratio(f"cum_price_week{n}", "spending").alias(f"roi_week{n}") for n in range(1, 6)],
        *[
            ratio(f"cum_rech_ndev_week{n}", "num_dev").alias(f"pay_rate_week{n}")
            for n in range(1, 6)
        ],
    )


def cohort_revenue_projection(weekly: DataFrame) -> DataFrame:
    """Each cohort's revenue and ROI after five weeks, from how the group's other cohorts grew.

    The growth from one week to the next is a ratio of sums over all cohorts of the account and
    channel type that have both values. The groups' sums are aggregated before they are joined back.
    """
    price = {n: F.col(f"cum_price_week{n}") for n in range(1, 6)}
    both = {n: price[n].isNotNull() & price[n + 1].isNotNull() for n in range(1, 5)}
    growth = weekly.groupBy(F.col("account_id").alias("_account"), F.col("channel_type").alias("_type")).agg(
        *[ratio(F.sum(F.when(both[n], price[n + 1])), F.sum(F.when(both[n], price[n]))).alias(f"_g{n}") for n in both]
    )
    group = F.col("account_id").eqNullSafe(F.col("_account")) & F.col("channel_type").eqNullSafe(F.col("_type"))
    known = F.coalesce(*[F.when(price[n].isNotNull(), n) for n in range(5, 0, -1)], F.lit(0))
    projected = F.lit(None).cast("double")
    for n in range(1, 6):
        value = price[n].cast("double")
        for later in range(n, 5):
            value = value * F.col(f"_g{later}")
        projected = F.when(F.col("known_weeks") == n, value).otherwise(projected)
    return weekly.join(growth, group, "left").withColumn("known_weeks", known.cast("int")).select(
        "account_id",
        "act_weeks",
        "channel_type",
        "spending",
        "known_weeks",
        F.coalesce(*[price[n] for n in range(5, 0, -1)]).alias("known_price"),
        projected.alias("projected_price"),
        ratio(projected, "spending").alias("projected_roi"),
    )


def source_reconciliation(
    totals: DataFrame, period_rows: DataFrame, facts: DataFrame, as_of: DataFrame
) -> DataFrame:
    """The month to date by channel type in the export's three versions of it, and their gap.

    ``totals`` and ``period_rows`` are the upstream totals and daily rows by period. Each source
    is summed by account, channel type and measure before they meet.
    """
    days = as_of.filter("period_as_of IS NOT NULL").select("account_id", "period_as_of")
    to_date = F.col("dates").between(F.trunc("period_as_of", "month"), F.col("period_as_of"))
    this_month = F.col("month_category") == "this_month"
    sources = {
        "total": totals.filter(this_month).join(days, "account_id"),
        "period": period_rows.filter(this_month).join(days, "account_id").filter(to_date),
        "facts": facts.join(days, "account_id").filter(to_date),
    }
    measures = ["spending", "num_dev", "price"]
    rows = None
    for name, source in sources.items():
        part = source.filter("channel_type IS NOT NULL").select(
            "account_id", "channel_type", F.lit(name).alias("_source"), *[F.col(m).cast("decimal(28,2)") for m in measures]
        )
        rows = part if rows is None else rows.unionByName(part)
    long = rows.unpivot(["account_id", "channel_type", "_source"], measures, "measure", "_value")
    sums = [F.sum(F.when(F.col("_source") == s, F.col("_value"))).cast("decimal(28,2)").alias(f"{s}_value") for s in sources]
    found = long.groupBy("account_id", "channel_type", "measure").agg(*sums)
    values = [F.col(f"{s}_value") for s in sources]
    several = sum((v.isNotNull().cast("int") for v in values), F.lit(0)) > 1
    gap = F.when(several, F.greatest(*values) - F.least(*values)).cast("decimal(28,2)")
    return found.withColumn("gap", gap)
