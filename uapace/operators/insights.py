"""What an account manager asks next: the whole portfolio, why ROI moved, and which days stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import ratio, sum_or_zero, sum_where

WIDE_SUM = "decimal(38,2)"
USUAL_DAYS = 14


def portfolio_summary(as_of: DataFrame, accounts: DataFrame, totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Month-to-date spend, revenue and attainment per month, currency and product, and over all products.

    Attainment compares only accounts that have a plan. Grouping sets give both levels in one pass
    over one row per account.
    """
    rows = (
        as_of.select("account_id", "as_of", F.trunc("as_of", "month").alias("month"))
        .join(accounts.select("account_id", "currency", "product_name"), "account_id")
        .join(totals, "account_id", "left")
        .join(targets.withColumn("_planned", F.lit(True)), "account_id", "left")
    )
    planned = F.coalesce("_planned", F.lit(False))
    both = [F.col("month"), F.col("currency"), F.col("product_name")]
    summed = rows.groupingSets([both, both[:2]], *both).agg(
        (F.grouping("product_name") == 1).alias("is_total"),
        F.count("*").alias("n_accounts"),
        F.min("as_of").alias("oldest_as_of"),
        sum_or_zero("cumulate_spend").cast(WIDE_SUM).alias("spend"),
        sum_or_zero("cumulate_all_price").cast(WIDE_SUM).alias("price"),
        F.count(F.when(planned, 1)).alias("n_planned"),
        F.sum("month_spend_target").cast(WIDE_SUM).alias("month_spend_target"),
        F.sum("month_price_target").cast(WIDE_SUM).alias("month_price_target"),
        sum_where(planned, "cumulate_spend").alias("_spend"),
        sum_where(planned, "cumulate_all_price").alias("_price"),
    )
    return summed.select(
        "month",
        "currency",
        "product_name",
        "is_total",
        "n_accounts",
        "oldest_as_of",
        "spend",
        "price",
        ratio("price", "spend").alias("ROI"),
        "n_planned",
        "month_spend_target",
        "month_price_target",
        ratio("_spend", "month_spend_target").alias("spend_complete"),
        ratio("_price", "month_price_target").alias("price_complete"),
    )


def roi_change_drivers(facts: DataFrame, as_of: DataFrame) -> DataFrame:
    """Each channel and region's share in the change of paid ROI since the same days of last month.

    ``roi_effect`` comes from its own ROI, ``mix_effect`` from its share of the budget; over an account
    the total effects add up to the change.
    """
    day = F.col("as_of")
    month = F.trunc(day, "month")
    this = F.col("dates").between(month, day)
    last = (F.trunc("dates", "month") == F.add_months(month, -1)) & (F.dayofmonth("dates") <= F.dayofmonth(day))
    daily = facts.filter(F.col("channel_type") == labels.PAID).groupBy("account_id", "channel_name", "region", "dates")
    daily = daily.agg(F.sum("spending").alias("spending"), F.sum("price").alias("price"))
    rows = daily.join(as_of.select("account_id", "as_of"), "account_id").filter(this | last)
    sums = rows.groupBy("account_id", "channel_name", "region").agg(
        *[
            sum_where(period, measure).cast("decimal(28,2)").alias(f"{name}_{measure}")
            for name, period in (("last", last), ("this", this))
            for measure in ("spending", "price")
        ]
    )
    account = Window.partitionBy("account_id")
    s0, p0, s1, p1 = (F.col(x).cast("double") for x in ("last_spending", "last_price", "this_spending", "this_price"))
    t0, q0, t1 = (F.sum(x).over(account).cast("double") for x in ("last_spending", "last_price", "this_spending"))
    total = F.try_divide(p1, t1) - F.try_divide(p0, t0) - F.try_divide(q0, t0) * (F.try_divide(s1, t1) - F.try_divide(s0, t0))
    own = F.coalesce(F.try_divide(s1, t1) * (F.try_divide(p1, s1) - F.try_divide(p0, s0)), F.lit(0.0))
    return sums.withColumns({"_total": total, "_own": F.when(total.isNotNull(), own)}).select(
        *sums.columns,
        F.round(F.col("_total") - F.col("_own"), 12).alias("mix_effect"),
        F.round("_own", 12).alias("roi_effect"),
        F.round("_total", 12).alias("total_effect"),
    )


def _with_median(rows: DataFrame, name: str, values: Column, kind: str) -> DataFrame:
    """Adds the exact median of an array of ``USUAL_DAYS`` decimals.

    The two middle values are exploded into a column. As a plain expression the sorted array would be put in
    wherever the median is used, also within another one, and be sorted dozens of times a day.
    """
    rows = rows.withColumn(f"_{name}", F.explode(F.array(F.slice(F.sort_array(values), USUAL_DAYS // 2, 2))))
    two = F.col(f"_{name}")
    return rows.withColumn(name, ((two[0] + two[1]) * F.lit(0.5).cast("decimal(2,1)")).cast(kind))


def unusual_days(channel_daily: DataFrame, as_of: DataFrame) -> DataFrame:
    """Days on which a channel's spend, volume or revenue was far from its median of the 14 days before.

    Far means by more than half of that median, and more than five times the median distance from it.
    Days without rows count as 0 and are marked ``missing``.
    """
    keys = ["account_id", "channel_name"]
    first = channel_daily.groupBy(*keys).agg(F.min("dates").alias("_first")).join(as_of.select("account_id", "as_of"), "account_id")
    days = first.select(*keys, F.explode(F.sequence("_first", "as_of")).alias("dates"))
    measures = ["spending", "num_dev", "price"]
    rows = days.join(channel_daily.withColumn("_there", F.lit(True)), [*keys, "dates"], "left").select(
        *keys,
        "dates",
        F.col("_there").isNull().alias("missing"),
        *[F.coalesce(F.col(m).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")).alias(m) for m in measures],
    )
    before = Window.partitionBy(*keys).orderBy("dates").rowsBetween(-USUAL_DAYS, -1)
    rows = rows.withColumn("_days", F.collect_list(F.struct(*measures)).over(before))
    listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_days.{m}").alias("before")) for m in measures])
    rows = rows.filter(F.size("_days") == USUAL_DAYS).select(*keys, "dates", "missing", F.inline(listed))
    rows = _with_median(rows, "usual", F.col("before"), "decimal(29,3)")
    # Most days are near their median, so the spread is worked out for the others only.
    rows = rows.filter((F.col("usual") > 0) & (2 * F.abs(F.col("value") - F.col("usual")) > F.col("usual")))
    distances = F.transform("before", lambda x: F.abs(x - F.col("usual")))
    rows = _with_median(rows, "spread", distances, "decimal(30,4)")
    distance = F.abs(F.col("value") - F.col("usual"))
    return rows.filter(distance > 5 * F.col("spread")).select(*keys, "dates", "measure", "value", "usual", "spread", "missing")
