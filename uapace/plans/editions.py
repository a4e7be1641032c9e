"""The daily, weekly and monthly editions: named tables that are published together.

Each edition covers every account of the input folder at once. The weekly and monthly ones look
at each account as of its latest ``this_month`` day, which need not be the daily edition's day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace.operators import calendar, curve, digest, kpis, plan, split, weekly
from uapace.plans.inputs import SharedInputs, inputs_for
from uapace.session import lasting_dir, materialize
from uapace.sinks import published


def weekly_period(as_of: DataFrame) -> DataFrame:
    """``yyyyMMdd-yyyyMMdd``: first and last day of each account's latest week."""
    latest = calendar.trailing_weeks(as_of).filter(F.col("week_index") == 0)
    ends = [F.date_format(c, "yyyyMMdd") for c in ("week_start", "week_end")]
    return latest.select("account_id", F.concat_ws("-", *ends).alias("period"))


def monthly_period(as_of: DataFrame, mode: DataFrame) -> DataFrame:
    """The month, marked incomplete (不完整) while it is forecast and complete (整月) otherwise."""
    month = F.date_format("period_as_of", "yyyy年MM月")
    ending = F.when(F.col("forecast_mode"), "不完整").otherwise("整月")
    return as_of.join(mode, "account_id").select("account_id", F.concat(month, ending).alias("period"))


def _month_curve(i: SharedInputs) -> DataFrame:
    """The forecast month where there is one, else the month's actual days."""
    forecast = i.cumulative.join(i.mode.filter("forecast_mode"), "account_id", "left_semi")
    return forecast.unionByName(curve.period_actuals_curve(i.current, i.as_of, i.mode))


def _channel_plan(i: SharedInputs) -> DataFrame:
    """The month's channel plan with its weekly paid revenue target in place of the weekly ROI."""
    target = F.col("spend_daily").cast("double") * 7 * F.col("week_ROI")
    return i.this_month_plan.withColumn("week_ad_price", target).drop("week_ROI")


def daily_edition(i: SharedInputs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Periods and tables: month summary, facts, cohorts, month curve, plan, digest."""
    periods = i.as_of.select("account_id", F.date_format("as_of", "yyyyMMdd").alias("period"))
    summary = curve.month_summary_daily(i.calendar, i.revenue_rows, i.revenue_targets, i.pacing)
    return periods, {
        "month_summary_daily": summary,
        "daily_facts": i.facts,
        "weekly_rows": split.weekly_rows(i.current, with_revenue=False),
        "cumulative_curve": i.cumulative,
        "target_vs_actual": kpis.target_vs_actual(i.this_month_plan, i.channel_region_actuals),
        "daily_digest": digest.daily_digest(digest.format_kpis(i.kpi_row)),
    }


def monthly_edition(i: SharedInputs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Periods and tables: two-month summary, period views, month curve and plan."""
    i = i.as_of_period
    months = _month_curve(i)
    summary = curve.month_summary_two_month(i.revenue_vs_target, curve.plan_pacing(months, i.calendar))
    this_month = F.col("month_category") == "this_month"
    return monthly_period(i.as_of, i.mode), {
        "month_summary": summary.withColumn("amount_target", F.when(this_month, F.col("amount_target"))),
        "same_period_rows": split.same_period_rows(i.current),
        "period_daily_rows": split.period_daily_rows(i.current),
        "month_curve": months,
        "channel_plan": _channel_plan(i),
    }


def weekly_edition(i: SharedInputs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The monthly edition's tables, last month's target included, with weekly targets and cohorts."""
    _, tables = monthly_edition(i)
    i = i.as_of_period
    pacing = curve.plan_pacing(tables["month_curve"], i.calendar)
    weeks = calendar.trailing_weeks(i.as_of)
    return weekly_period(i.as_of), tables | {
        "month_summary": curve.month_summary_two_month(i.revenue_vs_target, pacing),
        "weekly_targets": weekly.weekly_targets(weeks, i.as_of, plan.weekly_plan_totals(i.channels)),
        "weekly_rows": split.weekly_rows(i.current),
    }


EDITIONS = {"daily": daily_edition, "weekly": weekly_edition, "monthly": monthly_edition}


def publish_edition(spark: SparkSession, input_dir: str, kind: str, out_dir: str | None = None) -> DataFrame:
    """Publish an edition of every account and list what is stored: rows by account and table."""
    i = inputs_for(spark, input_dir)
    folder = f"{(out_dir or lasting_dir(spark, input_dir, 'editions')).rstrip('/')}/{kind}"
    periods, tables = EDITIONS[kind](i)
    periods = materialize(i.mode.select("account_id").join(periods, "account_id", "left"), "periods")
    published.publish(tables, periods, folder)
    stored = [
        published.read(spark, folder, name).groupBy("account_id", "period").count().withColumn("table_name", F.lit(name))
        for name in tables
    ]
    counts = reduce(DataFrame.unionByName, stored).withColumnRenamed("account_id", "_account").withColumnRenamed("period", "_period")
    listed = periods.withColumn("_name", F.explode(F.array(*map(F.lit, tables))))
    same = (F.col("account_id") == F.col("_account")) & F.col("period").eqNullSafe(F.col("_period"))
    return listed.join(counts, same & (F.col("_name") == F.col("table_name")), "left").select(
        "account_id", "period", F.col("_name").alias("table_name"), F.coalesce("count", F.lit(0)).alias("n_rows")
    )
