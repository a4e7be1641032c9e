"""One function per result table: ``fn(spark, input_dir) -> DataFrame``.

``input_dir`` holds the stored tables (``ua_export``, ``ua_accounts``, ``month_plan``,
``export_batches``). Every function reads those tables, or data Spark derives from them, and
returns a lazy DataFrame; nothing is collected to the driver. Shared inputs (the current
export, the calendar, the forecast) are built once per input folder, see
:mod:`uapace.plans.inputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uapace.operators import calendar, curve, digest, export, insights, kpis, plan, split, weekly
from uapace.plans import editions
from uapace.plans.inputs import inputs_for
from uapace.session import lasting_dir
from uapace.sinks import published
from uapace.sinks.export_store import ExportStore
from uapace.streaming import day_totals


# ---------------------------------------------------------------- export versions
def export_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid export rows, typed, repeats kept, with the calendar ``day``."""
    i = inputs_for(spark, input_dir)
    return i.valid


def export_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export rows failing validation, with the first rule each breaks."""
    return inputs_for(spark, input_dir).quarantined


def export_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """The newest version of every export row key, exact repeats removed."""
    return inputs_for(spark, input_dir).current


def export_incremental_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply every delivered batch in arrival order to a persistent current export.

    The store has one lasting folder for each input folder, so a later run, also of another
    application, applies only what has been delivered since. Its table equals the current
    export of all batches.
    """
    i = inputs_for(spark, input_dir)
    store = ExportStore(spark, lasting_dir(spark, input_dir, "export_store"))
    store.apply(i.batches, i.export)
    return store.table(i.accounts)


def export_batch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivered batch: rows, quarantine reasons, restating rows and emptiness."""
    i = inputs_for(spark, input_dir)
    return export.batch_audit(i.batches, i.ingested)


def export_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row keys restated by later batches, with the change between oldest and newest."""
    return export.restatements(inputs_for(spark, input_dir).valid)


# ---------------------------------------------------------------- typed splits
def daily_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed daily facts."""
    return inputs_for(spark, input_dir).facts


def weekly_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly activation cohort rows with payers and revenue."""
    return split.weekly_rows(inputs_for(spark, input_dir).current)


def same_period_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upstream same-elapsed-period totals per period label."""
    return split.same_period_rows(inputs_for(spark, input_dir).current)


def period_daily_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily rows of this month, last month and the same month last year."""
    return split.period_daily_rows(inputs_for(spark, input_dir).current)


def month_revenue_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gross revenue per period with elapsed days."""
    return split.month_revenue_rows(inputs_for(spark, input_dir).current)


def forecast_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per account: forecast the month end or take it from actuals."""
    return inputs_for(spark, input_dir).mode


def training_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily spend, paid revenue and organic revenue histories, the forecast inputs."""
    return inputs_for(spark, input_dir).training


def series_date_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training series on a gap-free daily calendar."""
    return inputs_for(spark, input_dir).spine


# ---------------------------------------------------------------- calendar
def as_of_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of day per account."""
    return inputs_for(spark, input_dir).as_of


def month_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bounds and length of each account's current month, the days left in it and its elapsed share."""
    return inputs_for(spark, input_dir).calendar.withColumnRenamed("total_days", "days_in_month")


def previous_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bounds and length of the month before the as-of month."""
    return calendar.previous_month(inputs_for(spark, input_dir).as_of)


def forecast_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days still to forecast per account."""
    return calendar.forecast_dates(inputs_for(spark, input_dir).calendar)


def trailing_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five Sunday-to-Saturday weeks of the weekly edition."""
    return calendar.trailing_weeks(inputs_for(spark, input_dir).as_of)


# ---------------------------------------------------------------- plan
def plan_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store channel plans, revenue targets and sentinel problems by account and month; returns the plans."""
    return published.read(spark, inputs_for(spark, input_dir).stored_plans, "channel_plan").drop("period")


def revenue_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gross monthly revenue target per account and month."""
    return inputs_for(spark, input_dir).revenue_targets


def plan_sentinel_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Account-months whose revenue sentinel is missing or conflicting."""
    return plan.sentinel_check(inputs_for(spark, input_dir).plan)


def target_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly plan totals and target ROIs for the as-of month."""
    return inputs_for(spark, input_dir).target_totals


def weekly_revenue_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly paid revenue target of each plan row."""
    return plan.weekly_revenue_target(inputs_for(spark, input_dir).channels)


def weekly_plan_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seven-day targets implied by each monthly plan."""
    return plan.weekly_plan_totals(inputs_for(spark, input_dir).channels)


# ---------------------------------------------------------------- KPIs
def mtd_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date spend and revenue per account."""
    return inputs_for(spark, input_dir).mtd_totals


def mtd_roi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date ROI per account."""
    return kpis.mtd_roi(inputs_for(spark, input_dir).mtd_totals)


def attainment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date attainment against plan per account."""
    i = inputs_for(spark, input_dir)
    return kpis.attainment(i.as_of, i.mtd_totals, i.target_totals)


def channel_region_actuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date actuals per channel and region."""
    return inputs_for(spark, input_dir).channel_region_actuals


def target_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each plan row of the as-of month beside its month-to-date actuals."""
    i = inputs_for(spark, input_dir)
    return kpis.target_vs_actual(i.this_month_plan, i.channel_region_actuals)


def channel_region_attainment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attainment of each planned channel and region."""
    i = inputs_for(spark, input_dir)
    return kpis.channel_region_attainment(
        kpis.target_vs_actual(i.this_month_plan, i.channel_region_actuals), i.calendar
    )


def channel_pacing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each planned channel and region against its plan's run rate for the elapsed days."""
    i = inputs_for(spark, input_dir)
    return kpis.channel_pacing(i.this_month_plan, i.channel_region_actuals, i.calendar)


def unplanned_actuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date actuals of pairs the month's plan does not list."""
    i = inputs_for(spark, input_dir)
    return kpis.unplanned_actuals(i.channel_region_actuals, i.this_month_plan)


def daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, volume and revenue per account and day."""
    i = inputs_for(spark, input_dir)
    return kpis.daily_totals(i.summary, i.as_of)


def channel_type_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, volume and revenue per account, channel type and day."""
    return kpis.channel_type_daily(inputs_for(spark, input_dir).facts)


def channel_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, volume, payers and revenue per account, channel and day."""
    return kpis.channel_daily(inputs_for(spark, input_dir).facts)


def region_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, volume and revenue per account, region and day."""
    return kpis.region_daily(inputs_for(spark, input_dir).facts)


def core_region_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of-day core-region volume split organic and paid."""
    i = inputs_for(spark, input_dir)
    return kpis.core_region_split(i.summary, i.as_of)


def volume_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Organic, partner and core-region shares of the as-of day's volume."""
    i = inputs_for(spark, input_dir)
    return kpis.volume_mix(i.summary, i.as_of)


def day_over_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Day-over-day change of total spend and volume."""
    i = inputs_for(spark, input_dir)
    return kpis.day_over_day(
        kpis.daily_totals(i.summary, i.as_of).select("account_id", "dates", "spending", "num_dev")
    )


def yesterday_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """The as-of day's headline numbers per account."""
    i = inputs_for(spark, input_dir)
    return kpis.yesterday_kpis(i.summary, i.as_of)


# ---------------------------------------------------------------- weekly and period views
def weekly_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Targets of the five edition weeks."""
    i = inputs_for(spark, input_dir)
    return weekly.weekly_targets(
        calendar.trailing_weeks(i.as_of), i.as_of, plan.weekly_plan_totals(i.channels)
    )


def weekly_attainment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Actuals of each edition week against its weekly targets."""
    i = inputs_for(spark, input_dir)
    targets = weekly.weekly_targets(
        calendar.trailing_weeks(i.as_of), i.as_of, plan.weekly_plan_totals(i.channels)
    )
    return weekly.weekly_attainment(i.facts, i.as_of, targets)


def period_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """This month to date against the same days of last month and last year."""
    i = inputs_for(spark, input_dir)
    return weekly.period_comparison(split.period_daily_rows(i.current), i.as_of)


def cohort_roi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cumulative ROI and paying rate of each weekly cohort."""
    return weekly.cohort_roi(split.weekly_rows(inputs_for(spark, input_dir).current))


# ---------------------------------------------------------------- forecast and month curve
def forecast_all_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """All three forecasts of every forecast-mode account, fitted once."""
    return inputs_for(spark, input_dir).forecasts


def forecast_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily spend forecast to month end (seasonal decomposition and random walk)."""
    return curve.one_series(inputs_for(spark, input_dir).forecasts, "spend")


def forecast_organic_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily organic revenue forecast to month end (seasonal decomposition and ARMA)."""
    return curve.one_series(inputs_for(spark, input_dir).forecasts, "or_price")


def forecast_paid_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily paid revenue forecast to month end (seasonal decomposition, seasonal ARMA)."""
    return curve.one_series(inputs_for(spark, input_dir).forecasts, "ad_price")


def forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out accuracy of the month-end models over the last seven days of history."""
    i = inputs_for(spark, input_dir)
    return curve.forecast_backtest(i.spine, i.calendar)


def clamp_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model output beside its value with negatives replaced by 0."""
    return curve.clamp_forecast(inputs_for(spark, input_dir).forecast_raw)


def splice_history_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """This month's actual history followed by the forecast, per series."""
    return inputs_for(spark, input_dir).spliced


def align_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, paid and organic revenue of the spliced month side by side."""
    return curve.align_series(inputs_for(spark, input_dir).spliced)


def actuals_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month curve from actuals for accounts without forecast training rows."""
    return inputs_for(spark, input_dir).actuals_curve


def total_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """The month curve with total daily revenue."""
    return inputs_for(spark, input_dir).month_curve


def cumulative_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """The month curve with running totals of spend and revenue."""
    return inputs_for(spark, input_dir).cumulative


def plan_pacing(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far along its projected month each account is."""
    return inputs_for(spark, input_dir).pacing


def pacing_actuals_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact pacing of actuals-mode accounts from their actual month curve."""
    i = inputs_for(spark, input_dir)
    actual = curve.cumulative_curve(curve.total_revenue(i.actuals_curve))
    return curve.plan_pacing(actual, i.actuals_mode_calendar)


def revenue_vs_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gross revenue of this month and last month against the revenue target."""
    return inputs_for(spark, input_dir).revenue_vs_target


def month_summary_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily edition's month summary row."""
    i = inputs_for(spark, input_dir)
    return curve.month_summary_daily(i.calendar, i.revenue_rows, i.revenue_targets, i.pacing)


def month_summary_two_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weekly and monthly editions' two-month summary."""
    i = inputs_for(spark, input_dir)
    return curve.month_summary_two_month(i.revenue_vs_target, i.pacing)


# ---------------------------------------------------------------- streamed current export
def export_stream_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """The current export as the stream keeps it, once every delivered row has arrived."""
    i = inputs_for(spark, input_dir)
    return export.current(i.streamed)


def stream_daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily totals per account kept by the stream."""
    return day_totals.daily_totals(inputs_for(spark, input_dir).streamed_days)


def stream_mtd_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date totals per account kept by the stream."""
    return day_totals.mtd_totals(inputs_for(spark, input_dir).streamed_days)


# ---------------------------------------------------------------- digest
def format_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """The digest's KPIs as display strings, one row per account."""
    return digest.format_kpis(inputs_for(spark, input_dir).kpi_row)


def daily_digest(spark: SparkSession, input_dir: str) -> DataFrame:
    """One summary text per account."""
    return digest.daily_digest(digest.format_kpis(inputs_for(spark, input_dir).kpi_row))


# ---------------------------------------------------------------- editions
def daily_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the daily edition and list the rows stored by account and table."""
    return editions.publish_edition(spark, input_dir, "daily")


def weekly_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the weekly edition and list the rows stored by account and table."""
    return editions.publish_edition(spark, input_dir, "weekly")


def monthly_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the monthly edition and list the rows stored by account and table."""
    return editions.publish_edition(spark, input_dir, "monthly")


def weekly_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """The label under which each account's weekly edition is filed."""
    return editions.weekly_period(inputs_for(spark, input_dir).as_of)


def period_actuals_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month curve of accounts without a forecast, from their ``this_month`` rows."""
    i = inputs_for(spark, input_dir)
    return curve.period_actuals_curve(i.current, i.as_of, i.mode)


def cohort_revenue_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each weekly cohort's projected revenue and ROI after five weeks."""
    return weekly.cohort_revenue_projection(split.weekly_rows(inputs_for(spark, input_dir).current))


def source_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """The month to date in the export's three versions of it, and their gap."""
    i = inputs_for(spark, input_dir)
    return weekly.source_reconciliation(
        split.same_period_rows(i.current), split.period_daily_rows(i.current), i.facts, i.as_of
    )


# ---------------------------------------------------------------- insights
def portfolio_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-to-date results over all accounts by currency and product, with totals by currency."""
    i = inputs_for(spark, input_dir)
    return insights.portfolio_summary(i.as_of, i.accounts, i.mtd_totals, i.target_totals)


def roi_change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much each channel and region changed its account's paid ROI since last month."""
    i = inputs_for(spark, input_dir)
    return insights.roi_change_drivers(i.facts, i.as_of)


def unusual_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days on which a channel was far from its usual level."""
    i = inputs_for(spark, input_dir)
    return insights.unusual_days(kpis.channel_daily(i.facts), i.as_of)
