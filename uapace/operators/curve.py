"""The month curve: actuals to date, then the forecast to month end, with running totals.

Forecast-mode accounts have one model per account and series, fitted in a pandas job and kept until
the history changes; each series is short, so the work spreads over all accounts whatever their size.
Actuals-mode accounts take their curve from the export's ``spending`` rows without a model.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import clamp_non_negative, ratio, seasonal
from uapace.session import materialize

# The fit runs in Python workers that may not have this package on their path.
cloudpickle.register_pickle_by_value(seasonal)

SERIES_COLUMNS = {"spend": "pred_spend", "ad_price": "ad_pred_price", "or_price": "or_pred_price"}
FORECAST_SCHEMA = "account_id long, series string, model string, dates date, raw_value double"
MODEL_SCHEMA = (
    "account_id long, series string, history long, model string, n_days int, adjusted array<double>, cycle array<double>,"
    " last double, mean double, ar double, ma double, variance double, log_likelihood double"
)
CURVE_COLUMNS = [
    "pred_spend",
    "ad_pred_price",
    "or_pred_price",
    "pred_price",
    "cum_spend",
    "cum_ad_price",
    "cum_or_price",
    "cum_price",
]


def histories(spine: DataFrame) -> DataFrame:
    """One row per account and series: its daily ``values`` in order, and ``history``, a hash of them.

    A row is bounded by the length of the history, not by the account's number of export rows.
    """
    days = F.array_sort(F.collect_list(F.struct("dates", "value")))
    rows = spine.groupBy("account_id", "series").agg(days.alias("days"))
    return rows.select("account_id", "series", F.xxhash64("days").alias("history"), F.col("days.value").alias("values"))


def fit_models(histories: DataFrame) -> DataFrame:
    """The fitted model of every history, see :func:`uapace.functions.seasonal.fit_series`.

    Fits take long and histories are small, so they are dealt out by the number of cores, not by size.
    """
    parts = 4 * histories.sparkSession.sparkContext.defaultParallelism
    return histories.repartition(parts, "account_id", "series").mapInPandas(seasonal.fit_models, schema=MODEL_SCHEMA)


def stored_models(histories: DataFrame, folder: str) -> DataFrame:
    """The models of ``histories``, of which only those are fitted that ``folder`` doesn't hold yet.

    ``refitted`` tells which. Models are found by their history, so several days' forecasts can be kept
    side by side and a run that is repeated fits nothing.
    """
    spark, keys = histories.sparkSession, ["account_id", "series", "history"]
    spark.createDataFrame([], MODEL_SCHEMA).write.mode("ignore").parquet(folder)
    histories = materialize(histories, "histories")
    before = spark.read.schema(MODEL_SCHEMA).parquet(folder).select(keys).distinct()
    new = materialize(histories.join(before, keys, "left_anti"), "changed_histories")
    fit_models(new).write.mode("append").parquet(folder)
    stored = spark.read.schema(MODEL_SCHEMA).parquet(folder).join(histories.select(keys), keys, "left_semi")
    refitted = new.select(*keys, F.lit(True).alias("refitted"))
    return stored.dropDuplicates(keys).join(refitted, keys, "left").withColumn("refitted", F.col("refitted").isNotNull())


def model_forecasts(models: DataFrame, calendar: DataFrame) -> DataFrame:
    """Raw model output for every day after ``as_of`` through ``month_end`` of every account and series."""
    months = calendar.select("account_id", "as_of", "month_end")
    return models.join(months, "account_id").mapInPandas(seasonal.forecast_months, schema=FORECAST_SCHEMA)


def forecast_backtest(spine: DataFrame, calendar: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Held-out accuracy of the month-end models per account and series.

    Each series is cut ``holdout_days`` before its account's ``as_of``, fitted on what is
    left exactly as the month-end forecast is, and its clamped forecast of the held-out days
    is compared with the actual (gap-free) values: mean absolute error, weighted absolute
    percentage error (total absolute error over total actual) and mean error (bias).
    """
    cut = calendar.select(
        "account_id",
        F.date_sub("as_of", holdout_days).alias("as_of"),
        F.col("as_of").alias("month_end"),
    )
    history = spine.join(cut.select("account_id", F.col("as_of").alias("_cut")), "account_id")
    history = history.filter(F.col("dates") <= F.col("_cut")).drop("_cut")
    predicted = all_series(model_forecasts(fit_models(histories(history)), cut))
    actual = spine.select("account_id", "series", "dates", F.col("value").alias("actual"))
    scored = predicted.join(actual, ["account_id", "series", "dates"])
    error = F.col("value") - F.col("actual")
    return scored.groupBy("account_id", "series", "model").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg(F.abs(error)).alias("mae"),
        ratio(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("wape"),
        F.avg(error).alias("bias"),
    )


def clamp_forecast(raw: DataFrame) -> DataFrame:
    """Model output beside its clamped value: negatives become 0, NULL and NaN become NULL."""
    return raw.select(
        "account_id",
        "series",
        "dates",
        F.when(~F.isnan("raw_value"), F.col("raw_value")).alias("raw_value"),
        clamp_non_negative("raw_value").alias("value"),
    )


def all_series(raw: DataFrame) -> DataFrame:
    """Clamped forecasts in long form with the model that produced them."""
    return raw.select(
        "account_id", "series", "dates", clamp_non_negative("raw_value").alias("value"), "model"
    )


def one_series(forecasts: DataFrame, series: str) -> DataFrame:
    """The forecast of one series, its value named as on the month curve."""
    return forecasts.filter(F.col("series") == series).select(
        "account_id", "dates", F.col("value").alias(SERIES_COLUMNS[series]), "model"
    )


def splice_history_forecast(
    training: DataFrame, calendar: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """This month's actual history followed by the forecast to month end, per series."""
    history = (
        training.join(calendar.select("account_id", "as_of", "month_start"), "account_id")
        .filter((F.col("dates") >= F.col("month_start")) & (F.col("dates") <= F.col("as_of")))
        .select("account_id", "series", "dates", "value", F.lit(False).alias("is_forecast"))
    )
    future = forecasts.select(
        "account_id", "series", "dates", "value", F.lit(True).alias("is_forecast")
    )
    return history.unionByName(future)


def align_series(spliced: DataFrame) -> DataFrame:
    """Spend, paid and organic revenue side by side for each day of the spend series.

    A single aggregation pivots the three series (at most one row each per day); days that
    only a revenue series has are dropped.
    """
    pivoted = spliced.groupBy("account_id", "dates").agg(
        F.max(F.when(F.col("series") == "spend", F.lit(True))).alias("_has_spend"),
        *[
            F.max(F.when(F.col("series") == s, F.col("value"))).alias(c)
            for s, c in SERIES_COLUMNS.items()
        ],
    )
    return pivoted.filter(F.col("_has_spend")).select(
        "account_id", "dates", *SERIES_COLUMNS.values()
    )


def actuals_curve(current: DataFrame, as_of: DataFrame, mode: DataFrame) -> DataFrame:
    """Month curve of actuals-mode accounts from their ``spending`` rows of this month."""
    paid = F.col("channel_type") == labels.PAID
    organic = F.col("channel_type") == labels.ORGANIC
    accounts = as_of.join(mode.filter(~F.col("forecast_mode")), "account_id", "left_semi")
    return (
        current.filter(F.col("category") == "spending")
        .join(accounts.select("account_id", "as_of"), "account_id")
        .filter((F.col("day") >= F.trunc(F.col("as_of"), "month")) & (F.col("day") <= F.col("as_of")))
        .groupBy("account_id", F.col("day").alias("dates"))
        .agg(
            F.max(paid).alias("_has_paid"),
            F.sum(F.when(paid, F.col("spending"))).cast("double").alias("pred_spend"),
            F.sum(F.when(paid, F.col("price"))).cast("double").alias("ad_pred_price"),
            F.sum(F.when(organic, F.col("price"))).cast("double").alias("or_pred_price"),
        )
        .filter(F.col("_has_paid"))
        .drop("_has_paid")
    )


def period_actuals_curve(current: DataFrame, as_of: DataFrame, mode: DataFrame) -> DataFrame:
    """Month curve of accounts without a forecast, with running totals, from ``this_month`` rows.

    Days without any paid row are left out. The month is that of ``period_as_of``.
    """
    paid, organic = F.col("channel_type") == labels.PAID, F.col("channel_type") == labels.ORGANIC
    accounts = as_of.join(mode.filter(~F.col("forecast_mode")), "account_id", "left_semi")
    days = (
        current.filter(F.col("category") == "this_month")
        .join(accounts.select("account_id", F.trunc("period_as_of", "month").alias("_month")), "account_id")
        .filter(F.trunc("day", "month") == F.col("_month"))
        .groupBy("account_id", F.col("day").alias("dates"))
        .agg(
            F.max(paid).alias("_has_paid"),
            F.sum(F.when(paid, F.col("spending"))).cast("double").alias("pred_spend"),
            F.sum(F.when(paid, F.col("price"))).cast("double").alias("ad_pred_price"),
            F.sum(F.when(organic, F.col("price"))).cast("double").alias("or_pred_price"),
        )
    )
    return cumulative_curve(total_revenue(days.filter("_has_paid")))


def total_revenue(curve: DataFrame) -> DataFrame:
    """Adds ``pred_price`` = paid + organic revenue (NULL when either is NULL)."""
    return curve.withColumn("pred_price", F.col("ad_pred_price") + F.col("or_pred_price"))


def cumulative_curve(curve: DataFrame) -> DataFrame:
    """Running totals from the month's first day; a NULL value leaves its own total NULL.

    The window holds one account's month (at most 31 rows).
    """
    w = (
        Window.partitionBy("account_id")
        .orderBy("dates")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {
        "cum_spend": "pred_spend",
        "cum_ad_price": "ad_pred_price",
        "cum_or_price": "or_pred_price",
        "cum_price": "pred_price",
    }
    return curve.select(
        "account_id",
        "dates",
        "pred_spend",
        "ad_pred_price",
        "or_pred_price",
        "pred_price",
        *[
            F.when(F.col(v).isNotNull(), F.sum(v).over(w)).alias(c)
            for c, v in running.items()
        ],
    )


def plan_pacing(curve: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cumulative spend and revenue at ``as_of`` over the month-end totals, per account."""
    cal = calendar.select("account_id", "as_of", "month_end")
    ends = (
        curve.join(cal, "account_id")
        .groupBy("account_id")
        .agg(
            F.max(F.when(F.col("dates") == F.col("as_of"), F.col("cum_spend"))).alias("s_now"),
            F.max(F.when(F.col("dates") == F.col("month_end"), F.col("cum_spend"))).alias("s_end"),
            F.max(F.when(F.col("dates") == F.col("as_of"), F.col("cum_price"))).alias("p_now"),
            F.max(F.when(F.col("dates") == F.col("month_end"), F.col("cum_price"))).alias("p_end"),
        )
    )
    paced = cal.join(ends, "account_id", "left").select(
        "account_id",
        "as_of",
        ratio("s_now", "s_end").alias("plan_spend_complete"),
        ratio("p_now", "p_end").alias("plan_price_complete"),
    )
    return paced.withColumn(
        "plan_ROI_complete", ratio("plan_price_complete", "plan_spend_complete")
    )


def revenue_vs_target(revenue_rows: DataFrame, as_of: DataFrame, targets: DataFrame) -> DataFrame:
    """Gross revenue of this month and last month against the plan's revenue target."""
    month = F.trunc(F.col("as_of"), "month")
    rows = (
        revenue_rows.filter(F.col("month_category").isin("this_month", "last_month"))
        .join(as_of.select("account_id", "as_of"), "account_id")
        .withColumn(
            "plan_month",
            F.when(F.col("month_category") == "this_month", month).otherwise(F.add_months(month, -1)),
        )
    )
    return rows.join(targets, ["account_id", "plan_month"], "left").select(
        "account_id",
        "month_category",
        "plan_month",
        "now_days",
        "month_price",
        "amount_target",
        ratio("month_price", "amount_target").alias("month_amount_complete"),
    )


def month_summary_daily(
    calendar: DataFrame, revenue_rows: DataFrame, targets: DataFrame, pacing: DataFrame
) -> DataFrame:
    """The daily edition's month summary row per account.

    Gross revenue to date, payers and elapsed days come from the account's ``this_month``
    revenue row (one output row per such row, NULLs when there is none); the target is the
    plan's revenue target of the as-of month, also for accounts without such a row; pacing comes from the month curve.
    """
    this_month = (
        revenue_rows.filter(F.col("month_category") == "this_month")
        .select("account_id", "now_days", "num_rech_dev", F.col("month_price").alias("price"))
    )
    return (
        calendar.select("account_id", "as_of", "total_days", F.col("month_start").alias("plan_month"))
        .join(targets, ["account_id", "plan_month"], "left")
        .join(this_month, "account_id", "left")
        .join(pacing.drop("as_of"), "account_id", "left")
        .select(
            "account_id",
            F.col("as_of").alias("dates"),
            "now_days",
            "num_rech_dev",
            "price",
            "amount_target",
            F.col("total_days").cast("int").alias("total_days"),
            "plan_spend_complete",
            "plan_price_complete",
            "plan_ROI_complete",
            ratio("price", "amount_target").alias("month_amount_complete"),
        )
    )


def month_summary_two_month(revenue: DataFrame, pacing: DataFrame) -> DataFrame:
    """The weekly and monthly editions' summary: this and last month, pacing on this month."""
    this_month = F.col("month_category") == "this_month"
    return revenue.join(pacing.drop("as_of"), "account_id", "left").select(
        "account_id",
        "month_category",
        F.dayofmonth(F.last_day(F.col("plan_month"))).cast("int").alias("total_days"),
        "now_days",
        "month_price",
        "amount_target",
        *[
            F.when(this_month, F.col(c)).alias(c)
            for c in ["plan_spend_complete", "plan_price_complete", "plan_ROI_complete"]
        ],
    )
