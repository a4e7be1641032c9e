"""The inputs every edition shares, built once per session and input folder.

The current export feeds almost every table of the daily, weekly and monthly editions; the ingest
table, every row validated, feeds those about the deliveries themselves. Each is materialised in the
shared checkpoint folder when it is first needed, so result tables start from them instead of
re-validating and re-versioning the raw batches. The forecast and the small per-account
tables are materialised the same way, so several outputs reuse one computation.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace.operators import calendar, curve, digest, export, kpis, plan, split
from uapace.session import fit_shuffles, lasting_dir, materialize
from uapace.sinks import published
from uapace.sources import read_table
from uapace.sources.schemas import SCHEMAS
from uapace.sources.tables import table_path
from uapace.streaming import current as stream
from uapace.streaming import day_totals


class SharedInputs:
    """Lazily built, shared DataFrames of one input folder."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = spark
        self.input_dir = input_dir

    # raw scans, each with its declared schema
    @cached_property
    def export(self) -> DataFrame:
        return read_table(self.spark, self.input_dir, "ua_export")

    @cached_property
    def accounts(self) -> DataFrame:
        return read_table(self.spark, self.input_dir, "ua_accounts")

    @cached_property
    def plan(self) -> DataFrame:
        return read_table(self.spark, self.input_dir, "month_plan")

    @cached_property
    def batches(self) -> DataFrame:
        return read_table(self.spark, self.input_dir, "export_batches")

    @cached_property
    def tables(self) -> str:
        """Where the ingest table, the quarantine within it, and the current export stay for other applications."""
        return lasting_dir(self.spark, self.input_dir, "tables")

    # the versioned export
    @cached_property
    def ingested(self) -> DataFrame:
        """Every export row validated once and written, partitioned by validity."""
        rows = export.ingested_table(self.export, self.accounts)
        return published.replace(rows, self.tables, "ingested_export", ["valid"])

    @cached_property
    def valid(self) -> DataFrame:
        return export.valid_rows(self.ingested)

    @cached_property
    def quarantined(self) -> DataFrame:
        return export.quarantined_rows(self.ingested)

    @cached_property
    def current(self) -> DataFrame:
        """The current export, written by category.

        Rows are validated on their way to it unless the ingest table is there already, as writing
        that table first and reading it again takes as long as all the rest.
        """
        valid = self.valid if "ingested" in vars(self) else export.ingest(self.export, self.accounts)
        return published.replace(export.current(valid), self.tables, "current_export", ["category"])

    @cached_property
    def as_of(self) -> DataFrame:
        return materialize(calendar.as_of_date(self.current), "as_of")

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.month_calendar(self.as_of)

    @cached_property
    def mode(self) -> DataFrame:
        return materialize(split.forecast_mode(self.current), "forecast_mode")

    @cached_property
    def facts(self) -> DataFrame:
        return split.daily_facts(self.current)

    @cached_property
    def summary(self) -> DataFrame:
        return materialize(kpis.day_summary(self.facts), "day_summary")

    @cached_property
    def mtd_totals(self) -> DataFrame:
        return materialize(kpis.mtd_totals(self.facts, self.as_of), "mtd_totals")

    @cached_property
    def channel_region_actuals(self) -> DataFrame:
        return materialize(
            kpis.channel_region_actuals(self.facts, self.as_of), "channel_region_actuals"
        )

    # the plan
    @cached_property
    def channels(self) -> DataFrame:
        return plan.plan_channels(self.plan)

    @cached_property
    def stored_plans(self) -> str:
        """The folder of the plan tables, each account's month published anew."""
        folder = lasting_dir(self.spark, self.input_dir, "plans")
        tables = {
            "channel_plan": self.channels,
            "revenue_targets": self.revenue_targets,
            "sentinel_problems": plan.sentinel_check(self.plan),
        }
        month = F.date_format("plan_month", "yyyyMM")
        periods = self.plan.select("account_id", month.alias("period")).distinct()
        published.publish({name: t.withColumn("period", month) for name, t in tables.items()}, periods, folder)
        return folder

    @cached_property
    def revenue_targets(self) -> DataFrame:
        return plan.revenue_targets(self.plan)

    @cached_property
    def this_month_plan(self) -> DataFrame:
        return plan.month_plan_rows(self.channels, self.as_of, months_back=0)

    @cached_property
    def target_totals(self) -> DataFrame:
        return materialize(plan.target_totals(self.this_month_plan), "target_totals")

    # forecast inputs
    @cached_property
    def training(self) -> DataFrame:
        return materialize(split.training_series(self.current, self.as_of, self.mode), "training")

    @cached_property
    def spine(self) -> DataFrame:
        return split.series_date_spine(self.training, self.as_of)

    # the month curve
    @cached_property
    def forecast_raw(self) -> DataFrame:
        """Model output, materialised for every later consumer; only changed histories are fitted anew."""
        models = curve.stored_models(curve.histories(self.spine), lasting_dir(self.spark, self.input_dir, "models"))
        return materialize(curve.model_forecasts(models, self.calendar), "forecast")

    @cached_property
    def forecasts(self) -> DataFrame:
        return curve.all_series(self.forecast_raw)

    @cached_property
    def spliced(self) -> DataFrame:
        return curve.splice_history_forecast(self.training, self.calendar, self.forecasts)

    @cached_property
    def actuals_curve(self) -> DataFrame:
        return curve.actuals_curve(self.current, self.as_of, self.mode)

    @cached_property
    def month_curve(self) -> DataFrame:
        forecast_mode = curve.total_revenue(curve.align_series(self.spliced))
        return forecast_mode.unionByName(curve.total_revenue(self.actuals_curve))

    @cached_property
    def cumulative(self) -> DataFrame:
        return materialize(curve.cumulative_curve(self.month_curve), "month_curve")

    @cached_property
    def pacing(self) -> DataFrame:
        return curve.plan_pacing(self.cumulative, self.calendar)

    @cached_property
    def revenue_rows(self) -> DataFrame:
        return split.month_revenue_rows(self.current)

    @cached_property
    def revenue_vs_target(self) -> DataFrame:
        return curve.revenue_vs_target(self.revenue_rows, self.as_of, self.revenue_targets)

    @cached_property
    def as_of_period(self) -> SharedInputs:
        """The same inputs with each account's latest ``this_month`` day in place of ``as_of``."""
        other = SharedInputs(self.spark, self.input_dir)
        day = F.col("period_as_of")
        other.current, other.mode, other.facts = self.current, self.mode, self.facts
        other.as_of = self.as_of.filter(day.isNotNull()).withColumn("as_of", day).select(self.as_of.columns)
        return other

    @cached_property
    def kpi_row(self) -> DataFrame:
        return digest.kpi_row(
            self.calendar,
            self.pacing,
            self.revenue_vs_target,
            self.mtd_totals,
            kpis.mtd_roi(self.mtd_totals),
            kpis.attainment(self.as_of, self.mtd_totals, self.target_totals),
            kpis.yesterday_kpis(self.summary, self.as_of),
            kpis.volume_mix(self.summary, self.as_of),
            self.accounts,
        )

    # the streamed export
    @cached_property
    def stream_store(self) -> str:
        """Where the stream keeps what it has received, once it has caught up with the export files."""
        store = lasting_dir(self.spark, self.input_dir, "export_stream")
        stream.receive(self.spark, f"{self.input_dir.rstrip('/')}/ua_export*.parquet", store)
        return store

    @cached_property
    def streamed(self) -> DataFrame:
        """Valid rows among all that the stream has received."""
        return export.ingest(stream.received_rows(self.spark, self.stream_store), self.accounts)

    @cached_property
    def streamed_days(self) -> DataFrame:
        """Totals of each account and day, brought up to date with the stream."""
        day_totals.update(self.spark, self.stream_store)
        return day_totals.read(self.spark, self.stream_store, self.accounts)

    @cached_property
    def actuals_mode_calendar(self) -> DataFrame:
        actuals_mode = self.mode.filter(~F.col("forecast_mode"))
        return self.calendar.join(actuals_mode, "account_id", "left_semi")


_LOCK = threading.Lock()
_SHARED: dict[str, tuple[tuple, SharedInputs]] = {}


def _delivered(spark: SparkSession, input_dir: str) -> tuple:
    """Name, size and time of every input file: differs as soon as anything new is delivered."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in SCHEMAS:
        table = path(table_path(input_dir, name))
        files = table.getFileSystem(conf)
        for pattern in (table, path(table, "*")):
            found += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in files.globStatus(pattern) or []]
    return tuple(sorted(found))


def inputs_for(spark: SparkSession, input_dir: str) -> SharedInputs:
    """The shared inputs of ``input_dir``, built anew when files have been delivered since."""
    state = (spark.sparkContext.applicationId, id(spark), _delivered(spark, input_dir))
    with _LOCK:
        known, found = _SHARED.get(input_dir.rstrip("/"), (None, None))
        if known != state:
            fit_shuffles(spark, sum(size for _, size, _ in state[-1]))
            found = SharedInputs(spark, input_dir)
            _SHARED[input_dir.rstrip("/")] = state, found
        return found
