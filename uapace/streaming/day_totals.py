"""Totals of each account and day, kept beside the streamed export and corrected when rows are restated.

A day is summed again only when a new or rewritten file holds rows of it. Its new sums take the place
of the old ones, so what was restated or withdrawn no longer counts, and reading the totals does not
touch the rows received. Nothing is overwritten: each update appends its days, and counts once
the list of counted files names it, which is written last.

Days are summed for every account, known or not; readers leave out those that the directory lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace import labels
from uapace.functions import sum_or_zero, sum_where
from uapace.operators import export
from uapace.session import materialize
from uapace.sinks.published import new_run
from uapace.streaming import current

MONEY_SUM = "decimal(28,2)"
COUNTED = "source_file string, source_time timestamp, run string"
SUMS = {
    "spending": MONEY_SUM,
    "num_dev": "bigint",
    "price": MONEY_SUM,
    "price_ad": MONEY_SUM,
    "price_or": MONEY_SUM,
    "spend_ad": MONEY_SUM,
}
STORED = "account_id bigint, dates date, n_rows bigint, " + ", ".join(f"{k} {v}" for k, v in SUMS.items()) + ", run string"


def _table(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    path = f"{store}/{name}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _sums(rows: DataFrame) -> DataFrame:
    """Sums per account and day of the current export of valid ``daily`` rows."""
    paid, organic = (F.col("channel_type") == x for x in (labels.PAID, labels.ORGANIC))
    sums = {
        "spending": sum_or_zero("spending"),
        "num_dev": sum_or_zero("num_dev"),
        "price": sum_or_zero("price"),
        "price_ad": sum_where(paid, F.col("price")),
        "price_or": sum_where(organic, F.col("price")),
        "spend_ad": sum_where(paid, F.col("spending")),
    }
    return export.current(rows).groupBy("account_id", F.col("day").alias("dates")).agg(
        F.count("*").alias("n_rows"), *[sums[name].cast(kind).alias(name) for name, kind in SUMS.items()]
    )


def update(spark: SparkSession, store: str) -> None:
    """Bring the totals in ``store`` up to date with the rows that the stream has received there."""
    counted = _table(spark, store, "counted_files", COUNTED)
    days = _table(spark, store, "day_totals", STORED)
    files = current.newest_files(spark, store).join(counted, list(current.VERSION), "left_anti")
    files = materialize(files, "uncounted_files")
    if files.isEmpty():
        return
    # Every version of these files: what an older one held may be gone.
    daily = F.col("category") == "daily"
    brought = current.received(spark, store).filter(daily).join(files.select("source_file"), "source_file", "left_semi")
    touched = brought.select("account_id", "dates").distinct()
    touched = materialize(touched.filter("account_id IS NOT NULL AND dates IS NOT NULL"), "touched_days")
    rows = current.received_rows(spark, store).filter(daily).join(touched, ["account_id", "dates"], "left_semi")
    valid = rows.filter(export.quarantine_reason(F.lit(True)).isNull()).withColumn("day", export.day_column())
    # A day whose rows are all gone is stored too, without rows.
    cells = touched.select("account_id", F.try_to_date("dates", "yyyy-MM-dd").alias("dates")).filter("dates IS NOT NULL").distinct()
    run = F.lit(new_run())
    found = cells.join(_sums(valid), ["account_id", "dates"], "left").fillna(0, ["n_rows"])
    found.withColumn("run", run).select(*days.columns).write.mode("append").parquet(f"{store}/day_totals")
    files.withColumn("run", run).coalesce(1).write.mode("append").parquet(f"{store}/counted_files")


def read(spark: SparkSession, store: str, accounts: DataFrame) -> DataFrame:
    """The newest sums of every account and day that has rows, for the accounts in the directory."""
    runs = _table(spark, store, "counted_files", COUNTED).select("run").distinct()
    days = _table(spark, store, "day_totals", STORED).join(runs, "run", "left_semi")
    newest = days.groupBy("account_id", "dates").agg(F.max_by(F.struct("n_rows", *SUMS), "run").alias("_sums"))
    newest = newest.select("account_id", "dates", "_sums.*").filter("n_rows > 0").drop("n_rows")
    return newest.join(accounts.select("account_id"), "account_id", "left_semi")


def daily_totals(days: DataFrame) -> DataFrame:
    """Spend, volume and revenue per account and day."""
    return days.select("account_id", "dates", "spending", "num_dev", "price")


def mtd_totals(days: DataFrame) -> DataFrame:
    """Month-to-date totals per account as of its latest day."""
    as_of = days.groupBy("account_id").agg(F.max("dates").alias("as_of"))
    names = {
        "price": "cumulate_all_price",
        "price_ad": "cumulate_ad_price",
        "price_or": "cumulate_or_price",
        "spend_ad": "cumulate_spend",
    }
    return (
        days.join(as_of, "account_id")
        .filter(F.col("dates") >= F.trunc("as_of", "month"))
        .groupBy("account_id", "as_of")
        .agg(*[sum_or_zero(own).cast(MONEY_SUM).alias(name) for own, name in names.items()])
    )
