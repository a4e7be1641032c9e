"""Validation, ingest and versioning of the tagged export.

The export is one wide table holding several logical tables, told apart by ``category``.
Upstream systems deliver it in batches; a later batch may restate rows of an earlier one.
The *current* export keeps, for every row key, only the rows of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uapace import labels

# Row key of the export: one logical cell of one logical table.
ROW_KEY = ["account_id", "category", "dates", "channel_type", "channel_name", "region"]
MEASURES = ["spending", "num_dev", "num_rech_dev", "price"]

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _day(text: Column) -> Column:
    """``text``, which has the form ``yyyy-MM-dd``, as a date, or NULL if there is no such day.

    A cast reads this form several times faster than a date pattern does. It also knows a year 0, which isn't one.
    """
    day = text.try_cast("date")
    return F.when(day >= F.lit("0001-01-01").cast("date"), day)


def _dates_valid(category: Column, dates: Column) -> Column:
    days_elapsed = F.expr("try_cast(dates AS INT)")
    return (
        F.when(dates.isNull(), F.lit(False))
        .when(category.isin(*labels.DAY_CATEGORIES), dates.rlike(rf"^{_DAY}\z") & _day(dates).isNotNull())
        .when(
            category == "month_amount",
            dates.rlike(r"^[0-9]+\z") & days_elapsed.between(1, 31),
        )
        .when(
            category == "weekly",
            dates.rlike(rf"^{_DAY}~{_DAY}\z")
            & _day(dates.substr(1, 10)).isNotNull()
            & _day(dates.substr(12, 10)).isNotNull(),
        )
        .when(category == "now_month", dates.isin(*labels.PERIOD_LABELS))
        .otherwise(F.lit(False))
    )


def quarantine_reason(known_account: Column) -> Column:
    """The first validation rule a row breaks, or NULL for a valid row.

    Rules in order: ``bad_category`` (not exactly one of the nine categories),
    ``unknown_account`` (``known_account`` is not true), ``bad_dates`` (``dates`` missing or
    not of the form its category requires) and ``negative_measure`` (a measure below 0).
    """
    category = F.col("category")
    negative = F.lit(False)
    for m in MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    return (
        F.when(category.isNull() | ~category.isin(*labels.CATEGORIES), F.lit("bad_category"))
        .when(~F.coalesce(known_account, F.lit(False)), F.lit("unknown_account"))
        .when(~_dates_valid(category, F.col("dates")), F.lit("bad_dates"))
        .when(negative, F.lit("negative_measure"))
    )


def day_column() -> Column:
    """``dates`` of a valid row as a calendar date for the day categories, else NULL."""
    return F.when(F.col("category").isin(*labels.DAY_CATEGORIES), _day(F.col("dates")))


def flag_rows(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every export row with its ``reason`` (NULL when valid).

    Account existence is a left join on the account directory. The directory grows with the
    number of accounts, so no broadcast is forced: adaptive execution broadcasts it when its
    measured size is under the threshold and otherwise runs a sort-merge join whose skewed
    partitions (one account can hold a large share of rows) it splits.
    """
    directory = accounts.select("account_id").withColumn("_known_account", F.lit(True))
    columns = export.columns
    return (
        export.join(directory, on="account_id", how="left")
        .withColumn("reason", quarantine_reason(F.col("_known_account")))
        .select(*columns, "reason")
    )


def quarantine(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows that fail validation, repeats kept, with the first rule each breaks."""
    return flag_rows(export, accounts).filter(F.col("reason").isNotNull())


def ingest(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid rows, repeats kept, labels untouched, plus ``day`` (the typed calendar day)."""
    return (
        flag_rows(export, accounts)
        .filter(F.col("reason").isNull())
        .drop("reason")
        .withColumn("day", day_column())
    )


def ingested_table(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every export row with ``day``, its ``reason`` and a ``valid`` flag: the one pass of
    validation that the ingest and quarantine tables are both read from."""
    return (
        flag_rows(export, accounts)
        .withColumn("day", day_column())
        .withColumn("valid", F.col("reason").isNull())
    )


def valid_rows(ingested: DataFrame) -> DataFrame:
    """The ingest table (valid rows with ``day``) out of :func:`ingested_table`."""
    return ingested.filter(F.col("valid")).drop("reason", "valid")


def quarantined_rows(ingested: DataFrame) -> DataFrame:
    """The quarantine table (invalid rows with ``reason``) out of :func:`ingested_table`."""
    return ingested.filter(~F.col("valid")).drop("day", "valid")


def current(valid: DataFrame) -> DataFrame:
    """The newest version of every row key, exact repeats removed.

    For each key (NULL equal to NULL) only rows carrying the latest ``exported_at`` seen for
    the key survive; distinct rows of that version are all kept. The result does not depend
    on row or batch order, and applying a batch twice changes nothing.

    Plan: one shuffle on the row key. The newest version is a window maximum over it, and the
    repeats that are left share their key, so removing them needs no further exchange. The shuffle
    is asked for, as rows that a join has dealt out by account would otherwise stay so, and a large
    account's rows would all be sorted in one task.
    """
    versions = Window.partitionBy(*ROW_KEY)
    newest = valid.repartition(*ROW_KEY).withColumn("_newest", F.max("exported_at").over(versions))
    return newest.filter(F.col("exported_at") == F.col("_newest")).drop("_newest").dropDuplicates()


def restatements(valid: DataFrame) -> DataFrame:
    """Row keys restated by a later batch, with the change from oldest to newest version.

    Exact repeats count once. Per key: the number of distinct versions, the oldest and newest
    ``exported_at``, and newest-minus-oldest sums of spend, volume and revenue.

    Plan: one shuffle on the row key. Windows over it find the keys with two or more versions, usually
    a small share; their rows are where they belong already, so what follows needs no further exchange.
    """
    versions = Window.partitionBy(*ROW_KEY)
    cut = F.col("exported_at")
    bounds = {"_first": F.min(cut).over(versions), "_last": F.max(cut).over(versions), "_undated": F.count_if(cut.isNull()).over(versions)}
    restated = valid.withColumns(bounds).filter((F.col("_first") < F.col("_last")) | (F.col("_undated") > 0))
    sums = restated.drop(*bounds).dropDuplicates().groupBy(*ROW_KEY, "exported_at").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("spending", "num_dev", "price")]
    )

    def change(m: str) -> Column:
        return F.max_by(m, "exported_at") - F.min_by(m, "exported_at")

    return sums.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        change("spending").cast("decimal(28,2)").alias("spending_change"),
        change("num_dev").alias("num_dev_change"),
        change("price").cast("decimal(28,2)").alias("price_change"),
    ).filter(F.col("n_versions") >= 2)


def batch_audit(batches: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per delivered batch: rows received, valid rows, rows per quarantine reason, rows that
    restate a key first delivered by an earlier-cut batch, and whether the batch was empty.

    ``flagged`` holds every export row with its ``reason`` (see :func:`flag_rows`). Every
    listed batch gets a row, empty ones included. Counting is a map-side partial
    aggregation per batch; restatements compare each valid row with the earliest cut of its
    key (NULL equal to NULL), for which only keys and cuts are shuffled, once.
    """
    reason = F.col("reason")
    counts = flagged.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(reason.isNull(), 1)).alias("n_valid"),
        *[
            F.count(F.when(reason == r, 1)).alias(f"n_{r}")
            for r in ["bad_category", "unknown_account", "bad_dates", "negative_measure"]
        ],
    )
    valid = flagged.filter(reason.isNull())
    restating = (
        valid.select(*ROW_KEY, "export_id", "exported_at")
        .withColumn("_first", F.min("exported_at").over(Window.partitionBy(*ROW_KEY)))
        .filter(F.col("exported_at") > F.col("_first"))
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("n_restating"))
    )
    audited = batches.select("export_id", "account_id", "exported_at", "received_at").join(
        counts, "export_id", "left"
    ).join(restating, "export_id", "left")
    zero = ["n_rows", "n_valid", "n_bad_category", "n_unknown_account", "n_bad_dates",
            "n_negative_measure", "n_restating"]
    return audited.select(
        "export_id",
        "account_id",
        "exported_at",
        "received_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
        (F.coalesce(F.col("n_rows"), F.lit(0)) == 0).alias("is_empty"),
    )
