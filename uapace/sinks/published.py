"""Tables published together, of which readers see each account's newest version.

Nothing is overwritten: a run appends its rows, and it counts only once the ``runs`` table lists
it, which is written last. Readers take, for each account and period, the newest run
that published them. Publishing an account again thus replaces its tables, also by empty
ones, and leaves other accounts and periods as they were.

Runs that nobody reads any more stay until the owner of the folder removes them; :func:`replaced` lists them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run() -> str:
    """A name for a run that sorts after those of all earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(tables: dict[str, DataFrame], periods: DataFrame, folder: str) -> None:
    """Append ``tables`` under ``folder`` for the accounts in ``periods`` (account_id, period).

    Rows with a ``period`` of their own are filed under it, all others under every period of their account.
    """
    run = new_run()
    for name, table in tables.items():
        own = ["account_id", "period"] if "period" in table.columns else ["account_id"]
        filed = table.join(periods, own).withColumn("run", F.lit(run))
        filed.write.mode("append").partitionBy("run").parquet(f"{folder}/{name}")
    periods.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{folder}/runs")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of one table that count, with their ``period``."""
    runs = spark.read.parquet(f"{folder}/runs").groupBy("account_id", "period").agg(F.max("run").alias("_run"))
    newest = runs.select(F.col("account_id").alias("_account"), F.col("period").alias("_period"), "_run")
    table = spark.read.option("mergeSchema", True).parquet(f"{folder}/{name}")
    same = (
        (F.col("account_id") == F.col("_account"))
        & F.col("period").eqNullSafe(F.col("_period"))
        & (F.col("run") == F.col("_run"))
    )
    return table.join(newest, same, "left_semi").drop("run")


def replaced(spark: SparkSession, folder: str) -> DataFrame:
    """``run``: those whose every account and period a later run has published again.

    Their folders, ``<table>/run=<run>``, may be removed once no reader that began before is left.
    """
    runs = spark.read.parquet(f"{folder}/runs")
    newest = runs.groupBy("account_id", "period").agg(F.max("run").alias("run"))
    return runs.select("run").distinct().join(newest, "run", "left_anti")


def replace(table: DataFrame, folder: str, name: str, partition_by: list[str]) -> DataFrame:
    """Write ``table`` whole as the newest version of ``name`` and read it back."""
    spark, run = table.sparkSession, new_run()
    table.write.partitionBy(*partition_by).parquet(f"{folder}/{name}/{run}")
    listed = spark.createDataFrame([(name, run)], "name string, run string")
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return spark.read.schema(table.schema).parquet(f"{folder}/{name}/{run}").select(*table.columns)


def latest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest version that :func:`replace` has written of ``name``, also by another application."""
    run = spark.read.parquet(f"{folder}/versions").filter(F.col("name") == name).agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{folder}/{name}/{run}")
