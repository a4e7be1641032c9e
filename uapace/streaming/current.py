"""Keep the current export up to date from a stream.

Export rows arrive as an unbounded stream, in any order and possibly days late. Spark's own Parquet
sink appends each of them once to one table, valid or not. Rows are judged when that table is read,
so those of an account that joins the directory later count from then on. Every result is a fold by
:func:`uapace.operators.export.current`: the newest version of each row key wins and exact repeats
count once, whatever the order of arrival.

Progress lives in the checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uapace.sources.schemas import EXPORT_SCHEMA

NO_AGE_LIMIT = "1000000d"  # reaches back beyond any file's time
# Rows are kept with the file that brought them, and its time, which tells its versions apart.
VERSION = {"source_file": "file_path", "source_time": "file_modification_time"}
RECEIVED_SCHEMA = T.StructType(
    [*EXPORT_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("source_time", T.TimestampType())]
)


def _with_version(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.col(f"_metadata.{own}").alias(name) for name, own in VERSION.items()])


def receive(spark: SparkSession, location: str, store: str, max_files: int | None = None) -> None:
    """Take in every export row that is new at ``location``, a folder or a glob, then stop.

    Files count however old they are when they arrive. A file source reads no path twice, so
    files that were rewritten since are copied and come in through a second source.
    """
    spark.createDataFrame([], RECEIVED_SCHEMA).write.mode("ignore").parquet(f"{store}/rewritten/none")
    known = received(spark, store).groupBy("source_file").agg(F.max("source_time").alias("_time"))
    delivered = _with_version(spark.read.schema(EXPORT_SCHEMA).parquet(location))
    now = delivered.select(*VERSION).distinct()
    rewritten = [r[0] for r in now.join(known, "source_file").filter("source_time > _time").select("source_file").collect()]
    if rewritten:
        some = spark.read.schema(EXPORT_SCHEMA).parquet(location).filter(F.col("_metadata.file_path").isin(rewritten))
        _with_version(some).write.parquet(f"{store}/rewritten/{uuid.uuid4().hex}")

    reader = spark.readStream.option("maxFileAge", NO_AGE_LIMIT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    first = _with_version(reader.schema(EXPORT_SCHEMA).parquet(location))
    again = reader.schema(RECEIVED_SCHEMA).parquet(f"{store}/rewritten/*")
    (
        first.unionByName(again)
        .writeStream.format("parquet")
        .option("path", f"{store}/received")
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def received(spark: SparkSession, store: str) -> DataFrame:
    """Every row ever received, with the version of the file that brought it."""
    spark.createDataFrame([], RECEIVED_SCHEMA).write.mode("ignore").parquet(f"{store}/received")
    return spark.read.schema(RECEIVED_SCHEMA).parquet(f"{store}/received")


def newest_files(spark: SparkSession, store: str) -> DataFrame:
    """``source_file`` and ``source_time``: the newest version of each file received."""
    return received(spark, store).groupBy("source_file").agg(F.max("source_time").alias("source_time"))


def received_rows(spark: SparkSession, store: str) -> DataFrame:
    """Every export row received so far, of rewritten files only the newest version's."""
    return received(spark, store).join(newest_files(spark, store), list(VERSION), "left_semi").drop(*VERSION)
