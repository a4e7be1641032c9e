"""Scans of the stored tables and of delivered export files."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from uapace.sources.schemas import EXPORT_SCHEMA, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# How delivered CSV files are written. Nothing between two commas is null, and "" is an empty text;
# the reader tells them apart by a mark that stands for null and can't occur in a text file.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}
_READ_CSV = CSV_FORMAT | {"mode": "FAILFAST", "multiLine": True, "nullValue": "\x00", "emptyValue": ""}


def _path(uri: str) -> str:
    """A file's path as readers take it; Spark gives it encoded, with one slash or three."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def _files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files in ``paths`` by the columns that their first line names, found in one job for all."""
    lines = spark.read.text(list(paths))
    own = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    placed = own.filter("start = 0").withColumn("place", F.monotonically_increasing_id())
    first = placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    headers = {_path(file): header for file, header in first.collect()}
    for file in sorted(map(_path, lines.inputFiles())):
        found.setdefault(tuple(next(csv.reader([headers.get(file, "")]), [])), []).append(file)
    return found


def read_csv_by_header(spark: SparkSession, paths: Sequence[str], declared: StructType) -> DataFrame:
    """CSV files, or folders of files, each with a header of one line, as the columns of ``declared``.

    Columns are matched by name, in whatever order a file has them; others are left out. A missing
    column raises here, an unreadable value when the rows are read; both errors name the file.
    """
    known = {f.name: f for f in declared.fields}
    by_header = _files_by_header(spark, paths)
    for names, files in by_header.items():
        if missing := [n for n in declared.names if n not in names]:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
    parts = []
    for names, files in by_header.items():
        schema = StructType([known.get(n, StructField(n, StringType())) for n in names])
        rows = spark.read.schema(schema).options(**_READ_CSV, enforceSchema=False).csv(files)
        parts.append(rows.select([f"`{n}`" for n in declared.names]))
    return reduce(DataFrame.unionByName, parts)


def read_export_files(
    spark: SparkSession, paths: Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Read delivered export files (CSV with a header, or Parquet) with the export schema.

    CSV columns are matched by their header (:func:`read_csv_by_header`). A file that does not fit
    the schema fails the job; a missing path raises at planning time. Nothing is turned into an
    empty table.
    """
    if not paths:
        raise ValueError("no export files given")
    if file_format == "csv":
        return read_csv_by_header(spark, paths, EXPORT_SCHEMA)
    if file_format == "parquet":
        return spark.read.schema(EXPORT_SCHEMA).parquet(*paths)
    raise ValueError(f"unsupported export file format: {file_format!r}")
