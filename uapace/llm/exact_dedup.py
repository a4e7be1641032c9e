"""Exact deduplication whose work does not depend on how many copies a text has.

Equal texts are combined twice: within each task (map-side aggregation) and between the tasks.
Both times rows are grouped by the digest *and* the whole text, so a digest shared by different
texts never merges them. A task hands on one row per text, with its smallest id and its number of
rows. That is the only time that texts are shuffled; from then on their digests stand for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uapace.session import materialize


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")


def sha256(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """For every row of ``docs``: its group of equal texts and whether it is the one to keep.

    Returns ``id_col``, ``keep_id`` (smallest id of the group), ``group_size`` (rows in it),
    ``kept`` and ``digest``. Other columns of ``docs`` are ignored, whatever their names.

    Null texts equal empty ones. Rows that repeat an id count each and share its fate. Null
    ids come after all others: they are kept only where no row of the group has an id.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    rows = rows.withColumn("_digest", digest(F.col("_text")))
    texts = rows.groupBy("_digest", "_text").agg(F.min("_id").alias("_keep"), F.count("*").alias("_size"))
    groups = materialize(
        texts.groupBy("_digest").agg(
            F.min("_keep").alias("keep_id"),
            F.sum("_size").alias("group_size"),
            F.count("*").alias("_texts"),
        ),
        "exact_groups",
    )
    members = rows.select("_id", "_digest").join(groups.filter("_texts = 1"), "_digest")
    several = groups.filter("_texts > 1").select("_digest")
    if not several.isEmpty():
        # Different texts under one digest: their rows are matched by the text itself.
        shared = rows.join(several, "_digest", "left_semi")
        own = shared.groupBy("_digest", "_text").agg(
            F.min("_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        matched = shared.join(own, ["_digest", "_text"]).drop("_text")
        members = members.drop("_texts").unionByName(matched)
    return members.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_digest").alias("digest"),
    )
