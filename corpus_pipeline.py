"""From raw documents to packed training sequences.

``STAGES`` are applied in order, each to what the one before kept. All but the last return the
columns of ``documents``; the last returns the place of every remaining token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace.llm import queries
from uapace.llm.decontaminate import benchmark_overlap, contaminated
from uapace.llm.exact_dedup import exact_duplicates
from uapace.llm.language_id import UNKNOWN, predict_languages, train_languages
from uapace.llm.packing import pack_documents
from uapace.llm.simhash import near_duplicates
from uapace.session import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids; documents without an id stay."""
    return docs.join(materialize(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a language get the predicted one.

    Documents without an id stay as they are.
    """
    found = predict_languages(docs, train_languages(docs), whole_rows=True)
    known = found.filter(F.col("doc_id").isNull() | (F.col("lang_pred") != UNKNOWN))
    predicted = F.when(F.col("doc_id").isNotNull(), F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return _without(docs, exact_duplicates(docs).filter("NOT kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, near_duplicates(docs, words=4, distance=4).filter("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, benchmark_overlap(docs, benchmark).filter(contaminated()))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens, placed in sequences of 4096."""
    return pack_documents(docs, queries.word_tokenizer(), end_id=1, capacity=4096)


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as a table and read by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
