"""The corpus operators applied to whole tables, each as a function of (spark, input_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    lm_score,
    packing,
    page_text,
    phrases,
    simhash,
    token_count,
    toxicity,
    warc,
)
from uapace.llm.common import fold
from uapace.session import work_dir


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer used for training sequences, from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def shared_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents without the lines that later documents repeat: line counts and a digest."""
    docs = _table(spark, input_dir, "documents")
    kept = line_dedup.drop_shared_lines(docs, line_dedup.LineIndex.of(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark passages in each document; contaminated from a twentieth of its words on."""
    found = decontaminate.benchmark_overlap(
        _table(spark, input_dir, "documents"), _table(spark, input_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, input_dir, "documents"), words=4, distance=4)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """The pages written as web archives, as read back from the files."""
    folder = work_dir(spark, "archives")
    warc.write_archives(_table(spark, input_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    found = exact_dedup.exact_duplicates(_table(spark, input_dir, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096, with the end token after each."""
    return packing.pack_documents(_table(spark, input_dir, "documents"), word_tokenizer(), end_id=1, capacity=4096)


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokens of each document under the 32k piece vocabulary, segmented by best score."""
    pieces = token_count.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_count.count_tokens(_table(spark, input_dir, "documents"), pieces)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of them."""
    docs = _table(spark, input_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.train_languages(docs.filter(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def corpus_probabilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of nine tenths of them."""
    docs = _table(spark, input_dir, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    scored = lm_score.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from three quarters of the labelled ones."""
    docs, labels = _table(spark, input_dir, "documents"), _table(spark, input_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, input_dir, "pages"), ["page_id", "url"])


def collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most often for how frequent they are."""
    return phrases.mine_phrases(_table(spark, input_dir, "documents"))
