"""The language of each document, by a recurrent network that labels its every byte.

The network (:mod:`uapace.llm.byte_gru`) learns from a bounded sample of labelled documents. A
document's probabilities are the mean over all of its bytes, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uapace.llm.byte_gru import WINDOW, ByteTagger, windows

UNKNOWN = "und"
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language that each of its labels stands for."""

    languages: list[str]
    network: ByteTagger


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last one ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def train_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    documents: int = 1000,
    stretches: int = 2,
) -> LanguageModel:
    """Learn the values of ``lang_col`` from about ``documents`` documents of each.

    Documents are drawn by a hash of their text, and ``stretches`` places spread over the whole
    of each are read. Rows with a null language or text teach nothing.
    """
    known = docs.select(F.col(text_col).alias("_text"), F.col(lang_col).cast("string").alias("_lang"))
    known = known.filter("_text IS NOT NULL AND _lang IS NOT NULL")
    counts = dict(known.groupBy("_lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], ByteTagger(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents / counts[k]))])
    part = F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.filter(part < share[F.col("_lang")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = _texts(batch.column(0))
            places = np.linspace(0, 1, stretches, endpoint=False)[:, None]
            starts = (at[:-1] + places * (at[1:] - at[:-1])).astype(np.int64).ravel()
            rows = windows(data, starts, np.tile(at[1:], stretches))
            langs = pa.array(batch.column(1).to_pylist() * stretches, pa.string())
            yield pa.record_batch([langs, pa.array([x.tobytes() for x in rows], pa.binary())], ["lang", "bytes"])

    sample = sorted(map(tuple, drawn.mapInArrow(read, "lang string, bytes binary").collect()))
    rows = np.frombuffer(b"".join(bytes(x[1]) for x in sample), np.uint8).reshape(-1, WINDOW)
    network = ByteTagger(len(languages))
    network.train(rows, np.searchsorted(languages, [x[0] for x in sample]))
    return LanguageModel(languages, network)


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, the mean probability of that language.

    With ``whole_rows`` all columns of ``docs`` come before these two, which saves joining them by id.

    A null text, and one without any letter, is ``und`` with score 0, as is every text where the
    model knows no language. Rows that repeat an id are read each. Other columns have no influence.
    """
    rows = docs if whole_rows else docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    place, kept = (docs.columns.index(text_col), rows.columns) if whole_rows else (1, ["_id"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            network, languages = model.network, np.array([*model.languages, UNKNOWN], object)
            texts = batch.column(place)
            data, at = _texts(texts)
            sizes = np.diff(at)
            counts = -(-sizes // WINDOW)
            owner = np.repeat(np.arange(len(sizes)), counts)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            sums = np.zeros((len(sizes), network.labels))
            for k in range(0, len(owner), ROWS_AT_ONCE):
                own = owner[k : k + ROWS_AT_ONCE]
                starts = at[own] + WINDOW * nth[k : k + ROWS_AT_ONCE]
                np.add.at(sums, own, network.probabilities(windows(data, starts, at[own + 1])))
            worded = np.array([x.is_valid and any(map(str.isalpha, x.as_py())) for x in texts], bool)
            worded &= len(languages) > 1
            best = np.where(worded, sums.argmax(axis=1), len(languages) - 1)
            score = np.where(worded, np.clip(sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9), 0, 1), 0.0)
            columns = [*batch.columns[: len(kept)], pa.array(languages[best], pa.string()), pa.array(score)]
            yield pa.record_batch(columns, [*kept, "lang_pred", "score"])

    schema = StructType(rows.schema.fields[: len(kept)]).add("lang_pred", "string").add("score", "double")
    found = rows.mapInArrow(predict, schema)
    return found if whole_rows else found.withColumnRenamed("_id", id_col)
