"""Documents packed into training sequences of a fixed number of tokens.

The histogram of lengths is all that leaves the cluster. The plan made from it
(:mod:`uapace.llm.pattern_plan`) says for each length which of its documents, counted through,
go to which sequences, so each document finds its place from its length and its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uapace.llm.common import once_a_worker, send
from uapace.llm.pattern_plan import pack_lengths
from uapace.llm.tokens import TextEncoder
from uapace.session import materialize

NUMBERED_AT_ONCE = 1_000_000  # pieces of which one task counts through the lengths


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``_id``, ``piece``, ``start`` (tokens before it), ``length`` and ``ids_crc32``
    (over the ids as little-endian unsigned 32-bit numbers).
    """
    sent = send(docs.sparkSession, tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_a_worker(sent, TextEncoder)
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    parts.append((k, at // 4, len(part) // 4, zlib.crc32(part)))
            numbers = np.array(parts, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32))]
            columns += [pa.array(numbers[:, k]) for k in (1, 2, 3)]
            yield pa.record_batch(columns, ["_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``_rank``, which counts through the pieces of each length from 0.

    Numbers are given within parts of bounded size and moved up by what earlier parts hold, so
    a length that many pieces have is no single task's work.
    """
    parts = 1 + total // NUMBERED_AT_ONCE
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("_id", "piece"), F.lit(parts)).cast("int"))
    own = Window.partitionBy("_part", "length").orderBy("_id", "piece", "start", "ids_crc32")
    dealt = dealt.withColumn("_rank", F.row_number().over(own) - 1)
    if parts == 1:
        return dealt
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("_part", "length").count()
    counts = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    return dealt.join(counts, ["_part", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))


def _slots(plan: list[tuple[int, tuple]]) -> np.ndarray:
    """Rows of length, first rank, first sequence, documents a sequence, and offset; sorted."""
    rows, used, sequence = [], {}, 0
    for many, inside in plan:
        offset = 0
        for length, each in inside:
            rows.append((length, used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + many * each
            offset += length * each
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` to the columns of :func:`token_pieces`. Only documents
    longer than a sequence are cut. Null and empty texts consist of the end token. Rows that
    repeat an id, and rows with a null id, are packed like any other. An empty table has no
    sequences. Other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, end_id, capacity, id_col, text_col), "token_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    slots = _slots(pack_lengths(counts, capacity)) if counts.any() else np.zeros((0, 5), np.int64)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            past = rank - slot[:, 1]
            sequence, offset = slot[:, 2] + past // slot[:, 3], slot[:, 4] + past % slot[:, 3] * length
            kept = [batch.column(x) for x in names]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    ranked = _numbered(pieces, int(counts.sum())).select(*names, F.col("_rank").cast("bigint").alias("_rank"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    placed = ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("_id", id_col)
