"""Lines that many documents share, kept in one of them; documents can be added and taken out.

The index has three tables. ``holdings``: which document holds which line key. ``references``:
for each key, in how many documents it is and the largest id among them, always exact.
``filters``: one cuckoo filter a shard over the keys that enough documents share. A document's lines
are first tried against the filters, which clears most of them, and only the rest is
looked up in the references. When documents leave, the counts of their keys are taken anew and
keys that fall below the limit leave the filters, so the index is as if they had never come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uapace.llm.common import SPACE
from uapace.llm.cuckoo import CuckooFilter
from uapace.session import materialize

KEYS_A_SHARD = 1_000_000
STRIP = SPACE.encode()


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """128-bit key of a line without outer white space and with A-Z lower-cased.

    None for lines of fewer than ``least_chars`` characters.
    """
    key = line.strip(STRIP).lower()
    if len(key) < least_chars or len(key.decode("utf-8", "replace")) < least_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _holdings(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Each document's different line keys: ``_id``, ``_key``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                list({line_key(x, least_chars) for x in (text.as_py() or b"").split(b"\n")} - {None})
                for text in batch.column(1)
            ]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = pa.array([x for k in keys for x in k], pa.binary())
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), flat], ["_id", "_key"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    rows = rows.filter("_id IS NOT NULL")
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(split, f"_id {kind}, _key binary").distinct()


def _count(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("_key").agg(F.count("*").alias("docs"), F.max("_id").alias("last"))


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines of some documents. Every change gives a new index."""

    holdings: DataFrame
    references: DataFrame
    filters: DataFrame
    shards: int
    least_docs: int = 3
    least_chars: int = 20

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        least_docs: int = 3,
        least_chars: int = 20,
    ) -> LineIndex:
        """The index of ``docs``. Rows with a null id are left out; null texts hold no key."""
        held = materialize(_holdings(docs, id_col, text_col, least_chars), "line_holdings")
        references = materialize(_count(held), "line_references")
        shards = 1 + references.count() // KEYS_A_SHARD
        new = cls(held, references, held.limit(0), shards, least_docs, least_chars)
        return new._refilter(references.filter(F.col("docs") >= least_docs), None)

    def _shard(self, key: str = "_key") -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shards)).cast("int")

    def _refilter(self, added: DataFrame, removed: DataFrame | None) -> LineIndex:
        """This index with keys put into and taken out of its filters."""
        changes = added.select("_key", F.lit(True).alias("_in"))
        if removed is not None:
            changes = changes.unionByName(removed.select("_key", F.lit(False).alias("_in")))
        changes = changes.withColumn("_shard", self._shard())

        def build(key: tuple, changed: pa.Table) -> pa.Table:
            found = CuckooFilter.of(changed["_key"].to_pylist()).dump()
            return pa.table({"_shard": pa.array([key[0].as_py()], pa.int32()), "_filter": [found]})

        def amend(key: tuple, changed: pa.Table, old: pa.Table) -> pa.Table:
            sketch = CuckooFilter.load(old["_filter"][0].as_py()) if len(old) else CuckooFilter(len(changed))
            for line, within in zip(changed["_key"].to_pylist(), changed["_in"].to_pylist(), strict=True):
                if not within:
                    sketch.remove(line)
                elif not sketch.add(line):
                    return pa.table({"_shard": pa.array([key[0].as_py()], pa.int32()), "_filter": pa.array([None], pa.binary())})
            return pa.table({"_shard": pa.array([key[0].as_py()], pa.int32()), "_filter": [sketch.dump()]})

        if removed is None:
            filters = changes.groupBy("_shard").applyInArrow(build, "_shard int, _filter binary")
            return replace(self, filters=materialize(filters, "line_filters"))
        amended = changes.groupBy("_shard").cogroup(self.filters.groupBy("_shard"))
        filters = materialize(amended.applyInArrow(amend, "_shard int, _filter binary"), "line_filters")
        if not filters.filter("_filter IS NULL").isEmpty():  # one is full: all are built with more room
            return self._refilter(self.references.filter(F.col("docs") >= self.least_docs), None)
        return replace(self, filters=filters)

    def _changed(self, holdings: DataFrame, touched: DataFrame, counts: DataFrame) -> LineIndex:
        """This index with new ``holdings``, of which only the ``touched`` keys have new ``counts``."""
        references = self.references.join(touched, "_key", "left_anti").unionByName(counts)
        new = replace(self, holdings=materialize(holdings, "line_holdings"), references=materialize(references, "line_references"))
        shared = F.col("docs") >= self.least_docs
        before, after = (x.references.join(touched, "_key", "left_semi").filter(shared) for x in (self, new))
        return new._refilter(after.join(before, "_key", "left_anti"), before.join(after, "_key", "left_anti"))

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with ``docs`` added; what it holds already changes nothing."""
        new = _holdings(docs, id_col, text_col, self.least_chars)
        new = materialize(new.join(self.holdings, ["_id", "_key"], "left_anti"), "new_holdings")
        touched = new.select("_key").distinct()
        old = self.references.join(touched, "_key", "left_semi")
        counts = old.unionByName(_count(new)).groupBy("_key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
        return self._changed(self.holdings.unionByName(new), touched, counts)

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """The index without the documents of ``ids``, as if they had never been added."""
        gone = ids.select(F.col(id_col).alias("_id")).distinct()
        touched = materialize(self.holdings.join(gone, "_id", "left_semi").select("_key").distinct(), "touched_keys")
        left = self.holdings.join(gone, "_id", "left_anti")
        return self._changed(left, touched, _count(left.join(touched, "_key", "left_semi")))

    def to_drop(self, holdings: DataFrame | None = None) -> DataFrame:
        """``_id`` and ``_keys``: the lines that each document loses to another one.

        The filters are asked once for each different key, so a very common line costs no task
        more than a rare one; only the join back to the documents meets its many rows.
        """
        held = self.holdings if holdings is None else holdings
        keys = self.references if holdings is None else holdings.groupBy("_key").agg(F.count("*"))
        keys = keys.select("_key", self._shard().alias("_shard"))

        def probe(rows: pa.Table, filters: pa.Table) -> pa.Table:
            rows = rows.select(["_key"]).combine_chunks()
            if not len(rows) or not len(filters):
                return rows.slice(0, 0)
            flat = np.frombuffer(b"".join(rows["_key"].to_pylist()), np.uint8).reshape(-1, 16)
            return rows.filter(pa.array(CuckooFilter.load(filters["_filter"][0].as_py()).contains(flat)))

        dealt = keys.groupBy("_shard").cogroup(self.filters.groupBy("_shard"))
        maybe = dealt.applyInArrow(probe, "_key binary")
        shared = self.references.filter(F.col("docs") >= self.least_docs).join(maybe, "_key")
        # Written first, so that neither side of the next join is dealt by key yet and a very common line can be split.
        shared = materialize(shared, "shared_lines")
        lost = held.join(shared, "_key").filter("_id <> last")
        return lost.groupBy("_id").agg(F.collect_list("_key").alias("_keys"))


def drop_shared_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row of ``docs``.

    ``docs`` are documents of the index. A line goes, wherever it stands in the document, when
    at least ``least_docs`` documents hold its key and another one of them has a larger id.
    Null and empty texts are one empty line. Rows with a null id keep all lines; rows that
    repeat an id are one document to the index. Other columns are ignored.
    """
    least = index.least_chars

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, texts = [], [], []
            for text, keys in zip(batch.column(1), batch.column(2), strict=True):
                lines = (text.as_py() or b"").split(b"\n")
                gone = frozenset(keys.as_py() or ())
                kept = [x for x in lines if line_key(x, least) not in gone] if gone else lines
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["_id", "n_lines", "n_dropped", "text"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    both = rows.join(index.to_drop(), "_id", "left").select("_id", "_text", "_keys")
    out = both.mapInArrow(cut, f"_id {kind}, n_lines bigint, n_dropped bigint, text string")
    return out.withColumnRenamed("_id", id_col)


def write_index(index: LineIndex, folder: str) -> None:
    """Store ``index`` in a new folder."""
    for name in ("holdings", "references", "filters"):
        getattr(index, name).write.parquet(f"{folder}/{name}")


def read_index(spark: SparkSession, folder: str, shards: int, **limits: int) -> LineIndex:
    """The index stored in ``folder``, with the number of shards and the limits it was made with."""
    tables = [spark.read.parquet(f"{folder}/{x}") for x in ("holdings", "references", "filters")]
    return LineIndex(*tables, shards, **limits)
