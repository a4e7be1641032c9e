"""Near-duplicate documents by SimHash fingerprints and a trie join over all of them.

Documents of one fingerprint are joined first, so a text with many copies counts once from
there on. The different fingerprints are cut into trie nodes of bounded size, and one task
walks each pair of nodes that can hold near fingerprints (see :mod:`uapace.llm.trie_join`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uapace.llm.components import connected_components
from uapace.llm.trie_join import near_links
from uapace.session import materialize

SEED = 42
TOP_BITS = 16  # the plan of trie nodes is made from 2**16 counts, whatever the input
NODE_SIZE = 1 << 18  # fingerprints that a node should not exceed


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of UTF-8 ``text`` over its shingles of ``words`` words.

    A-Z are lower-cased and words lie between white space. Repeated shingles count each time; a
    text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends, strict=False)], dtype=">u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``_id`` and ``_fp`` (the fingerprint as a signed 64-bit number) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["_id", "_fp"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"_id {kind}, _fp bigint")


def trie_nodes(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the trie's top into nodes of at most ``size`` fingerprints, where its levels allow.

    ``counts``: fingerprints by their top bits. Returns each node's first top-bits value and
    its depth, in order.
    """
    total = np.concatenate([[0], np.cumsum(counts)])
    nodes, todo = [], [(0, 0)]
    top = len(counts).bit_length() - 1
    while todo:
        start, depth = todo.pop()
        width = len(counts) >> depth
        if depth == top or total[start + width] - total[start] <= size:
            nodes.append((start, depth))
        else:
            todo += [(start + width // 2, depth + 1), (start, depth + 1)]
    starts, depths = zip(*nodes, strict=True)
    return np.array(starts), np.array(depths)


def _neighbours(starts: np.ndarray, depths: np.ndarray, node: int, leading: int, top: int) -> np.ndarray:
    """Nodes whose prefixes differ from this node's in at most ``leading`` common bits."""
    common = top - np.minimum(depths, depths[node])
    return np.flatnonzero(np.bitwise_count((starts ^ starts[node]) >> common) <= leading)


def _turned(column: str, half: int) -> Column:
    """The fingerprint, or with ``half`` 1 its second 32 bits before its first."""
    swapped = F.shiftleft(column, 32).bitwiseOR(F.shiftrightunsigned(column, 32))
    return swapped if half else F.col(column)


def _deal(starts: np.ndarray, depths: np.ndarray, leading: int) -> Callable:
    """Sends each fingerprint to every task that joins its node with a near one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - TOP_BITS)
            own = np.searchsorted(starts, tops.astype(np.int64), side="right") - 1
            for node in np.unique(own):
                rows = batch.take(pa.array(np.flatnonzero(own == node)))
                for other in _neighbours(starts, depths, node, leading, TOP_BITS):
                    ends = [pa.array(np.full(len(rows), f(node, other), np.int32)) for f in (min, max)]
                    yield pa.record_batch([*ends, *rows.columns], ["_low", "_high", "_fp", "_id"])

    return deal


def _join(starts: np.ndarray, distance: int, leading: int) -> Callable:
    """Walks the trie nodes of one pair and returns the links between their ids."""

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows["_fp"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, low, high = values[order], key[0].as_py(), key[1].as_py()
        split = None
        if low != high:
            split = int(np.searchsorted(values, np.uint64(int(starts[high]) << (64 - TOP_BITS))))
        a, b = near_links(values, split, distance, leading)
        ids = rows["_id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(order[a])), "b": ids.take(pa.array(order[b]))})

    return join


def fingerprint_links(different: DataFrame, distance: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits.

    ``different``: ``_fp`` (each once) and ``_id``, the id that stands for it. Of two near
    fingerprints, either the first halves differ in at most half of ``distance`` bits or the
    second halves in fewer than half of it; so two tries, one led by each half, need far
    smaller error budgets at their tops than one.
    """
    found = None
    kind = different.schema["_id"].dataType.simpleString()
    for half, leading in ((0, distance // 2), (1, (distance - 1) // 2)):
        if leading < 0:
            continue
        turned = different.select(_turned("_fp", half).alias("_fp"), "_id")
        top = F.shiftrightunsigned("_fp", 64 - TOP_BITS)
        counts = np.zeros(1 << TOP_BITS, np.int64)
        for value, n in turned.groupBy(top.alias("top")).count().collect():
            counts[value] = n
        starts, depths = trie_nodes(counts, node_size)

        dealt = turned.mapInArrow(_deal(starts, depths, leading), f"_low int, _high int, _fp bigint, _id {kind}")
        links = dealt.groupBy("_low", "_high").applyInArrow(_join(starts, distance, leading), f"a {kind}, b {kind}")
        found = links if found is None else found.unionByName(links)
    return found


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    distance: int = 4,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. A null id is never the smallest
    where another row has its fingerprint. Other columns of ``docs`` are ignored.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, words), "fingerprints")
    different = materialize(rows.groupBy("_fp").agg(F.min("_id").alias("_id")), "different_fingerprints")
    components = connected_components(fingerprint_links(different, distance, node_size), "a", "b")
    joined = different.withColumnRenamed("_id", "_first").join(
        components, F.col("_first") == F.col("node"), "left"
    )
    least = joined.select("_fp", F.coalesce("component", "_first").alias("component_id"))
    return rows.join(least, "_fp").select(
        F.col("_id").alias(id_col), F.col("_fp").alias("fingerprint"), "component_id"
    )
