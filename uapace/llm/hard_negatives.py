"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors are cut into segments, of which only mean and deviation are kept. With those of two
vectors, a segment of ``w`` components adds between ``w (m m' - d d')`` and ``w (m m' + d d')`` to their inner
product. The bounds rule out most rows that can't matter, first with one segment, then with
finer ones; what is left is scored exactly.

Rows are dealt into blocks that a task can hold, and the anchors stream past each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uapace.session import materialize

ROWS_AT_MOST = 400_000  # in a block: 100 MB of vectors of 64 components
ROWS_AT_LEAST = 5_000  # in a block, where there are tasks for more blocks
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 64, 1 << 16  # whose scores are held together
SEGMENTS = (1, 4, 16)
# Rounding errors of the bounds, as a share of the product of the vectors' lengths.
SLACK = 1e-4

Windows = list[tuple[int, int]]


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, times the root of a segment's length."""
    short = -vectors.shape[1] % segments
    cut = np.pad(vectors, ((0, 0), (0, short))).reshape(len(vectors), segments, -1)
    scale = np.float32(np.sqrt(cut.shape[2]))
    return cut.mean(2, dtype=np.float32) * scale, cut.std(2, dtype=np.float32) * scale


class Vectors:
    """Vectors with their ids, the summaries of their segments and their greatest length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.levels = [summaries(vectors, n) for n in SEGMENTS if n < vectors.shape[1]]
        self.length = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max(initial=0)))

    def part(self, at: slice) -> Vectors:
        out = object.__new__(Vectors)
        out.ids, out.vectors, out.length = self.ids[at], self.vectors[at], self.length
        out.levels = [(m[at], d[at]) for m, d in self.levels]
        return out


def within_reach(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the rows that may score from ``low`` to ``high`` (one each per anchor) with an anchor."""
    left = np.arange(len(rows.ids))
    slack = SLACK * anchors.length * rows.length + 1
    low, high = low[:, None] - slack, high[:, None] + slack
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.levels, rows.levels, strict=True):
        middle, spread = mean @ row_mean[left].T, deviation @ row_deviation[left].T
        left = left[((middle + spread >= low) & (middle - spread <= high)).any(0)]
    return left


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Numbers of the ``most`` highest scores, equal ones by id."""
    near = np.arange(len(scores))
    if len(scores) > most:
        near = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return near[np.lexsort((ids[near], -scores[near]))][:most]


class Search:
    """What one anchor has found: for each of its windows of scores, the highest within it."""

    def __init__(self, windows: Windows, most: int) -> None:
        self.windows, self.most = windows, most
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        self.high = max(high for _, high in windows)
        self.low = min(low for low, _ in windows)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows whose scores lie between ``low`` and ``high``."""
        for k, (low, high) in enumerate(self.windows):
            inside = (scores >= low) & (scores <= high)
            both = [np.concatenate(x) for x in zip(self.found[k], (scores[inside], ids[inside]), strict=True)]
            top = best(*both, self.most)
            self.found[k] = both[0][top], both[1][top]
        # From now on a row must reach the last place of some window to matter.
        full = [s[-1] if len(s) == self.most else low for (s, _), (low, _) in zip(self.found, self.windows, strict=True)]
        self.low = min(full)


def search(anchors: Vectors, rows: Vectors, windows: list[Windows], most: int) -> list[Search]:
    """For each anchor and window, the ``most`` highest-scoring rows in it but for itself."""
    found = [Search(x, most) for x in windows]
    for at in range(0, len(rows.ids), ROWS_AT_ONCE):
        some = rows.part(slice(at, at + ROWS_AT_ONCE))
        low, high = (np.array([getattr(x, k) for x in found], np.float64) for k in ("low", "high"))
        left = within_reach(anchors, some, low, high)
        scores = anchors.vectors @ some.vectors[left].T
        for k, one in enumerate(found):
            wanted = (scores[k] >= one.low) & (scores[k] <= one.high) & (some.ids[left] != anchors.ids[k])
            if wanted.any():
                one.add(scores[k][wanted].astype(np.int64), some.ids[left][wanted])
    return found


def _kind(dims: int, highest: int) -> str:
    """The fastest type whose inner products of such vectors are exact."""
    most = dims * highest**2
    if most >= 2**63:
        raise ValueError("inner products of these vectors don't fit into 64 bits")
    return "float32" if most < 2**24 else "float64" if most < 2**53 else "int64"


def _scan(rows: DataFrame, anchors: DataFrame, blocks: int, kind: str, answer: Callable) -> DataFrame:
    """``answer`` for all anchors and each block of rows: anchor, nth window, score and id.

    ``answer(labels, rows, label, anchors, windows)`` gets anchors of one label.
    """
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "*")
    dealt = dealt.withColumn("windows", F.lit(None).cast("array<struct<low:bigint,high:bigint>>"))
    asking = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1))))
    both = dealt.unionByName(asking.withColumn("asks", F.lit(True)))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["vector"].flatten().to_numpy().reshape(len(batch), -1).astype(kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held, labels = None, [], None, None
        for batch in batches:
            run = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            # A change of label, block or role begins a new run.
            keys = np.stack([run, batch["label"].to_numpy()])
            ends = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), len(batch)]
            for a, b in zip(ends, ends[1:], strict=False):
                some = batch.slice(a, b - a)
                if run[a] // 2 != block:
                    block, parts, held = run[a] // 2, [], None
                if not run[a] % 2:
                    parts.append((some["id"].to_numpy(), matrix(some), some["label"].to_numpy()))
                    continue
                if held is None and parts:
                    ids, vectors, labels = (np.concatenate(x) for x in zip(*parts, strict=True))
                    held, parts = Vectors(ids, vectors), []
                if held is None:  # no row was dealt to this block
                    continue
                for at in range(0, len(some), ANCHORS_AT_ONCE):
                    few = some.slice(at, ANCHORS_AT_ONCE)
                    windows = [[(w["low"], w["high"]) for w in x] for x in few["windows"].to_pylist()]
                    asked = Vectors(few["id"].to_numpy(), matrix(few))
                    out = [
                        (anchor, nth, score, row)
                        for one in answer(labels, held, keys[1, a], asked, windows)
                        for anchor, search in zip(asked.ids.tolist(), one, strict=True)
                        for nth, found in enumerate(search.found)
                        for score, row in zip(*(x.tolist() for x in found), strict=True)
                    ]
                    columns = np.array(out, np.int64).reshape(-1, 4)
                    yield pa.record_batch([pa.array(c) for c in columns.T], ["anchor", "nth", "score", "id"])

    near = both.repartition(blocks, "block").sortWithinPartitions("block", "asks", "label", "id")
    return near.mapInArrow(scan, "anchor bigint, nth bigint, score bigint, id bigint")


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores for each of ``keys``, numbered from 1 by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the first ``negatives`` rows of other labels near it.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such
    vectors. An anchor's positives are the ``positives`` other rows of its label that score highest
    with it, its negatives the highest-scoring rows of other labels with ``least`` to ``most`` per cent of
    the positive's score. Equal scores go by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; nothing for positives without such a row.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of rows
    with the same id, that with the least label, then vector, does. Shorter vectors go on with zeros.
    Other columns are ignored. Scores that don't fit into 64 bits are an error.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    table = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"),
    )
    table = materialize(table.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    highest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    count, dims, highest = table.agg(F.count("*"), F.max(F.size("vector")), F.max(highest)).first()
    kind = _kind(dims or 0, highest or 0)
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, 1 + count // ROWS_AT_LEAST)
    blocks = max(tasks, 1 + count // ROWS_AT_MOST)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims or 0) - F.size("vector")))
    table = table.withColumn("vector", padded)
    anchors = table.filter("anchor").drop("anchor")
    table = table.drop("anchor")

    def same_label(labels, held, label, asked, windows):
        own = slice(np.searchsorted(labels, label), np.searchsorted(labels, label, side="right"))
        yield search(asked, held.part(own), windows, positives)

    def other_labels(labels, held, label, asked, windows):
        yield search(asked, held.part(slice(0, np.searchsorted(labels, label))), windows, negatives)
        yield search(asked, held.part(slice(np.searchsorted(labels, label, side="right"), None)), windows, negatives)

    any_score = F.array(F.struct(F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    near = _scan(table, anchors.withColumn("windows", any_score), blocks, kind, same_label)
    near = _first(near, ["anchor"], positives).select("anchor", F.struct((F.col("rank") - 1).alias("nth"), "id", "score").alias("near"))
    near = materialize(near.groupBy("anchor").agg(F.array_sort(F.collect_list("near")).alias("near")), "positives")
    # Whole numbers from the least to the most share of each positive's score.
    bounds = F.transform(
        "near",
        lambda x: F.struct(
            F.ceil(x["score"].cast("decimal(20,0)") * least / 100).cast("bigint").alias("low"),
            F.floor(x["score"].cast("decimal(20,0)") * most / 100).cast("bigint").alias("high"),
        ),
    )
    asking = anchors.join(near.select(F.col("anchor").alias("id"), bounds.alias("windows")), "id")
    found = _first(_scan(table, asking, blocks, kind, other_labels), ["anchor", "nth"], negatives)
    pairs = near.select("anchor", F.inline("near").alias("nth", "positive_id", "positive_score"))
    return found.join(pairs, ["anchor", "nth"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
