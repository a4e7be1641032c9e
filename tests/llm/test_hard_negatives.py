"""Hard negatives compared with scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from uapace.llm import hard_negatives
from uapace.llm.hard_negatives import Vectors, mine_hard_negatives, within_reach

SCHEMA = "vec_id long, label int, embedding array<double>, score string, block int"


def plain(rows, every, positives=5, negatives=3):
    held = {}
    for row, label, vector in rows:
        if row is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            key = (label, [math.floor(256 * x) for x in vector])
            held[row] = min(held.get(row, key), key)
    dims = max((len(v) for _, v in held.values()), default=0)
    held = {k: (label, v + [0] * (dims - len(v))) for k, (label, v) in held.items()}
    out = []
    for anchor in [k for k in held if k % every == 0]:
        scores = sorted((-sum(x * y for x, y in zip(held[anchor][1], v, strict=True)), k) for k, (_, v) in held.items() if k != anchor)
        same = [(-s, k) for s, k in scores if held[k][0] == held[anchor][0]][:positives]
        for score, positive in same:
            near = [(-s, k) for s, k in scores if held[k][0] != held[anchor][0] and 50 * score <= -100 * s <= 95 * score]
            out += [(anchor, positive, n, k, score, s) for n, (s, k) in enumerate(near[:negatives], 1)]
    return sorted(out)


def odd_rows(seed, dims=9, count=240):
    """Clustered vectors with ties, repeated ids, nulls and components that aren't finite."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(k, rng.choice([1, 1, 1, 2, 3]), [round(c + rng.gauss(0, 0.4), 1) for c in rng.choice(centres)]) for k in range(count)]
    rows += [(k, 2, rows[k][2]) for k in range(0, 30, 3)] + rows[:5]
    return rows + [(900, None, rows[0][2]), (901, 1, None), (902, 1, [math.nan] * dims), (903, 1, [None] * dims), (None, 1, rows[0][2]), (904, 1, [2.0])]


@pytest.mark.parametrize("blocks", [1, 7])
def test_equals_scores_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_MOST", 240 // blocks)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
    rows = odd_rows(blocks)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_large_components_are_exact(spark):
    rows = [(k, k % 2, [1e5 + k / 7, 3e5 - k]) for k in range(20)]
    got = mine_hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_nothing_to_compare(spark):
    for rows in ([], [(0, 1, [1.0])], [(0, 1, []), (1, 1, []), (2, 2, [])]):
        table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
        assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 2 == 0).collect())) == plain(rows, 2)


def test_bounds_leave_out_far_rows_alone():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(0, 9, (500, 64)), rng.normal(0, 9, (500, 64)) + 40]).round().astype(np.float32)
    anchors = Vectors(np.arange(3), rows[500:503])
    held = Vectors(np.arange(1000), rows)
    scores = anchors.vectors @ rows.T
    low, high = np.full(3, 90_000.0), np.full(3, 1e9)
    left = within_reach(anchors, held, low, high)
    assert set(np.flatnonzero((scores >= 90_000).any(0))) <= set(left.tolist())
    assert len(left) <= 510
