"""Trained models: probabilities against plain counts, gradients and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, lower, prose, texts
from uapace.llm.byte_gru import WINDOW, ByteTagger
from uapace.llm.frequency_filter import BASE, FrequencyFilter, build_segment, steps
from uapace.llm.language_id import predict_languages, train_languages
from uapace.llm.lm_score import score_documents
from uapace.llm.toxicity import score_toxicity, train_toxicity


def test_base_score_equals_plain_counts_and_pairs_help(spark):
    own = texts()
    words = {k: [w for w in lower(v or "").replace("\t", " ").replace("\n", " ").split(" ") if w] + [None] for k, v in own.items()}
    known = Counter(w for k, v in words.items() if k != 12 for w in v)
    total, kinds = sum(known.values()), len(known)
    for r in score_documents(documents(spark), F.col("doc_id") != 12).collect():
        v = words[r.doc_id]
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in v)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(v), sum(w in known for w in v), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.doc_id != 12 or r.score > r.base_score
    assert score_documents(documents(spark, {}), F.lit(True)).count() == 0


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_score_equals_plain_counts_of_all_pairs(spark, max_bytes):
    # 12 is not trained on. Most pairs of the others occur once, some often enough for the filter.
    often = " ".join([prose(99, 3)] * 40)
    own = {k: f"{prose(k, 300)} {often}" for k in range(12)} | {12: f"{prose(3, 200)} {often} {prose(12, 50)}"}
    words = {k: [None, *v.split(), None] for k, v in own.items()}
    known = Counter(w for k, v in words.items() if k != 12 for w in v[1:])
    pairs = Counter(p for k, v in words.items() if k != 12 for p in zip(v, v[1:], strict=False))
    whole = sum(known.values()) + 0.1 * (len(known) + 1)

    def score(v, share):
        """With counts of frequent pairs times ``share``."""
        total = 0.0
        for a, b in zip(v, v[1:], strict=False):
            n, base = pairs[a, b], (known[b] + 0.1) / whole
            n *= share if n >= 4 else 1
            total += math.log10(0.1 * n / known[a] + 0.9 * base if known[a] else base)
        return total

    for r in score_documents(documents(spark, own), F.col("doc_id") != 12, max_bytes=max_bytes).collect():
        v = words[r.doc_id]
        if max_bytes:
            assert score(v, 1 / BASE) - 1e-6 <= r.score <= score(v, 1) + 1e-6 and r.score != pytest.approx(score(v, 1), rel=1e-9)
        else:
            assert r.score == pytest.approx(score(v, 1), rel=1e-9)


def test_frequency_filter_never_reads_too_little():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**63, 4000)).astype(np.uint64)
    counts = rng.integers(2, 1000, len(keys))
    held = FrequencyFilter(build_segment(keys, steps(counts, 2), 80_000)[None], 2)
    read = held.counts(np.zeros(len(keys), int), keys)
    assert (read * BASE >= counts * 0.999).all() and (read <= counts).mean() > 0.99
    assert (held.counts(np.zeros(4000, int), rng.integers(0, 2**63, 4000).astype(np.uint64)) > 0).mean() < 0.02


def test_network_gradient():
    net, rng = ByteTagger(3, 4), np.random.default_rng(0)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    rows, labels = rng.integers(0, 9, (5, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    for name, gradient in net.gradients(rows, labels)[1].items():
        losses = []
        for step in (1e-4, -2e-4):
            net.weights[name][2, 1] += step
            losses.append(net.gradients(rows, labels)[0])
        net.weights[name][2, 1] += 1e-4
        assert gradient[2, 1] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3, abs=1e-7)


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    own = {k: prose(k, 40) if k % 2 else prose(k, 40).replace("a", "ä").replace("o", "ø") for k in range(400)}
    docs = documents(spark, own | {1000: None, 1001: "", 1002: "12 ?!"})
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    found = predict_languages(docs, train_languages(labelled.filter("doc_id < 300"))).collect()
    assert len(found) == 403
    held_out = [r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in found if 300 <= r.doc_id < 400]
    assert np.mean(held_out) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 1000} == {"und"}
    untaught = train_languages(labelled.limit(0))
    assert {r.lang_pred for r in predict_languages(docs, untaught).collect()} == {"und"}


def test_toxic_words_are_found_in_new_documents(spark):
    # The insults are made up for the test.
    own = {k: prose(k, 60) + (" grumzik vorpnash" if k % 4 == 0 else "") + f" {prose(k + 5000, 20)}" for k in range(600)}
    docs = documents(spark, own | {1000: None, 1001: "?!"})
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).filter("doc_id < 450")
    found = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found if 450 <= r.doc_id < 600]) > 0.95


def test_without_labels_no_document_is_toxic(spark):
    docs = documents(spark)
    labels = docs.select("doc_id", F.lit(1).alias("toxic")).limit(0)
    assert all(r.score < 0.1 for r in score_toxicity(docs, train_toxicity(docs, labels)).collect())
