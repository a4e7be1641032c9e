"""Exact, near and line duplicates against plain rules over all pairs of small documents."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.documents import documents, lower, prose, texts
from uapace.llm import exact_dedup
from uapace.llm.cuckoo import CuckooFilter
from uapace.llm.exact_dedup import exact_duplicates
from uapace.llm.line_dedup import LineIndex, drop_shared_lines
from uapace.llm.simhash import near_duplicates
from uapace.llm.trie_join import near_links


def _groups(values: np.ndarray, distance: int) -> list[int]:
    root = list(range(len(values)))
    for _ in values:  # spreads the smallest index through every chain
        for i, v in enumerate(values):
            near = np.flatnonzero(np.bitwise_count(v ^ values) <= distance)
            least = min(root[j] for j in near)
            for j in near:
                root[j] = least
    return root


def test_exact_duplicates(spark):
    own = {k: re.sub(r"[\x20\x09-\x0D]+", " ", v or "") for k, v in texts().items()}
    rows = exact_duplicates(documents(spark), digest=lambda text: F.length(text) % 3).collect()  # digests that collide
    assert len(rows) == len(own)
    for r in rows:
        same = [k for k, v in own.items() if v == own[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    plain = {tuple(r)[:4] for r in exact_duplicates(documents(spark)).collect()}
    assert plain == {tuple(r)[:4] for r in rows}
    assert exact_duplicates(documents(spark, {})).count() == 0


def _shuffles(plan, column: str) -> int:
    """How many exchanges of a physical plan move ``column``."""
    below = [plan.children().apply(k) for k in range(plan.children().size())]
    return (plan.nodeName() == "Exchange" and column in plan.output().mkString()) + sum(_shuffles(x, column) for x in below)


def test_exact_duplicates_shuffle_texts_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(exact_dedup, "materialize", lambda df, name: written.append(df) or df)
    exact_duplicates(documents(spark).repartition("doc_id").localCheckpoint())
    assert _shuffles(written[0]._jdf.queryExecution().executedPlan().executedPlan(), "_text") == 1


def test_near_duplicates(spark):
    own = texts() | {100 + k: prose(7, 200) + f" w{k % 5}" for k in range(40)}
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, own), node_size=4).collect()}
    ids = sorted(own)
    for k in ids:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(own[k] or ""))
        if len(words) < 1000:
            hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
            bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)] if words else []
            assert rows[k].fingerprint % 2**64 == sum(1 << b for b, x in enumerate(bits) if x)
    root = _groups(np.array([rows[k].fingerprint for k in ids]).view(np.uint64), 4)
    assert [rows[k].component_id for k in ids] == [ids[r] for r in root]
    assert near_duplicates(documents(spark, {})).count() == 0


def test_trie_join_finds_all_links_of_each_half():
    rng = np.random.default_rng(0)
    for distance in range(5):
        base = rng.integers(0, 2**64, 30, dtype=np.uint64).repeat(6)
        for _ in range(3):
            base ^= np.uint64(1) << rng.integers(0, 64, len(base)).astype(np.uint64)
        values = np.unique(base)
        a, b = near_links(values, None, distance, distance)
        root = np.arange(len(values))
        root[a] = b
        assert root.tolist() == _groups(values, distance)


def _dropped(spark, index, own):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(documents(spark, own), index).collect()}


def _expected(own):
    held: dict[str, set] = {}
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    for k, v in own.items():
        for line in (v or "").split("\n"):
            if len(key(line)) >= 20:
                held.setdefault(key(line), set()).add(k)
    out = {}
    for k, v in own.items():
        lines = (v or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == k]
        out[k] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_shared_lines_and_taking_documents_out_again(spark):
    own = texts()
    index = LineIndex.of(documents(spark))
    assert _dropped(spark, index, own) == _expected(own)
    more = {20: own[8], 21: own[7]}
    grown = index.insert(documents(spark, more))
    assert _dropped(spark, grown, own | more) == _expected(own | more)
    fewer = grown.delete(documents(spark, more | {9: None}))
    left = {k: v for k, v in own.items() if k != 9}
    assert _dropped(spark, fewer, left) == _expected(left)
    back = grown.delete(documents(spark, more))
    assert sorted(back.references.collect()) == sorted(index.references.collect())


def test_cuckoo_filter_adds_and_removes():
    keys = [i.to_bytes(8, "little") * 2 for i in np.random.default_rng(0).integers(1, 2**62, 3000).tolist()]
    table = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)
    made = CuckooFilter.of(keys[:2000])
    assert made.contains(table[:2000]).all() and made.contains(table[2000:]).mean() < 0.01
    assert all(map(made.remove, keys[:1000]))
    assert CuckooFilter.load(made.dump()).contains(table[1000:2000]).all()
    assert made.contains(table[:1000]).mean() < 0.01
