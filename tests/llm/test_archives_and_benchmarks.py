"""Archives as an exact round trip, and benchmark passages against a plain search."""

from __future__ import annotations

import base64
import hashlib
import re

from tests.llm.documents import documents, lower, prose, texts
from uapace.llm.decontaminate import benchmark_overlap
from uapace.llm.warc import page_of, read_archives, record_uri, write_archives
from uapace.session import work_dir


def test_archives_hold_every_page_and_are_the_same_each_time(spark):
    pages = {k: v for k, v in texts().items()} | {-5: "x", 2**62: "x", 30: "été"}
    table = spark.createDataFrame([(k, None if k == 3 else f"http://e.example/{k}\r\n", v) for k, v in pages.items()], "page_id long, url string, html string")
    made = []
    for parts in (1, 5):
        folder = work_dir(spark, "test_archives")
        manifest = write_archives(table.repartition(parts), folder, shard_bytes=50_000, max_bytes=1_000)
        made.append(sorted(map(tuple, manifest.collect())))
        rows = read_archives(spark, folder).collect()
        assert sorted(r.page_id for r in rows) == sorted(pages)
        for r in rows:
            body = (pages[r.page_id] or "").encode()
            holder = max(k for k, v in pages.items() if (v or "").encode() == body)
            assert r.payload_bytes == len(body)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            expected = ("response", None) if holder == r.page_id else ("revisit", holder)
            assert (r.record_type, r.refers_to) == expected
    assert made[0] == made[1] and len(made[0]) > 2
    folder = work_dir(spark, "test_archives")
    write_archives(table.limit(0), folder)
    assert read_archives(spark, folder).count() == 0


def test_record_ids_hold_any_page_id():
    for n in (0, 1, -1, 2**63 - 1, -(2**63)):
        assert page_of(f"<{record_uri(n)}>") == n


def test_texts_that_repeat_themselves_are_compared_in_time_with_their_length(spark):
    items = {"one": "kilu " * 400, "two": "kilu tuve " * 200, "tail": "kilu " * 20 + prose(70, 9)}
    own = {1: "kilu " * 20_000, 2: "tuve kilu " * 10_000, 3: "kilu " * 12, 4: "kilu " * 300 + prose(70, 9) + " kilu" * 12}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in benchmark_overlap(documents(spark, own), benchmark).collect()}
    assert found == {
        1: (20_000, 20_000, ["one", "tail"]),
        2: (20_000, 20_000, ["two"]),
        3: (12, 0, []),
        4: (321, 309, ["one", "tail"]),
    }


def test_benchmark_passages_are_found_to_the_word(spark):
    passage, short = prose(50, 20), "Kilu tuve!"
    items = {"a": passage, "b": short, "c": "", "d": None, "e": prose(51, 13), "f": "語 " * 14, None: prose(52, 15)}
    own = texts() | {
        30: f"{prose(60, 30)} {passage.upper()}, {prose(61, 5)} kilu-tuve",
        31: passage.split(" ", 8)[8],
        32: " ".join(passage.split()[3:16]),
        33: prose(51, 13) + " " + prose(51, 13),
        34: "語 " * 30,
        35: prose(52, 15),
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = benchmark_overlap(documents(spark, own), benchmark).collect()
    assert len(rows) == len(own)
    for r in rows:
        words, hit, found = word.findall(lower(own[r.doc_id] or "")), set(), set()
        for item, text in items.items():
            parts = word.findall(lower(text or ""))
            n = min(13, len(parts))
            windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(found - {None})), r.doc_id
    assert benchmark_overlap(documents(spark, {}), benchmark).count() == 0
    assert {r.n_hit for r in benchmark_overlap(documents(spark, own), benchmark.limit(0)).collect()} == {0}
