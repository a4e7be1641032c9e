"""Phrases compared with a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.documents import lower
from uapace.llm import phrases


def plain(rows, least, most, absorbed=80):
    """What :func:`phrases.mine_phrases` returns, from a count of all phrases."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {k: n for k, n in counts.items() if n >= least}
    inside = {
        (lang, phrase[i : i + k])
        for (lang, phrase), n in often.items()
        for k in range(2, len(phrase))
        for i in range(len(phrase) - k + 1)
        if 100 * n >= absorbed * often[lang, phrase[i : i + k]]
    }
    best = defaultdict(list)
    for (lang, phrase), a in often.items():
        if len(phrase) > 1 and (lang, phrase) not in inside:
            cuts = [(often[lang, phrase[:k]], often[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            best[lang].append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in best.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)
    }


def texts():
    rng = random.Random(7)
    words = ["The", "the", "of", "Ñu", "ñu", "a\tb", "x,", "y.", "3", "\x00", "İ"]
    weights = [9, 9, 5, 3, 3, 2, 2, 2, 1, 1, 1]
    rows = [(" ".join(rng.choices(words, weights, k=rng.randint(0, 60))), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), ("very often " * 20_000, "en"), ("\n.;", "fr")]


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 3_000)  # several chunks
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts()], "text string, lang string, n int, w1 string")
    for least, most in ((2, 40), (12, 1000)):
        got = [tuple(r) for r in phrases.mine_phrases(docs, least, most).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain(texts(), least, most)


def test_a_full_bitmap_changes_no_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITMAP_BITS", 1 << 15)
    monkeypatch.setattr(phrases, "_frequent_runs", lambda rows, least: phrases.np.full(1 << 12, 255, phrases.np.uint8))
    docs = spark.createDataFrame(texts(), "text string, lang string")
    assert {tuple(r) for r in phrases.mine_phrases(docs, 5, 100).collect()} == plain(texts(), 5, 100)


def test_counts_beyond_64_bits_are_exact(spark):
    many = 4_000_000_000_000_000_000
    rows = [("en", 1, "a", many), ("en", 1, "b", many), ("en", 2, "a b", many - 1)]
    counted = spark.createDataFrame(rows, "lang string, words int, phrase string, f long")
    (row,) = phrases._scored(counted).collect()
    assert row.score == 2_000_000 * (many - 1) // (2 * many)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_phrase_leaves_its_text_once(spark):
    docs = spark.createDataFrame([("en", bytearray(b"very often " * 5_000))], "_lang string, _text binary")
    every = phrases.np.full(phrases.BITMAP_BITS // 8, 255, phrases.np.uint8)
    counts = phrases._phrase_counts(docs, every)
    got = {(r.words, r.phrase): r.f for r in counts.collect()}
    assert got[0, ""] == 10_000 and got[4, "often very often very"] == 4_998
    # Nothing multiplies the rows on their way to the sums.
    assert len(got) == 9 and "Expand" not in counts._jdf.queryExecution().toString()
