"""Phrases whose words stand together more often than their parts explain.

Each task counts the phrases of a few megabytes of text at a time, and Spark adds these counts up. As rare
phrases are never reported, those with two or three words in a row that are rare together are left out. To
know that, such runs are first counted by a short hash, and a bitmap of fixed size tells the frequent ones.
Where it errs, a rare phrase is counted too, which changes no other count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uapace.llm.common import UPPER, once_a_worker, send
from uapace.session import materialize

LONGEST = 4
TEXT_AT_ONCE = 4 << 20  # bytes of text whose words a task holds at a time, or one longer text
RUNS_AT_ONCE = 1 << 20  # hashes of runs that a task counts before it sends them on
PART_BITS = 22  # of a run's 32-bit hash; runs that differ in these alone are counted together
BITMAP_BITS = 1 << 27  # 16 MB
NO_LANGUAGE = "und"
BREAK = b"."  # stands for every character that ends a piece
PIECES = bytes.maketrans(UPPER.encode() + b",;:!?\n\x0b\x0c\r", UPPER.lower().encode() + BREAK * 9)
SALTS = 64
ROWS_AT_ONCE = 100_000
BYTE_WEIGHTS = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64) * 2 + 1  # by place in a word


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, word numbers in order (-1 for a break), and the words they number."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        held = 0
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            texts = by_language.setdefault(language, [])
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= TEXT_AT_ONCE:
                yield from _numbered(by_language)
                by_language, held = {}, 0
        yield from _numbered(by_language)


def _numbered(by_language: dict[str, list[bytes]]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    for language, texts in by_language.items():
        # The break at the front is always number 0.
        text = (BREAK + BREAK.join(texts)).translate(PIECES).replace(BREAK, b" . ").strip()
        ends = pa.py_buffer(np.array([0, len(text)], np.int64))
        whole = pa.Array.from_buffers(pa.large_string(), 1, [None, ends, pa.py_buffer(text)])
        coded = pc.ascii_split_whitespace(whole).values.dictionary_encode()
        yield language, coded.indices.to_numpy().astype(np.int64) - 1, coded.dictionary[1:]


def _word_hashes(names: pa.Array) -> np.ndarray:
    """A sum of each word's bytes, weighted by their places."""
    _, ends, text = names.buffers()
    ends = np.frombuffer(ends, np.int64)[names.offset : names.offset + len(names) + 1]
    starts, text = ends[:-1] - ends[0], np.frombuffer(text, np.uint8)[ends[0] : ends[-1]]
    place = np.arange(text.size) - np.repeat(starts, np.diff(ends))
    return np.add.reduceat(BYTE_WEIGHTS[place % BYTE_WEIGHTS.size] * text, starts) if text.size else np.zeros(0, np.uint64)


def _hashes(language: str, words: np.ndarray, names: pa.Array) -> Iterator[np.ndarray]:
    """32-bit hashes of each word with the next one, then with the next two."""
    seed = np.uint64(xxhash.xxh64_intdigest(language))
    own = np.append(_word_hashes(names) ^ seed, np.uint64(0))[words]
    run = own
    for k in range(1, LONGEST - 1):
        mixed = (run[:-1] ^ (run[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B185EBCA87) + own[k:]
        run = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
        yield (run >> np.uint64(32)).astype(np.int64)


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % BITMAP_BITS
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their lowest bytes first, which compresses well if they are small."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _packed(runs: list[np.ndarray], most: int) -> pa.RecordBatch:
    """``part`` and ``data``: how often each hash occurs, ``most`` at most, in sorted steps."""
    found, counts = np.unique(np.concatenate(runs), return_counts=True)
    parts, starts = np.unique(found >> PART_BITS, return_index=True)
    data = []
    for own, n in zip(np.split(found & ((1 << PART_BITS) - 1), starts[1:]), np.split(np.minimum(counts, most), starts[1:]), strict=True):
        data.append(_planes(np.concatenate([np.diff(own, prepend=0), n])))
    return pa.record_batch([pa.array(parts, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])


def _add_up(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``run``: hashes that occur ``least`` times or more in packed counts, which come sorted by part."""
    part, counts = None, np.zeros(1 << PART_BITS, np.uint32)

    def frequent() -> pa.RecordBatch:
        found = np.flatnonzero(counts >= least) + ((part or 0) << PART_BITS)
        return pa.record_batch([pa.array(found, pa.int64())], ["run"])

    for batch in batches:
        for number, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != part:
                yield frequent()
                part = number
                counts[:] = 0
            steps, n = np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].reshape(2, -1)
            places = np.cumsum(steps)
            counts[places] = np.minimum(counts[places] + n, least)
    yield frequent()


def _frequent_runs(rows: DataFrame, least: int) -> np.ndarray:
    """A bitmap with a bit for every run of two or three words seen ``least`` times or more."""
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for more in range(1, LONGEST - 1):
        sent = send(rows.sparkSession, bitmap)

        def count(batches: Iterator[pa.RecordBatch], sent=sent, more=more) -> Iterator[pa.RecordBatch]:
            frequent = once_a_worker(sent, lambda data: data)
            runs, held = [], 0
            for language, words, names in _chunks(batches):
                *shorter, hashes = islice(_hashes(language, words, names), more)
                inside = np.logical_and.reduce([words[k : len(words) - more + k] >= 0 for k in range(more + 1)])
                for known in (_known(frequent, x) for x in shorter):
                    inside &= known[:-1] & known[1:]
                runs.append(hashes[inside])
                held += len(runs[-1])
                if held >= RUNS_AT_ONCE:
                    yield _packed(runs, least)
                    runs, held = [], 0
            if held:
                yield _packed(runs, least)

        packed = rows.mapInArrow(count, "part int, data binary").repartition("part").sortWithinPartitions("part")
        counted = packed.mapInArrow(lambda batches: _add_up(batches, least), "run bigint")
        place = F.col("run") % BITMAP_BITS + 1
        parts = counted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        for part, bits in parts.collect():  # 16 MB at most
            bitmap[(part - 1) * len(bits) : part * len(bits)] |= np.frombuffer(bits, np.uint8)
    return bitmap


def _counted(language: str, words: np.ndarray, names: pa.Array, bitmap: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length, from 0: the different phrases, and how often each occurs."""
    pairs, triples = (_known(bitmap, x) for x in _hashes(language, words, names))
    pairs = np.append(pairs & (words[:-1] >= 0) & (words[1:] >= 0), False)
    triples = np.append(triples, [False, False])
    start = np.flatnonzero(words >= 0)
    yield 0, pa.array([""], pa.large_string()), np.array([start.size])
    blank = pa.scalar(" ", pa.large_string())
    phrases, number = names, words[start]  # of the phrase at each start
    yield 1, phrases, np.bincount(number, minlength=len(phrases))
    for k in range(1, LONGEST):
        longer = pairs[start + k - 1]
        if k > 1:
            longer &= triples[start + k - 2]
        start = start[longer]
        coded = pa.array(number[longer] * len(names) + words[start + k]).dictionary_encode()
        first, last = np.divmod(coded.dictionary.to_numpy(), max(1, len(names)))
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), names.take(pa.array(last)), blank)
        number = coded.indices.to_numpy().astype(np.int64)
        yield k + 1, phrases, np.bincount(number, minlength=len(phrases))


def _phrase_counts(rows: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``lang``, ``words`` (0 to 4), ``phrase`` and ``f`` of every phrase that may be frequent.

    The row without words counts all words of its language.
    """
    sent = send(rows.sparkSession, bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = once_a_worker(sent, lambda data: data)
        for language, words, names in _chunks(batches):
            for length, phrases, n in _counted(language, words, names, frequent):
                for k in range(0, len(n), ROWS_AT_ONCE):
                    some = phrases[k : k + ROWS_AT_ONCE].cast(pa.large_binary()).cast(pa.binary())
                    same = pa.array([language] * len(some), pa.string()), pa.array(np.full(len(some), length, np.int32))
                    yield pa.record_batch([*same, some, pa.array(n[k : k + ROWS_AT_ONCE])], ["lang", "words", "phrase", "n"])

    counted = rows.mapInArrow(count, "lang string, words int, phrase binary, n bigint")
    summed = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("f"))
    return summed.withColumn("phrase", F.col("phrase").cast("string"))


def _part(phrase: str | Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " ", -1), start, length), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that explains them best: ``score``, ``l`` and ``r``."""
    cuts = phrases.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", _part("phrase", F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", _part("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")))
    counts = [phrases.select("lang", F.col("phrase").alias(x), F.col("f").alias(n)) for x, n in (("first", "l"), ("rest", "r"))]
    both = cuts.join(counts[0], ["lang", "first"]).join(counts[1], ["lang", "rest"])
    score = F.expr("CAST(2000000 * CAST(f AS DECIMAL(30, 0)) DIV (l + r) AS BIGINT)")
    return (
        both.withColumn("score", score)
        .groupBy("lang", "phrase", "words", F.col("f").alias("a"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_least"))
        .select("lang", "phrase", "words", "a", "_least.score", "_least.l", "_least.r")
    )


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``: the count of the most frequent phrase around it."""
    longer = phrases.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = longer.select("lang", _part("phrase", F.col("start"), F.col("size")).alias("phrase"), "f")
    return inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def mine_phrases(
    docs: DataFrame,
    least: int = 30,
    most: int = 2000,
    absorbed: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Words are what stands between blanks and tabs, A-Z lower-cased; no phrase goes across any of
    ``.,;:!?`` or a line end. ``a`` is how often a phrase occurs, overlaps included, ``l`` and ``r`` how
    often its two parts do, ``n`` the number of words in the language. Of all ways to cut it in two,
    the one with the least ``score``, 2,000,000 a / (l + r) rounded down, counts. Phrases
    seen fewer than ``least`` times are left out, and so are those of whose occurrences a longer one
    covers ``absorbed`` per cent or more. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Null and empty texts have no words; rows without a language form one of their own, ``und``.
    Repeated rows count each. Other columns are ignored.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("_lang"),
        F.col(text_col).cast("binary").alias("_text"),
    )
    counts = _phrase_counts(rows, _frequent_runs(rows, least))
    counts = materialize(counts.filter((F.col("f") >= least) | (F.col("words") == 0)), "phrase_counts")
    phrases, totals = counts.filter("words > 0"), counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    kept = _scored(phrases).join(_inside_longer(phrases), ["lang", "phrase"], "left")
    kept = kept.filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its best are first found among parts of them.
    salted = kept.withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    near = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*order)))
    ranked = near.filter(F.col("rank") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    )
    best = ranked.filter(F.col("rank") <= most).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
