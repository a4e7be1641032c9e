"""Log-probabilities of documents under a word-pair model of the corpus itself.

A word's probability mixes its share of what followed the word before it with its smoothed share of
all words. The counts of frequent pairs are read from a log-frequency Bloom filter
(:mod:`uapace.llm.frequency_filter`) of bounded size that every worker holds. No rarer pair is lost:
documents are dealt into groups, each group asks for the exact counts of its own different words and of
the pairs that the filter lacks, and they come back to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uapace.llm.common import once_a_worker, send
from uapace.llm.frequency_filter import BASE, BITS_A_KEY, MAX_STEPS, FrequencyFilter, build_segment, steps
from uapace.session import materialize

GROUP_BYTES = 8 << 20  # text of the documents that are scored together
TEXTS_AT_ONCE = 500
PAIRS_A_RANGE = 4_000_000  # pairs of the corpus that one task counts for the filter
SEGMENTS = 256  # of the filter
LEAST_PAIRS = 4  # what the filter holds at least; most different pairs are rarer
END = np.uint64(0x5E0F_D0C5_0000_0001)  # stands for the end of a document
PRIOR = 0.1  # added to every word count, also to that of unseen words


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, and of its end."""
    digest = xxhash.xxh64_intdigest
    return np.array([*map(digest, (text or b"").lower().split()), END], np.uint64)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Each word with the one before it; the first follows the end of another document."""
    before = np.concatenate([[END], hashes[:-1]])
    mixed = (before * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (hashes + (before >> np.uint64(29)))
    return mixed * np.uint64(0x9E3779B185EBCA87)


def _different(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words in each text; the different words, then pairs, of all, and which of them stands where."""
    held = [word_hashes(x.as_py()) for x in texts]
    both = np.concatenate(held), np.concatenate([_pairs(x) for x in held])
    return np.array([len(x) for x in held]), [np.unique(x, return_inverse=True) for x in both]


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, the lowest byte of each first, then the next: small ones compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _messages(kinds: list[tuple[np.ndarray, np.ndarray, int]]) -> pa.Table:
    """Sorted keys, as steps from one to the next, and their counts, for each range that has any.

    Each kind of keys comes with its number of ranges; those of the second kind are numbered
    after those of the first. Ranges follow one another, so messages in their order are in the order of keys.
    """
    out, before = [], 0
    for keys, counts, ranges in kinds:
        own = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        ends = np.searchsorted(own, np.arange(ranges + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            part = slice(ends[k], ends[k + 1])
            out.append((before + k, _packed(np.diff(keys[part], prepend=np.uint64(0))), _packed(counts[part])))
        before += ranges
    types = {"_range": pa.int32(), "_keys": pa.binary(), "_counts": pa.binary()}
    return pa.table([pa.array([x[k] for x in out], t) for k, t in enumerate(types.values())], list(types))


def _summed(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Number of keys in each part; all different keys, which of them stands where, and their sums."""
    held = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in keys]
    different, at = np.unique(np.concatenate(held), return_inverse=True)
    sums = np.bincount(at, weights=np.concatenate([_unpacked(x.as_py()) for x in counts]))
    return [len(x) for x in held], different, at, sums


def _segment(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(20)).astype(np.int64) % SEGMENTS


def corpus_counts(texts: DataFrame, text_bytes: int, max_bytes: int) -> tuple[int, int, FrequencyFilter]:
    """Tokens in ``texts`` (``_text``), different ones, and counts of the most frequent word pairs.

    Every word and pair is counted exactly. The filter takes all pairs from the smallest count on that
    fits into about ``max_bytes`` bytes.
    """
    ranges = 8 + int(text_bytes // 6 // PAIRS_A_RANGE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for k, text in enumerate(batch.column(0), 1):
                held.append(word_hashes(text.as_py()))
                size += len(held[-1])
                if k == len(batch) or size > 1_000_000:
                    both = np.concatenate(held), np.concatenate([_pairs(x) for x in held])
                    yield _messages([(*np.unique(x, return_counts=True), ranges) for x in both]).to_batches()[0]
                    held, size = [], 0

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        _, keys, _, sums = _summed(rows["_keys"], rows["_counts"])
        if key[0].as_py() < ranges:  # words
            return pa.table([[0], [int(sums.sum())], [len(keys)], [b""]], found)
        top, segment = steps(sums, LEAST_PAIRS), _segment(keys)
        order = np.lexsort((segment, top))
        order = order[top[order] > 0]
        # One row for the pairs of each step and segment.
        both = top[order] * SEGMENTS + segment[order]
        first = np.flatnonzero(np.diff(both, prepend=-1))
        parts = [x.tobytes() for x in np.split(keys[order], first[1:])] if len(first) else []
        return pa.table([both[first] // SEGMENTS, both[first] % SEGMENTS, [0] * len(first), parts], found)

    # Rows of step 0 hold the number of tokens and of different ones instead.
    found = pa.schema({"_step": pa.int64(), "_segment": pa.int64(), "_known": pa.int64(), "_keys": pa.binary()})
    sent = texts.mapInArrow(find, "_range int, _keys binary, _counts binary").groupBy("_range")
    counted = materialize(
        sent.applyInArrow(count, "_step bigint, _segment bigint, _known bigint, _keys binary"), "corpus_counts"
    )
    tokens, known = counted.filter("_step = 0").agg(F.sum("_segment"), F.sum("_known")).first()
    counted = counted.filter("_step > 0")
    sizes = np.zeros(MAX_STEPS + 2, np.int64)
    for step, size in counted.groupBy("_step").agg(F.sum(F.octet_length("_keys"))).collect():
        sizes[step] = size // 8
    # Entries of a filter that begins at each step: a key is entered at its own and all lower ones.
    entries = np.cumsum(np.cumsum(sizes[::-1]))[::-1]
    start = next(s for s in range(1, MAX_STEPS + 2) if entries[s] * BITS_A_KEY <= max_bytes * 8 or not entries[s])
    # Segments differ a little in what they hold, hence the room above the mean.
    size = int(entries[start] * BITS_A_KEY * 1.05 / 8 / SEGMENTS) + 64

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in rows["_keys"]]
        top = np.repeat(rows["_step"].to_numpy() - start + 1, [len(k) for k in keys])
        segment = build_segment(np.concatenate(keys), top, size)
        return pa.table({"_segment": [key[0].as_py()], "_bits": [segment.tobytes()]})

    segments = np.zeros((SEGMENTS, size), np.uint8)
    built = counted.filter(F.col("_step") >= start).groupBy("_segment").applyInArrow(build, "_segment bigint, _bits binary")
    for segment, bits in built.collect():  # in all no more than ``max_bytes``
        segments[segment] = np.frombuffer(bits, np.uint8)
    return tokens or 0, known or 0, FrequencyFilter(segments, LEAST_PAIRS * BASE ** (start - 1))


def _answer(key: tuple, rows: pa.Table) -> pa.Table:
    """For each group's keys their counts in all groups."""
    sizes, _, at, sums = _summed(rows["_keys"], rows["_counts"])
    back = [_packed(x) for x in np.split(sums[at], np.cumsum(sizes)[:-1])]
    return pa.table({"_group": rows["_group"], "_range": rows["_range"], "_counts": pa.array(back, pa.binary())})


def score_documents(
    docs: DataFrame,
    train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    mix: float = 0.1,
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """Log10 probabilities of all ``docs`` under what those marked by ``train`` contain.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (of them, seen in
    training), ``train_tokens``, ``base_score`` (smoothed word counts alone) and ``score`` (pairs
    mixed in with weight ``mix``). ``max_bytes`` bounds the filter of frequent pairs, which is sent to all
    workers; its counts are up to a third too low, all others are exact.

    Null and empty texts consist of their end. Where nothing is marked for training, every word
    is unseen. Rows that repeat an id are scored each. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(text_col).cast("binary").alias("_text"),
        F.coalesce(train, F.lit(False)).alias("_train"),
    )
    text_bytes = rows.agg(F.sum(F.coalesce(F.octet_length("_text"), F.lit(0)) + 1)).first()[0] or 0
    tokens, known, pair_filter = corpus_counts(rows.filter("_train").select("_text"), text_bytes, max_bytes)
    sent = send(docs.sparkSession, (pair_filter.segments, pair_filter.least))
    whole = tokens + PRIOR * (known + 1)
    groups = 1 + text_bytes // GROUP_BYTES
    word_ranges, pair_ranges = 8 + groups // 16, 8 + groups // 4
    kind = rows.schema["_id"].dataType.simpleString()

    def frequent(pairs: np.ndarray) -> np.ndarray:
        return once_a_worker(sent, lambda data: FrequencyFilter(*data)).counts(_segment(pairs), pairs)

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        """The group's different words and rare pairs, and how often its training texts have them."""
        lengths, ((words, word_at), (pairs, pair_at)) = _different(texts["_text"])
        trained = np.repeat(texts["_train"].to_numpy(), lengths)
        counts = [np.bincount(at, weights=trained, minlength=len(x)) for x, at in ((words, word_at), (pairs, pair_at))]
        rare = frequent(pairs) == 0
        asked = _messages([(words, counts[0], word_ranges), (pairs[rare], counts[1][rare], pair_ranges)])
        return asked.append_column("_group", pa.array([key[0].as_py()] * len(asked), pa.int32()))

    def score(key: tuple, texts: pa.Table, counted: pa.Table) -> pa.Table:
        lengths, ((words, word_at), (pairs, pair_at)) = _different(texts["_text"])
        counted = counted.sort_by("_range")
        counts = np.concatenate([_unpacked(x.as_py()) for x in counted["_counts"]])
        word_counts, pair_counts = counts[: len(words)], frequent(pairs)
        pair_counts[pair_counts == 0] = counts[len(words) :]
        ends = word_counts[np.searchsorted(words, END)]
        begins = np.cumsum([0, *lengths])
        out = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            bounds = begins[at : at + TEXTS_AT_ONCE + 1]
            first, here = bounds[:-1] - bounds[0], slice(bounds[0], bounds[-1])
            own = word_counts[word_at[here]]
            base = (own + PRIOR) / whole
            before = np.concatenate([[ends], own[:-1]])
            before[first] = ends
            followed = np.minimum(pair_counts[pair_at[here]], np.minimum(before, own)) / np.maximum(before, 1)
            # After a word that training texts lack, words have their share of all words alone.
            mixed = np.log10(np.where(before > 0, mix * followed + (1 - mix) * base, base))
            sums = [np.add.reduceat(x, first) for x in ((own > 0).astype(int), np.log10(base), mixed)]
            out += zip(np.diff(bounds).tolist(), sums[0].tolist(), [tokens] * len(first), *(x.tolist() for x in sums[1:]), strict=True)
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
        return pa.table([texts["_id"], *columns], ["_id", *names])

    # Both uses of the dealt documents share one shuffle.
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64("_id", "_text"), F.lit(groups)).cast("int"))
    asked = dealt.groupBy("_group").applyInArrow(ask, "_range int, _keys binary, _counts binary, _group int")
    answered = asked.groupBy("_range").applyInArrow(_answer, "_group int, _range int, _counts binary")
    scored = dealt.groupBy("_group").cogroup(answered.groupBy("_group")).applyInArrow(
        score,
        f"_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
    return scored.withColumnRenamed("_id", id_col)
