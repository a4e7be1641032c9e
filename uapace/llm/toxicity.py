"""Toxic documents, by two Kneser-Ney models of how words are spelt.

One model is made of toxic documents, one of ordinary ones. Each has its own counts of six
characters in a row; shorter contexts are shared, so spellings that only one class has seen stand
out while rare ordinary words get nearly the same probability from both. A document is judged
by how much likelier, per character, the toxic model makes it: as a whole, and in the passage where
that difference is largest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace.llm.common import once_a_worker, send
from uapace.llm.tokens import Memo
from uapace.session import materialize

ORDER = 6
DISCOUNT = 0.75
START, STOP = "\x02", "\x03"
PASSAGES = (1, 4, 16)  # words in the passages compared
WORD = re.compile(r"[^\W\d_]+")


def spelling(word: str) -> list[str]:
    """All stretches of ``ORDER`` characters of a word with marks for its start and stop."""
    padded = START * (ORDER - 1) + word + STOP
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


class SpellingModels:
    """Log-likelihood ratio of toxic to ordinary spelling, from counts of stretches by class."""

    def __init__(self, counts: dict[str, tuple[int, int]]) -> None:
        self.counts = counts
        self.contexts = [defaultdict(lambda: [0, 0]) for _ in range(2)]  # tokens and types after a context
        for stretch, own in counts.items():
            for side in range(2):
                if own[side]:
                    held = self.contexts[side][stretch[:-1]]
                    held[0] += own[side]
                    held[1] += 1
        # Shared lower orders count in how many longer stretches a shorter one ends.
        self.shared, longer = [], set(counts)
        for _ in range(ORDER - 1):
            ended = Counter(x[1:] for x in longer)
            after: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for stretch, n in ended.items():
                after[stretch[:-1]][0] += n
                after[stretch[:-1]][1] += 1
            self.shared.append((ended, after))
            longer = set(ended)
        self.letters = 1 + len(longer)
        self.ratios, self.words = Memo(self._ratio), Memo(self._score)

    def _backoff(self, stretch: str) -> float:
        """Shared probability of the last character after the others, of any shorter length."""
        p = 1 / self.letters
        for length in range(1, ORDER):
            ended, after = self.shared[ORDER - 1 - length]
            part = stretch[ORDER - length :]
            if held := after.get(part[:-1]):
                p = (max(ended.get(part, 0) - DISCOUNT, 0) + DISCOUNT * held[1] * p) / held[0]
        return p

    def _ratio(self, stretch: str) -> float:
        shared, own, p = self._backoff(stretch), self.counts.get(stretch, (0, 0)), []
        for side in range(2):
            held = self.contexts[side].get(stretch[:-1])
            p.append((max(own[side] - DISCOUNT, 0) + DISCOUNT * held[1] * shared) / held[0] if held else shared)
        return float(np.log(p[1] / p[0]))

    def _score(self, stretch: str) -> complex:
        """Ratio (real) and number of characters (imaginary) of the words in a stretch of text."""
        parts = [x for word in WORD.findall(stretch) for x in spelling(word)]
        return complex(sum(map(self.ratios.__getitem__, parts)), len(parts))

    def features(self, text: str) -> list[float]:
        """Ratio per character: of the text, and the largest of any passage of each length."""
        parts = text.lower().replace("\n", " ").split(" ")
        scores = np.fromiter(map(self.words.__getitem__, parts), complex, len(parts))
        sums = np.concatenate([[0], np.cumsum(scores[scores.imag > 0])])
        if len(sums) == 1:
            return [0.0] * (1 + len(PASSAGES))
        out = [sums[-1].real / sums[-1].imag]
        for n in PASSAGES:
            part = sums[n:] - sums[:-n] if len(sums) > n else sums[-1:]
            out.append(float((part.real / part.imag).max()))
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of spellings by class, and the weights that turn features into a probability."""

    counts: dict[str, tuple[int, int]]
    weights: np.ndarray


def _fit(features: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; the last weight is the constant.

    Without rows, every document is taken to be ordinary.
    """
    x = np.column_stack([features, np.ones(len(features))])
    before, ridge = np.append(np.zeros(x.shape[1] - 1), -3.0), 1e-2 * np.eye(x.shape[1])
    w = before.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(hessian, x.T @ (importance * (toxic - p)) - ridge @ (w - before))
    return w


def _features(texts: DataFrame, sent, kind: str) -> DataFrame:
    """``_id`` and ``_x``, the features of ``_text``; ``kind`` is the type of ``_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = once_a_worker(sent, SpellingModels)
        for batch in batches:
            found = [models.features(x.as_py() or "") for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["_id", "_x"])

    return texts.select("_id", "_text").mapInArrow(read, f"_id {kind}, _x array<double>")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents: int = 4000,
) -> ToxicityModel:
    """Learn from about ``documents`` labelled documents of each class, drawn by a hash of the id.

    Three quarters of them give the spellings, the rest the weights. Rows with a null
    label or id teach nothing.
    """
    known = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).cast("int").alias("_toxic")).dropna()
    sizes = dict(known.groupBy("_toxic").count().collect())
    shares = [min(1.0, documents / max(1, sizes.get(side, 0))) for side in range(2)]
    part = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.filter(part < F.when(F.col("_toxic") == 1, shares[1]).otherwise(shares[0]))
    drawn = materialize(drawn, "toxicity_sample")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    sample = texts.join(drawn, "_id").withColumn("_tune", F.pmod(F.hash("_id"), F.lit(4)) == 0)
    sample = materialize(sample, "toxicity_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [Counter(), Counter()]
            for text, side in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words[side].update(WORD.findall((text or "").lower()))
            for side in range(2):
                found: Counter = Counter()
                for word, n in words[side].items():
                    for stretch in spelling(word):
                        found[stretch] += n
                columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
                yield pa.record_batch([*columns, pa.array([side] * len(found), pa.int32())], ["stretch", "n", "side"])

    found = sample.filter("NOT _tune").select("_text", "_toxic").mapInArrow(count, "stretch string, n bigint, side int")
    sums = [F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)) for side in range(2)]
    counts = {x[0]: (x[1], x[2]) for x in found.groupBy("stretch").agg(*sums).toLocalIterator()}
    tuned = sample.filter("_tune")
    features = _features(tuned, send(docs.sparkSession, counts), tuned.schema["_id"].dataType.simpleString())
    rows = features.join(drawn, "_id").select("_x", "_toxic").collect()
    x = np.array([r[0] for r in rows]).reshape(-1, 1 + len(PASSAGES))
    y = np.array([r[1] for r in rows], int)
    return ToxicityModel(counts, _fit(x, y, 1 / np.array(shares)[y] if len(y) else np.ones(0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that a document is toxic, for every row.

    Null texts and texts without letters have features of zero, as if both models agreed.
    Rows that repeat an id are scored each. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    found = _features(rows, send(docs.sparkSession, model.counts), kind)
    *slopes, constant = map(float, model.weights)
    logit = sum((F.col("_x")[k] * w for k, w in enumerate(slopes)), F.lit(constant))
    return found.select(F.col("_id").alias(id_col), (1 / (1 + F.exp(-logit))).alias("score"))
