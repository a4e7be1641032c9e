"""Benchmark passages in documents, found by winnowing.

Of every ``window - 4`` neighbouring runs of five words, the one with the smallest hash is kept as
a fingerprint. Two texts that share ``window`` words in a row share all runs within them, so they keep
the same smallest one: no shared passage of that length is missed, while about four fifths of the
runs never leave their document. Where a document has a fingerprint of an item, the hit is extended:
each window around it is looked up, word for word, among those of the items. However often a text repeats
itself, the work grows only with its length.

Everything here is DataFrame functions, so the words never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uapace.llm.common import let, lower_ascii
from uapace.session import materialize

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
RUN = 5  # words hashed together
PLACE_BITS = 28  # of a fingerprint; the rest is its hash


def words(text: Column) -> Column:
    """Lower-cased words of ``text``: ASCII letters and digits, and all other non-ASCII characters."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), 0)


def fingerprints(found: Column, run: int, span: int) -> Column:
    """Smallest-hash runs of ``run`` words among each ``span`` neighbours, with their places.

    An array of numbers that hold the hash above ``PLACE_BITS`` bits and the run's first word
    (from 0) below them. Null for texts of fewer than ``run`` words.
    """
    low = (1 << PLACE_BITS) - 1

    # Neighbours are read one by one: within a loop, slice() copies the whole array each time.
    def smallest(runs: Column) -> Column:
        last = F.greatest(F.size(runs) - span, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.least(*(F.get(runs, i + k) for k in range(span))))

    def marks(own: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(own) - run),
            lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(run))).bitwiseAND(F.lit(-1 - low)).bitwiseOR(i.cast("bigint")),
        )
        return F.when(F.size(own) >= run, F.array_distinct(let(runs, smallest)) if span > 1 else runs)

    return let(found, marks)


def _placed(table: DataFrame, found: Column, runs: list[tuple[int, int]], *keep: str) -> DataFrame:
    """A row for each fingerprint: ``_run``, ``_hash`` and ``_at``, with the columns ``keep``."""
    parts = None
    for run, span in runs:
        one = F.explode(fingerprints(found, run, span))
        rows = table.select(*keep, F.lit(run).alias("_run"), one.alias("_mark"))
        parts = rows if parts is None else parts.unionByName(rows)
    place = F.col("_mark").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return parts.select(*keep, "_run", F.shiftright("_mark", PLACE_BITS).alias("_hash"), place.alias("_at"))


def _window(found: Column, start: Column, size: Column, most: int) -> Column:
    """``size`` words, ``most`` at most, from place ``start`` on; no word holds a blank."""
    return F.concat_ws(" ", *(F.when(size > k, F.get(found, start + k)) for k in range(most)))


def _covered(spans: Column) -> Column:
    """How many places lie in at least one of ``spans`` (start, end)."""

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], so_far["to"]), F.lit(0))
        return F.struct((so_far["n"] + more).alias("n"), F.greatest(so_far["to"], span["end"]).alias("to"))

    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("to"))
    return F.aggregate(F.sort_array(spans), start, add, lambda total: total["n"])


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit`` and ``items`` of every document.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of an item, or
    of a whole item that is shorter. ``items``: sorted ids, as text, of the items found.

    Null and empty texts have no words and are never hit; items without words are never found.
    Rows that repeat a document's id count as one document with the largest word count
    and the hits of all. An item without an id hits words but is not listed. Other columns are
    ignored.
    """
    if window < RUN:
        raise ValueError(f"window must be at least {RUN}")
    items = (
        benchmark.select(F.col(item_col).cast("string").alias("_item"), words(F.col(item_text_col)).alias("_words"))
        .filter(F.size("_words") > 0)
        .distinct()
        .withColumn("_length", F.size("_words"))
    )
    items = materialize(items, "benchmark_items")
    # At most window - 1 lengths: a shorter item is one run of its own length, and all runs count.
    short = items.filter(F.col("_length") < window).select("_length").distinct().collect()
    lengths = sorted(x[0] for x in short)
    long_runs = [(RUN, window - RUN + 1)]
    marks = _placed(items.filter(F.col("_length") >= window), F.col("_words"), long_runs)
    for n in lengths:
        marks = marks.unionByName(_placed(items.filter(F.col("_length") == n), F.col("_words"), [(n, 1)]))
    marks = materialize(marks.select("_run", "_hash").distinct(), "benchmark_fingerprints")
    size = F.least(F.lit(window), F.col("_length"))
    own = F.transform(F.sequence(F.lit(0), F.col("_length") - size), lambda i: _window(F.col("_words"), i, size, window))
    windows = materialize(items.select("_item", F.explode(own).alias("_window")).distinct(), "benchmark_windows")

    read = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    placed = _placed(read, words(F.col("_text")), long_runs + [(n, 1) for n in lengths], "_id")
    shared = placed.join(marks, ["_run", "_hash"]).groupBy("_id")
    places = materialize(shared.agg(F.collect_set(F.struct("_run", "_at")).alias("_places")), "shared_fingerprints")

    # A window is its start times ``window + 1`` plus its size: numbers, unlike structs, are told apart by hashing.
    def around(place: Column) -> Column:
        """The windows that a fingerprint may stand for."""
        at = place["_at"].cast("bigint")
        first = F.greatest(at - (window - RUN), F.lit(0))
        whole = F.transform(F.sequence(first, at), lambda i: i * (window + 1) + window)
        single = F.array(at * (window + 1) + place["_run"])
        return F.when(place["_run"] != RUN, single).otherwise(F.concat(whole, single) if RUN in lengths else whole)

    def text_of(found: Column, code: Column) -> Column:
        start, size = F.floor(code / (window + 1)).cast("int"), (code % (window + 1)).cast("int")
        return F.struct(start.alias("start"), (start + size).alias("end"), _window(found, start, size, window).alias("text"))

    def lay(found: Column) -> Column:
        """The document's length, and its windows around shared fingerprints."""
        near = F.array_distinct(F.flatten(F.transform("_places", around)))
        texts = F.filter(F.transform(near, lambda code: text_of(found, code)), lambda w: w["end"] <= F.size(found))
        return F.struct(F.size(found).alias("size"), texts.alias("windows"))

    beside = (
        read.join(places, "_id", "left")
        .select("_id", let(words(F.col("_text")), lay).alias("_laid"))
        .select("_id", F.col("_laid.size").alias("n_words"), F.explode_outer("_laid.windows").alias("_w"))
        # Documents without such a window get a text that no window has, each its own, so that they spread.
        .withColumn("_window", F.coalesce(F.col("_w.text"), F.concat(F.lit(" "), F.xxhash64("_id").cast("string"))))
    )
    hits = beside.join(windows.withColumn("_hit", F.lit(True)), "_window", "left")
    return (
        hits.groupBy("_id")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            _covered(F.collect_set(F.when(F.col("_hit"), F.struct("_w.start", "_w.end")))).alias("n_hit"),
            F.sort_array(F.collect_set("_item")).alias("items"),
        )
        .withColumnRenamed("_id", id_col)
    )


def contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a document is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
