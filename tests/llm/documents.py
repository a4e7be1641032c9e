"""Small documents made up for the tests, odd ones included, and plain rules to compare with."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba do ki lu me no ra si tu ve".split()


def prose(seed: int, words: int) -> str:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def texts() -> dict[int, str | None]:
    """Copies, near copies, null, empty, blank, very long and non-ASCII texts by id."""
    long, line = prose(1, 300), prose(2, 12)
    return {
        0: None,
        1: "",
        2: " \t\n",
        3: long,
        4: long.replace(" ", "  ", 3) + "",
        5: long + " end",
        6: prose(3, 40_000),
        7: f"{line}\n{prose(4, 9)}\n{line}",
        8: f"  {line.upper()}\t\n{prose(5, 9)}",
        9: f"{prose(6, 9)}\n{line}",
        10: "¡Ñandú! ÉTÉ ２３ 語 x y don't",
        11: "?!",
        12: long,
    }


def documents(spark: SparkSession, own: dict[int, str | None] | None = None) -> DataFrame:
    """The texts as a table with columns whose names operators might use themselves."""
    rows = [(k, v, "x", 1, 2) for k, v in (texts() if own is None else own).items()]
    return spark.createDataFrame(rows, "doc_id long, text string, _text string, _id int, count int").repartition(3)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
