"""Text rules and helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The characters that count as white space throughout this package: blank and 0x09 to 0x0D.
SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased; letters outside ASCII stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(row_id: Column, parts: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text: a fixed split of rows into folds."""
    return F.crc32(row_id.cast("string").cast("binary")) % parts


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often, or within what loops, it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def send(spark: SparkSession, data: Any) -> Broadcast:
    """``data`` (plain values of bounded size) for :func:`once_a_worker`."""
    return spark.sparkContext.broadcast({"data": data})


def once_a_worker(sent: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What ``make`` builds of the sent data, built once in each worker process and kept there.

    What it remembers from one task thus serves the next.
    """
    held = sent.value
    if "made" not in held:
        held["made"] = make(held["data"])
    return held["made"]
