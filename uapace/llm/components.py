"""Connected components of a graph of links, by alternating star contractions.

Each round points every node's neighbours at the smallest id around it (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). A node's neighbours are never gathered:
the smallest is an aggregate, joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace.session import materialize


def _star(directed: DataFrame) -> DataFrame:
    """Links from each neighbour to the smallest id around its node; ``directed``: u, v."""
    least = directed.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return directed.join(least, "u")


def _round(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    down = large.filter("u <> v").distinct()  # from each node to smaller ones
    small = _star(down)
    out = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        small.select("u", F.col("m").alias("v"))
    )
    return out.filter("u <> v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest id that it reaches, for every linked node.

    Links to oneself and repeated links change nothing; links with a null end are ignored. The
    smallest node of a component is not listed: it is its own component.
    """
    size = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    ends = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    now = materialize(ends.filter("u <> v").distinct(), "links")
    before = now.agg(*size).first()
    while before[0]:
        now = materialize(_round(now), "links")
        after = now.agg(*size).first()
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
