"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.llm.text import stored


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node, to the smallest of them all."""
    smallest = links.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
    return links.join(smallest, "u").select("u", "v", "low")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node and component (the smallest node it is linked to) from ``links(u, v)``.

    Only nodes that aren't the smallest of their component are returned. Every
    round joins each node's larger neighbours, then its smaller ones, to the
    smallest; rounds grow with the logarithm of the longest path. Raises if
    ``max_rounds`` don't suffice.
    """
    links = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct())
    before = None
    for _ in range(max_rounds):
        now = _signature(links)
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        # Two rows out of each one, not a union, which would compute the round's joins twice.
        both = links.selectExpr("inline(array(struct(u, v), struct(v AS u, u AS v)))")
        large = _stars(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u != v")
        small = _stars(large).selectExpr("inline(array(struct(v AS u, low AS v), struct(u, low AS v)))")
        links = stored(small.filter("u != v").distinct())
    raise RuntimeError(f"components aren't complete after {max_rounds} rounds")
