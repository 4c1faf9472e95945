"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.session import discard, stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``edges``.

    ``edges`` has two columns ``a`` and ``b`` of whole numbers; direction,
    repeats and loops do not matter, rows with a null are ignored.  Rounds of
    hanging larger neighbours, then smaller ones, on the smallest node seen turn
    each component into a star in a number of rounds that grows with the
    logarithm of its length.  Each round joins with one minimum per node, so a
    hub's edges are never gathered in one place, and is stored in the shared
    folder.
    """
    edges = stored(edges.toDF("a", "b").where("a != b").distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = _both_ways(edges)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(low.select("a", F.col("low").alias("b"))).distinct())
        edges, previous = stored(smaller, "links"), edges
        discard(previous)
        state, before = _state(edges), state
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
