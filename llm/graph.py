"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import join_side, written


def _smallest(pairs: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, ready to be joined."""
    return join_side(written(pairs.groupBy("a").agg(F.min("b").alias("low")), "components-low"), 32)


def components(edges: DataFrame) -> DataFrame:
    """Component of each node in ``edges`` (a, b), as (node, component).

    A component's name is its smallest node. Edges are rewired in turns until every node
    hangs on its smallest one: first larger neighbours go to the smallest neighbour, then
    smaller neighbours do (the alternating star method). Each turn is written to the shared
    folder, which also cuts the plan's lineage. Loops, repeated edges and null ends are ignored.
    """
    tidy = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(tidy(edges), "components-edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = _smallest(both)
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        edges = written(tidy(larger), "components-edges")
        low = _smallest(edges)
        smaller = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(tidy(smaller.union(low.select("a", F.col("low").alias("b")))), "components-edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
