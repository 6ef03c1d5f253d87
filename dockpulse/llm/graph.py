"""Connected components of an edge table, by repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.common import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _nearest(down)
    hung = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.union(low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node but the smallest of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Alternating star
    contractions hang every node on the smallest one it reaches; each round halves
    long paths, is written to the shared folder, and a fixpoint ends the work.
    """
    state, seen = written(edges.filter("a <> b").distinct(), "edges"), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        state = written(_small_star(_large_star(state)).filter("a <> b").distinct(), "edges")
