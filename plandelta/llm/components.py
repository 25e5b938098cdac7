"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from plandelta.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``(node, root)``.

    ``edges`` has the columns ``a`` and ``b`` in any order and with repeats. Every
    round hangs the larger neighbours of a node, then its smaller ones, under
    the smallest neighbour, which leaves one star per component after a number
    of rounds that grows with the logarithm of the longest chain. Before each round every
    task joins up the edges it has read, which saves most rounds. Rounds are
    written to the shared folder, so a lost executor repeats one round at most.
    Nodes without an edge to another node are not returned.
    """
    now = materialise(_downward(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    before, state = None, _state(now)
    while state != before:
        now = now.mapInPandas(_contract, now.schema)
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = materialise(_downward(small.unionByName(low.withColumnRenamed("low", "b"))), "edges")
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select("b", "b").distinct().toDF("node", "root"))


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect the nodes of one partition's edges straight to the smallest node each can reach there."""
    above: dict = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    rows = [(node, top(node)) for node in list(above)]
    yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["a", "b"])


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
