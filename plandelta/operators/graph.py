"""Iterative graph operators on DataFrames.

Both run a loop of joins and aggregations; each round's state is
checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandelta.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def min_label_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation.

    ``labels``: (node, label) with each node's own starting label;
    ``edges``: (src, dst) undirected links (either direction is enough).
    Returns (node, label) where label is the smallest starting label of the
    node's component. Rounds stop when no label changes (at most the graph's
    diameter).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _cut(both.distinct())
    current = _cut(labels.select("node", "label"))
    while True:
        pushed = (both.join(current, both["src"] == current["node"])
                  .select(F.col("dst").alias("node"), "label", F.lit(None).cast(current.schema["label"].dataType).alias("_own")))
        mine = current.select("node", "label", F.col("label").alias("_own"))
        nxt = _cut(mine.unionByName(pushed).groupBy("node")
                   .agg(F.min("label").alias("label"), F.max("_own").alias("_own")))
        changed = nxt.where(F.col("label") < F.col("_own")).limit(1).count()
        current = nxt.select("node", "label")
        if changed == 0:
            return current


def dag_depth(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Depth in a requirement graph: 0 with no requirements, else 1 + the
    largest depth among required nodes. Nodes on a cycle, or requiring one,
    never resolve and get NULL.

    ``nodes``: (node); ``edges``: (node, required) distinct pairs.
    Returns (node, direct, depth).
    """
    direct = edges.groupBy("node").agg(F.count(F.lit(1)).alias("direct"))
    base = _cut(nodes.select("node").distinct().join(direct, "node", "left")
                .select("node", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct")))
    resolved = _cut(base.where(F.col("direct") == 0).select("node", F.lit(0).alias("depth")))
    n = max_rounds if max_rounds is not None else base.count()
    for _ in range(n):
        req = (edges.join(resolved.withColumnRenamed("node", "required"), "required")
               .groupBy("node").agg(F.count(F.lit(1)).alias("_done"), F.max("depth").alias("_max")))
        ready = (base.join(req, "node").where(F.col("_done") == F.col("direct"))
                 .select("node", (F.col("_max") + 1).alias("depth")))
        new = ready.join(resolved, "node", "left_anti")
        if new.limit(1).count() == 0:
            break
        resolved = _cut(resolved.unionByName(new))
    return base.join(resolved, "node", "left").select("node", "direct", F.col("depth").cast("int").alias("depth"))
