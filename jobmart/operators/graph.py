"""Graph algorithms on edge DataFrames.

Both algorithms iterate DataFrame joins and aggregations; every few rounds
the current state is written with ``checkpoint()`` (to the session's
checkpoint folder) so the plan and lineage stay short and a lost executor
only costs the work since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import shared_root


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src"), F.col("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; ``nodes``
    (column ``node``) adds isolated nodes. Each round lowers every label to
    the smallest label among its neighbours, then jumps each label to its
    own label's label, which roughly halves the remaining distance.
    """
    shared_root(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    all_nodes = e.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().select("node", F.col("node").alias("label")).checkpoint()
    changed = 1
    while changed:
        nb = (e.join(labels.withColumnRenamed("node", "dst"), "dst")
               .groupBy("src").agg(F.min("label").alias("__nb")))
        lowered = (labels.join(nb.withColumnRenamed("src", "node"), "node", "left")
                         .select("node", F.least("label", F.coalesce("__nb", "label")).alias("label")))
        target = lowered.select(F.col("node").alias("label"), F.col("label").alias("__jump"))
        jumped = (lowered.join(target, "label", "left")
                         .select("node", F.least("label", F.coalesce("__jump", "label")).alias("label"))
                         .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "__old"), "node")
                         .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))


def pagerank(edges: DataFrame, *, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 1000, rounds_per_check: int = 10) -> DataFrame:
    """(node, score) PageRank on an undirected weighted graph.

    ``edges`` has ``src``, ``dst`` and ``weight``; each pair is an undirected
    edge. score(v) = (1 - d)/N + d * sum_u score(u) * w(u, v) / W(u). Scores
    are normalised to sum to 1. Iterates until the L1 change between checks
    is below ``tol``.
    """
    shared_root(edges.sparkSession)
    e = edges.select("src", "dst", F.col("weight").cast("double"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = both.groupBy("src").agg(F.sum("weight").alias("__w"))
    trans = (both.join(out_w, "src")
                 .select("src", "dst", (F.col("weight") / F.col("__w")).alias("p"))
                 .checkpoint())
    nodes = trans.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    rounds = 0
    while rounds < max_rounds:
        nxt = scores
        for _ in range(rounds_per_check):
            # every node has a neighbour (edges are undirected), so every
            # node receives a contribution and no outer join is needed
            nxt = (trans.join(nxt.withColumnRenamed("node", "src"), "src")
                        .groupBy(F.col("dst").alias("node"))
                        .agg((F.lit((1.0 - damping) / n)
                              + F.lit(damping) * F.sum(F.col("p") * F.col("score"))).alias("score")))
        nxt = nxt.checkpoint()
        rounds += rounds_per_check
        delta = (nxt.join(scores.withColumnRenamed("score", "__old"), "node")
                    .agg(F.sum(F.abs(F.col("score") - F.col("__old")))).first()[0])
        scores = nxt
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
