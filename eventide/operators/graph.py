"""Connected components of an edge list, as iterated DataFrame joins.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every node is repeatedly
re-pointed at the smallest id it can see, which shrinks the graph into one
star per component in O(log^2 n) rounds.  No step lists pairs of neighbours:
each emits at most one edge per input edge.  Lineage is cut by checkpointing
to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node u: m = min(N(u) + u); link every larger neighbour v > u to m.
    e = _undirected(edges)
    mins = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (e.where(F.col("dst") > F.col("src")).join(mins, "src")
             .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node u: among neighbours v <= u, m = min; link u and those v to m.
    e = _undirected(edges).where(F.col("dst") <= F.col("src"))
    mins = e.groupBy("src").agg(F.min("dst").alias("m"))
    linked = (e.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
               .unionByName(mins.select("src", F.col("m").alias("dst"))))
    return linked.where(F.col("src") != F.col("dst")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Edge count and a sum of edge hashes: one small aggregate per round."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def connected_components(spark: SparkSession, edges: DataFrame,
                         max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the
    component id is the smallest node id of the component."""
    nodes = _undirected(edges).select(F.col("src").alias("node")).distinct()
    cur = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    # Orient every edge from the larger to the smaller id.
    cur = cur.select(F.greatest("src", "dst").alias("src"),
                     F.least("src", "dst").alias("dst")).distinct().checkpoint()
    cur_sig = _signature(cur)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(cur)).checkpoint()
        nxt_sig = _signature(nxt)
        # Equal (count, hash sum) is checked exactly before stopping.
        if nxt_sig == cur_sig and _same_edges(cur, nxt):
            cur = nxt
            break
        cur, cur_sig = nxt, nxt_sig
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # After convergence every edge points a node at its component's minimum.
    parent = cur.groupBy("src").agg(F.min("dst").alias("component"))
    return (nodes.join(parent, nodes.node == parent.src, "left")
                 .select("node", F.coalesce("component", "node").alias("component")))
