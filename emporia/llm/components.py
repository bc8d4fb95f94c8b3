"""Connected components of a large graph, by alternating star contractions.

Every step joins and aggregates edges with Spark; neither links nor labels
ever reach the driver, and each step's result is checkpointed, so a lost
executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.streaming.work import checkpoint_root

SALTS = 64


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links every node's neighbours to the smallest node among them and itself.

    A node's edges are dealt to up to ``SALTS`` tasks, so a hub with very many neighbours fills none.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    hubs = salted.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("hub"), F.collect_set("salt").alias("salts"))
    linked = salted.join(hubs.select("a", "hub", F.explode("salts").alias("salt")), ["a", "salt"])
    if larger_only:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("hub").alias("b"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has at most one edge to a smaller one, which has none itself."""
    role = lambda node, up, down: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(down).alias("down"))
    ends = edges.select(F.inline(F.array(role("a", 1, 0), role("b", 0, 1))))
    nodes = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (nodes.agg(F.max("roles")).first()[0] or 1) == 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node that ``edges`` links.

    ``edges`` has two columns of node ids, in any direction, repeats, loops
    and nulls allowed.  Nodes that no edge links to another are not returned.
    """
    checkpoint_root(edges.sparkSession)
    left, right = edges.columns
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = edges.where("a <> b").distinct().checkpoint()
    while not _are_stars(edges):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _point_to_smallest(both, larger_only=True).where("a <> b")
        edges = _point_to_smallest(large, larger_only=False).where("a <> b").distinct().checkpoint()
    roots = edges.select(F.col("b").alias("a")).distinct().select("a", F.col("a").alias("b"))
    return edges.union(roots).toDF("node", "component")
