"""Connected components of a large undirected graph, with DataFrames.

Uses the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which needs
O(log^2 n) rounds.  Each round is a handful of grouped aggregates and joins;
per-node minima are combined before their shuffle, and a node with very many
neighbours is split by adaptive skew-join handling.  Lineage is cut with a
reliable checkpoint every round, so a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(low, "u")
    star = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(joined.select("u", F.col("m").alias("v"))))
    return star.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one target and no target is also a source.

    Small-star output points every edge from a larger to a smaller node, so
    such an edge set is a forest of stars whose roots are their components'
    minima: the labelling is final.
    """
    nodes = (edges.select(F.col("u").alias("node"), F.lit(1).alias("source"))
             .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("source"))))
    # The edges are distinct, so a node's rows as a source count its targets.
    unsettled = (nodes.groupBy("node").agg(F.sum("source").alias("targets"), F.min("source").alias("only_source"))
                 .where("targets > 1 or (targets = 1 and only_source = 0)"))
    return unsettled.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``u``, ``v`` of one ordered type) with
    the smallest node of its component.  Returns ``node, component``.

    Every round that is not the last merges stars, so the loop ends.
    """
    checkpoint_root(edges.sparkSession)
    initial = edges.select("u", "v").distinct().checkpoint()
    current = initial.where(F.col("u") != F.col("v"))
    nodes = initial.select(F.col("u").alias("node")).unionByName(initial.select(F.col("v").alias("node"))).distinct()
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    # At convergence every edge points from a node to its component's minimum.
    pointers = current.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.join(pointers, nodes["node"] == pointers["u"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
