"""Connected components of nodes linked through shared groups.

Every group is first turned into a star around its least node (one edge per
member, never one per pair of members). The components of the resulting graph
are found with the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014):

* large-star: each node links its larger neighbours to the least node of its
  neighbourhood;
* small-star: each node links itself and its not-larger neighbours to the least
  of them.

The number of rounds grows with the logarithm of the component size, not with
its diameter, so long chains of linked listings converge quickly. Each round is
one aggregation (least neighbour per node, combined map-side) and one join. The
aggregate is written before it is joined, since adaptive execution splits the
partition of a node with a huge neighbourhood only where both inputs come straight
from a shuffle. The edge table is checkpointed to the shared checkpoint folder every
round, so the plan and any recomputation stay the size of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")).checkpoint()
    out = edges.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Each undirected edge is handled once, by its larger end.
    lower = edges.where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = lower.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = least.select("u", F.col("m").alias("v"))
    return _symmetric(linked.unionByName(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its least node: each node
    either has no smaller neighbour (a centre) or exactly one neighbour, which
    is smaller (a leaf). One aggregation over the edges, exact."""
    per_node = edges.groupBy("u").agg(
        F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count(F.lit(1)).alias("degree")
    )
    bad = per_node.where((F.col("smaller") > 0) & ((F.col("smaller") > 1) | (F.col("degree") > 1)))
    return bad.limit(1).count() == 0


def connected_components(
    edges: DataFrame, node: str, group: str, max_rounds: int = 100
) -> DataFrame:
    """(node, label) for every node of ``edges(node, group)``; the label is the
    least node of its component (any orderable type: string, struct, ...)."""
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    centre = links.groupBy("g").agg(F.min("n").alias("c")).checkpoint()
    stars = links.join(centre, "g").select(F.col("n").alias("u"), F.col("c").alias("v"))
    nodes = links.select(F.col("n").alias("u")).distinct()
    graph = _symmetric(stars).checkpoint()
    for _ in range(max_rounds + 1):
        if _is_star_forest(graph):
            least = graph.groupBy("u").agg(F.min("v").alias("m"))
            return nodes.join(least, "u", "left").select(
                F.col("u").alias(node), F.least(F.col("u"), F.col("m")).alias("label")
            )
        graph = _small_star(_large_star(graph).checkpoint()).checkpoint()
    raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
