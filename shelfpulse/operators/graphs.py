"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.scratch import materialize


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank score column to ``nodes``, which must have a node column.

    ``edges`` has source, target and share columns, where share is an edge weight that sums to 1 per
    source. A dangling node's score is distributed evenly across all nodes.
    """
    num_nodes = max(nodes.count(), 1)
    # Each score is a uniform base score plus the inflow from incoming edges. Scores sum to 1, so
    # the base score can be derived from the total inflow.
    base_score, inflow = 1 / num_nodes, None

    def with_score(df: DataFrame) -> DataFrame:
        if inflow is None:
            return df.withColumn("score", lit(base_score))
        score = coalesce_zero("inflow") + base_score
        return df.join(inflow, "node", "left").withColumn("score", score).drop("inflow")

    for _ in range(iterations):
        observation = Observation()
        inflow = materialize(
            with_score(edges.withColumnRenamed("source", "node"))
            .groupBy(col("target").alias("node"))
            .agg((F.sum(col("score") * col("share")) * damping).alias("inflow"))
            .observe(observation, coalesce_zero(F.sum("inflow")).alias("total"))
        )
        base_score = (1 - observation.get["total"]) / num_nodes
    return with_score(nodes)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``edges`` must have two columns. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): paths shrink geometrically with each
    iteration, the edge count never grows, and no adjacency list is ever collected.
    """
    current_edges = materialize(_canonicalize_edges(edges, *edges.columns))
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("hub", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), "hub", "neighbour", minima={"least": "neighbour"}
    )
    return (
        edges_with_min.filter(col("neighbour") > col("hub"))
        .select(col("neighbour").alias("node"), least("hub", "least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(edges, "node", "root", minima={"least": "root"})
    members = edges_with_min.select(
        explode(array("node", "root")).alias("member"), "least"
    )
    return _canonicalize_edges(members, "member", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
        .filter((col("least") < col("hub")) & (col("degree") > 1))
        .isEmpty()
    )
