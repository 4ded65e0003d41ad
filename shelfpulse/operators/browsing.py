"""Session-based product relationships: co-views, connected components and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack

from shelfpulse.operators.co_views import SHORT_SESSION_THRESHOLD, co_view_pairs
from shelfpulse.operators.graphs import find_component_roots, pagerank
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import with_previous_row
from shelfpulse.operators.ranking import TOP_N, ranking_order, top_n_per_group
from shelfpulse.scratch import materialize


def top_partners(
    views: DataFrame,
    n: int = TOP_N,
    min_shared: int = 2,
    short_session: int = SHORT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return each product's top ``n`` co-viewed products, ranked by shared sessions."""
    # Keeping the n + 1 representatives with the smallest ids is enough: at least n differ from the
    # product itself, and they outrank any product they represent.
    pairs = co_view_pairs(views, min_shared, n + 1, ["product_id"], short_session)
    pair_cols = ["product_id", "other_product_id"]
    symmetric_pairs = pairs.select(
        stack(lit(2), *pair_cols, *reversed(pair_cols)).alias(*pair_cols),
        "shared_sessions",
        "overlap",
    )
    order = ranking_order("shared_sessions", "other_product_id")
    return top_n_per_group(symmetric_pairs, ["product_id"], order, n).select(
        "product_id", "rank", "other_product_id", "shared_sessions", "overlap"
    )


def product_families(
    views: DataFrame,
    min_shared: int = 3,
    min_overlap: float = 0.1,
    short_session: int = SHORT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return every viewed product with the id, size and total views of its family.

    A family is a connected component of the co-view graph. Two products have an edge if their
    shared sessions reach ``min_shared`` in number and ``min_overlap`` as a fraction of all their
    sessions.
    """
    # A representative with fewer sessions has at least as much overlap, so every edge it replaces
    # is covered by a path through it and the connected components are unchanged.
    rarest_first = ["sessions", "product_id"]
    pairs = co_view_pairs(
        views, min_shared, 1, rarest_first, short_session, min_overlap
    )
    edges = pairs.select("product_id", "other_product_id")
    members = materialize(
        views.groupBy("product_id")
        .agg(F.count("*").alias("views"))
        .join(
            find_component_roots(edges).toDF("product_id", "root"), "product_id", "left"
        )
        .select("product_id", coalesce("root", "product_id").alias("group_id"), "views")
    )
    totals = {"group_size": lit(1), "group_views": "views"}
    return with_group_totals(members, "group_id", "product_id", sums=totals).drop(
        "views"
    )


def count_transitions(views: DataFrame) -> DataFrame:
    """Count in-session transitions between different products, as source, target and steps."""
    order = ["user_session", "event_time", "product_id"]
    with_previous = with_previous_row(views.select(order).dropna().distinct(), order)
    return (
        with_previous.filter(col("previous.user_session") == col("user_session"))
        .select(
            col("previous.product_id").alias("source"),
            col("product_id").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("steps"))
    )


def compute_product_pagerank(
    views: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each viewed product's PageRank and weighted in/out-degree in the transition graph."""
    transitions = materialize(count_transitions(views))
    count = col("steps")
    zero = lit(0).cast("long")
    endpoints = stack(lit(2), col("target"), count, zero, col("source"), zero, count)
    nodes = materialize(
        transitions.select(endpoints.alias("node", "steps_in", "steps_out"))
        .union(views.select("product_id", zero, zero))
        .groupBy("node")
        .agg(F.sum("steps_in").alias("steps_in"), F.sum("steps_out").alias("steps_out"))
    )
    edges = materialize(
        transitions.join(nodes, col("source") == col("node")).select(
            "source", "target", (count / col("steps_out")).alias("share")
        )
    )
    return pagerank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )
