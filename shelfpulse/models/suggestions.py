"""Per-user product recommendations based on category affinity and product popularity.

Products are ranked within groups (the ``shelf`` column): one per category, plus a global group. A
product's score is the user's affinity for the group times the product's share of the group's
viewers, taking the maximum over its groups.

A group's ranking is the same for all users. If a user has seen s of its products, their top n
unseen ones are among the first s + n, so the cost of the exact top n scales with the number of
views instead of with users times products.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    mode,
    sequence,
    when,
)

from shelfpulse.functions.columns import safe_divide
from shelfpulse.functions.times import time_literal
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import with_row_number
from shelfpulse.operators.ranking import TOP_N, ranking_order, top_n_per_group
from shelfpulse.scratch import materialize

_GLOBAL_GROUP = "shop"

# Fixed affinity for the global group. Category affinity is the number of products seen in it.
_GLOBAL_AFFINITY = 3.0

# Long ranges of candidate positions are exploded in chunks of this size.
_POSITION_CHUNK_SIZE = 4096


def select_training_views(views: DataFrame, held_out_hours: int) -> DataFrame:
    """Return known users' views that are more than ``held_out_hours`` older than the latest one."""
    user_views = views.filter(col("user_id").isNotNull())
    (max_time,) = user_views.agg(F.max("event_time")).first()
    if max_time is None:
        return user_views
    return user_views.filter(
        col("event_time") < time_literal(max_time - timedelta(hours=held_out_hours))
    )


def suggest(views: DataFrame, n: int = TOP_N, skip_top: int = TOP_N) -> DataFrame:
    """Return user_id, rank, product_id and score for each user's top ``n`` unseen products.

    The ``skip_top`` most viewed products are excluded, since everyone sees them anyway.
    """
    interactions = materialize(
        views.filter(col("user_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(count("*").alias("views"), F.max("category_id").alias("category_id"))
    )
    products = _select_candidates(interactions, skip_top)
    scores = (
        _explode_candidate_positions(_compute_affinities(interactions, products), n)
        .join(_rank_within_groups(products), ["shelf", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(col("interest") * col("share")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    return top_n_per_group(scores, ["user_id"], ranking_order("score"), n).select(
        "user_id", "rank", "product_id", "score"
    )


def _select_candidates(interactions: DataFrame, skip_top: int) -> DataFrame:
    """Return counts and modal category per product, excluding the ``skip_top`` most viewed."""
    products = materialize(
        interactions.groupBy("product_id").agg(
            F.sum("views").alias("views"),
            count("*").alias("viewers"),
            mode("category_id", deterministic=True).cast("string").alias("category"),
        )
    )
    most_viewed = products.orderBy(ranking_order("views")).limit(skip_top).collect()
    return products.filter(
        ~col("product_id").isin([row.product_id for row in most_viewed])
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    groups = array(col("category"), lit(_GLOBAL_GROUP))
    return df.withColumn("shelf", explode(groups)).dropna(subset="shelf")


def _rank_within_groups(products: DataFrame) -> DataFrame:
    """Rank each group's products by viewers, returning shelf, position, product_id and share."""
    numbered = with_row_number(
        _explode_product_groups(products), ["shelf", *ranking_order("viewers")], "place"
    )
    with_totals = with_group_totals(
        numbered,
        "shelf",
        "product_id",
        sums={"total": "viewers"},
        minima={"first": "place"},
    )
    position = (col("place") - col("first") + 1).alias("position")
    share = safe_divide("viewers", "total").alias("share")
    return materialize(with_totals.select("shelf", position, "product_id", share))


def _compute_affinities(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return user_id, shelf, interest and seen_there. Every user gets a global group row."""
    joined = interactions.select("user_id", "product_id").join(
        products, "product_id", "left"
    )
    affinity = when(col("shelf") == _GLOBAL_GROUP, _GLOBAL_AFFINITY).otherwise(
        col("seen_there")
    )
    return (
        _explode_product_groups(joined)
        .groupBy("user_id", "shelf")
        .agg(count("viewers").alias("seen_there"))
        .withColumn("interest", affinity)
    )


def _explode_candidate_positions(affinities: DataFrame, n: int) -> DataFrame:
    def explode_sequence(start: Column, stop: Column, step: int) -> Column:
        return explode(sequence(start, stop, lit(step)))

    max_position = col("seen_there") + n
    chunk_start = col("piece")
    return affinities.withColumn(
        "piece", explode_sequence(lit(1), max_position, _POSITION_CHUNK_SIZE)
    ).withColumn(
        "position",
        explode_sequence(
            chunk_start, least(max_position, chunk_start + _POSITION_CHUNK_SIZE - 1), 1
        ),
    )
