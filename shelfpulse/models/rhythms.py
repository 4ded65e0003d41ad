"""Clustering of products by their hour-of-day view profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)

from shelfpulse.functions.times import HOURS_PER_DAY
from shelfpulse.scratch import materialize


def build_daily_profiles(views: DataFrame, min_views: int) -> DataFrame:
    """Return product_id, views, peak_hour and profile, the share of views per UTC hour of day."""
    views_by_hour = array(
        *(expr(f"count_if(hour = {hour})") for hour in range(HOURS_PER_DAY))
    )
    return (
        views.withColumn("hour", F.hour("event_time"))
        .groupBy("product_id")
        .agg(F.count("*").alias("views"), views_by_hour.alias("by_hour"))
        .filter(col("views") >= min_views)
        .select(
            "product_id",
            "views",
            (array_position("by_hour", array_max("by_hour")) - 1).alias("peak_hour"),
            transform("by_hour", lambda count: count / col("views")).alias("profile"),
        )
    )


def cluster_daily_profiles(
    views: DataFrame, n_clusters: int = 4, min_views: int = 20, seed: int = 7
) -> DataFrame:
    """Return the k-means cluster and centroid distance of products with at least ``min_views``."""
    assigned = _assign_clusters(
        materialize(build_daily_profiles(views, min_views)), n_clusters, seed
    )
    # Recompute the centroids, since the model's own predate its final assignment.
    # There is one per cluster, which bounds the broadcast size.
    centroid = array(*(expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY)))
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    return assigned.join(broadcast(centroids), "cluster_id").select(
        "product_id",
        "views",
        "peak_hour",
        col("cluster_id").cast("long"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    # KMeans fails unless it finds k distinct initial centroids. Cap k at the number of distinct
    # profiles, and allow one initialization step per centroid so that each can be sampled.
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=k, initSteps=k, seed=seed, predictionCol="cluster_id")
    return kmeans.fit(points).transform(points)
