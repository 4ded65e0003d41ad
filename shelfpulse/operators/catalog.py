"""Product catalog operations: name lookups, upserts and coverage checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    struct,
    when,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.scratch import materialize


def with_product_names(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Add product_name, falling back to the id as a string if the name or the catalog is missing.

    The catalog can grow without bound, so it has no broadcast hint: Spark broadcasts it only while
    it is under the auto-broadcast threshold. Callers should aggregate before adding names. If
    ``df`` already has a product_name column, it is returned unchanged.
    """
    if "product_name" in df.columns:
        return df
    id_str = col("product_id").cast("string")
    if catalog is None:
        return df.withColumn("product_name", id_str)
    name_lookup = catalog.select(col("product_id").alias("listed_id"), "product_name")
    return df.join(name_lookup, id_str == col("listed_id"), "left").select(
        *df.columns, coalesce("product_name", id_str).alias("product_name")
    )


def with_product_names_broadcast(df: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Apply ``with_product_names`` to a small DataFrame, such as the top N products per period.

    A plain left join would shuffle a large catalog. Instead, the ids are broadcast to filter the
    catalog with a semi join, and the matching entries (at most one per id) are broadcast back.
    """
    if catalog is None:
        return with_product_names(df, None)
    ids = broadcast(df.select(col("product_id").cast("string").alias("wanted_id")))
    matched_entries = catalog.join(
        ids, col("product_id") == col("wanted_id"), "left_semi"
    )
    return with_product_names(df, broadcast(matched_entries))


def filter_catalog_by_names(
    catalog: DataFrame | None, names: Sequence[str]
) -> DataFrame | None:
    """Return the catalog entries whose product_name or product_id is in ``names``.

    Id matches are included so that a product with a different name does not fall back to its id.
    The result is materialized so that Spark knows its size and can broadcast it when it is small.
    """
    if catalog is None:
        return None
    matches_name, matches_id = (
        col(column).isin(list(names)) for column in ("product_name", "product_id")
    )
    return materialize(catalog.filter(matches_name | matches_id))


def merge_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalog, recording each product's latest update_id and action.

    The highest update_id wins, even if its name is null or empty. Any update_id already in
    ``catalog`` from an earlier merge is compared too, so stale updates have no effect. Updates with
    a null product_id are ignored.
    """
    latest_updates = (
        updates.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max(struct("update_id", "product_name")).alias("update"))
    )
    existing_entries = catalog.select(
        "product_id", struct("update_id", "product_name").alias("entry")
    )
    update, entry = col("update"), col("entry")
    should_update = update["update_id"] == greatest(
        update["update_id"], entry["update_id"]
    )
    action = (
        when(entry.isNull(), "inserted")
        .when(should_update, "replaced")
        .otherwise("kept")
    )
    return (
        existing_entries.join(latest_updates, "product_id", "full")
        .withColumns(
            {"winner": when(should_update, update).otherwise(entry), "action": action}
        )
        .select("product_id", "winner.product_name", "winner.update_id", "action")
    )


def classify_catalog_coverage(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each viewed or listed product as 'unviewed', 'unlisted', 'unnamed' or 'named'."""
    viewed_products = (
        views.groupBy("product_id")
        .agg(count("*").alias("views"), F.max("event_time").alias("last_viewed"))
        .withColumn("product_id", col("product_id").cast("string"))
    )
    catalog_products = catalog.select(
        "product_id", col("product_name").isNotNull().alias("has_name")
    )
    status = (
        when(col("views").isNull(), "unviewed")
        .when(col("has_name").isNull(), "unlisted")
        .when(col("has_name"), "named")
        .otherwise("unnamed")
    )
    return viewed_products.join(catalog_products, "product_id", "full").select(
        "product_id",
        status.alias("status"),
        coalesce_zero("views").alias("views"),
        "last_viewed",
    )
