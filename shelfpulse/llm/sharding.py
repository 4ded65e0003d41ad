"""Stratified training shards that preserve each source's proportion of the corpus.

The rows of each source are ranked in a seeded random order. Row r of n gets a global sort key of
about r / n, which interleaves the sources evenly. Any contiguous range of that order, and therefore
every shard and every part of a shard, contains each source in proportion.

Only DataFrame functions are used. Both rankings are range-partitioned and the source sizes are
attached with a salted join, so even a very large source is never processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from shelfpulse.llm.documents import unwrapped, wrap_in_struct
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import with_row_number


def with_shards(
    df: DataFrame, shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add shard and slot, the row's consecutive position in the shard's read order, both zero-based.

    Shard sizes differ by at most one row. The result depends on doc_id, ``source_col`` and the
    seed, but not on input order or partitioning. Null sources and IDs are treated as ordinary
    values. Rows with the same source and ID are ordered by row hash, and each gets its own slot.

    All columns are shuffled by two sorts, so drop large text columns or use ``write_shards``.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    hashed = wrap_in_struct(
        df,
        struct(source_col).alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        _row_hash().alias("content"),
    )
    ranked = with_row_number(hashed, ["stratum", "draw", "content"], "rank")
    total_rows = max(ranked.count(), 1)
    with_source_stats = with_group_totals(
        ranked, "stratum", "rank", {"size": lit(1)}, {"first": "rank"}
    )
    # Give each source its own offset; otherwise all tiny sources would cluster in the middle.
    source_offset = xxhash64(lit(seed), "stratum") / 2.0**64 + 0.5
    sort_key = (col("rank") - col("first") + source_offset) / col("size")
    with_sort_key = with_source_stats.select(
        "document", "rank", sort_key.alias("place")
    )
    interleaved = with_row_number(with_sort_key, ["place", "rank"], "position")
    sharded = interleaved.withColumn(
        "shard", expr(f"(position - 1) * {shards} div {total_rows}")
    )
    slot = expr(f"position - 1 - (shard * {total_rows} + {shards - 1}) div {shards}")
    return unwrapped(sharded, {"shard": col("shard").cast("int"), "slot": slot})


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, source_col: str = "source"
) -> None:
    """Write the rows as Parquet, partitioned into ``shard=N`` directories. ``path`` must not exist.

    Reading a shard's files in name order yields its rows in slot order. Slots are computed on keys
    only, so full rows are shuffled just for the join with their slots and for the final write.
    """
    key = struct("doc_id", _row_hash().alias("content")).alias("key")
    assignments = with_shards(
        docs.select(key, "doc_id", col(source_col).alias("source")), shards, seed
    )
    sharded = wrap_in_struct(docs, key).dropDuplicates(["key"]).join(assignments, "key")
    (
        unwrapped(sharded, {"shard": col("shard"), "slot": col("slot")})
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(str(path))
    )


def _row_hash() -> Column:
    return xxhash64(to_json(struct("*")))
