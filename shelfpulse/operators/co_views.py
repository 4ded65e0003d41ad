"""Exact shared-session counts for product pairs, without a full self-join of long sessions.

A crawler session can contain most of the catalog, and the number of pairs is quadratic in session
length. Sessions are therefore split by length:

* A short session has at most ``SHORT_SESSION_THRESHOLD`` products. That bounds the number of pairs
  per view, so the cost is linear in the size of the log.
* A long session only generates candidate pairs that could change the result. Its contribution to
  each candidate's count is then looked up.

Candidates are pruned in two ways. Sort each product's long sessions by descending length, and
define its *prefix* at a session (the trail column) as the sessions up to and including that one. If
a pair shares only long sessions, both prefixes at the last shared session contain all of them.

1. A pair must share ``min_shared`` sessions and a ``min_overlap`` fraction of each product's
   sessions, so shorter prefixes generate no candidates. This is the prefix filter used in set
   similarity joins; it means that the longest session is never expanded into pairs.
2. Products with the same prefix are interchangeable within those sessions, so the top-ranked few
   represent the rest. Any number of crawls of the same products gives those products one prefix.

Pruning is lossless: the results equal those of counting every pair in every session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.partitions import partitions_for
from shelfpulse.scratch import materialize

# Human sessions stay below this, so only crawlers incur the higher per-pair cost of long sessions.
SHORT_SESSION_THRESHOLD = 256

# Long sessions are split into blocks of roughly this many products, each with its own join key.
_BLOCK_SIZE = 256

_PAIR_KEY = ["product_id", "other_product_id"]
_SESSION_PRODUCT_KEY = ["user_session", "product_id"]


def co_view_pairs(
    views: DataFrame,
    min_shared: int,
    num_representatives: int,
    order_by: Sequence[str],
    short_session_threshold: int = SHORT_SESSION_THRESHOLD,
    min_overlap: float = 0.0,
) -> DataFrame:
    """Return pairs (product_id < other_product_id) with shared_sessions and Jaccard overlap.

    A pair that meets ``min_shared`` and ``min_overlap`` is omitted only if each of its products is
    paired with, or is itself one of, ``num_representatives`` products that also appear in all the
    shared sessions and sort before the other product by ``order_by``. ``order_by`` may use
    product_id and sessions (the product's session count), and must start with sessions when
    ``min_overlap`` is set.
    """
    spark = views.sparkSession
    is_long = col("length") > short_session_threshold
    entries, entry_count = _materialize_and_sum(
        views.select(_SESSION_PRODUCT_KEY).dropna().distinct(), lit(1)
    )
    with partitions_for(spark, entry_count):
        entries_with_length, ordered_pair_count = _materialize_and_sum(
            with_group_totals(entries, *_SESSION_PRODUCT_KEY, sums={"length": lit(1)}),
            when(~is_long, col("length") - 1),
        )
    products = materialize(
        entries.groupBy("product_id")
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= min_shared)
    )
    shared_sessions = col("shared_sessions")
    # Pairs far outnumber views and most occur once, so aggregation barely reduces a task's data.
    with partitions_for(spark, ordered_pair_count // 2):
        counts = _count_short_session_pairs(entries_with_length.filter(~is_long))
        if not entries_with_length.filter(is_long).isEmpty():
            long_entries = materialize(
                entries_with_length.filter(is_long).join(products, "product_id")
            )
            candidates = _generate_candidate_pairs(
                long_entries, min_shared, min_overlap, num_representatives, order_by
            )
            counts = materialize(_sum_pair_counts(counts.unionByName(candidates)))
            counts = counts.unionByName(
                _count_long_session_pairs(counts, long_entries, min_shared)
            )
        pairs = materialize(
            _sum_pair_counts(counts).filter(shared_sessions >= min_shared)
        )

    union_size = col("sessions") + col("other_sessions") - shared_sessions
    return (
        pairs.join(products, "product_id")
        .join(products.toDF("other_product_id", "other_sessions"), "other_product_id")
        .select(
            *_PAIR_KEY, shared_sessions, (shared_sessions / union_size).alias("overlap")
        )
        .filter(col("overlap") >= min_overlap)
    )


def _materialize_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the sum of ``value``, observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, coalesce_zero(F.sum(value)).alias("total"))
    )
    return materialized_df, observation.get["total"]


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_PAIR_KEY).agg(
        F.sum("shared_sessions").alias("shared_sessions")
    )


def _count_short_session_pairs(entries: DataFrame) -> DataFrame:
    """Emit a row with shared_sessions = 1 for each product pair in each short session."""
    remaining_products = F.slice("basket", col("index") + 2, size("basket"))
    return (
        entries.groupBy("user_session")
        .agg(sort_array(collect_list("product_id")).alias("basket"))
        .select("basket", posexplode("basket").alias("index", "product_id"))
        .select("product_id", explode(remaining_products).alias("other_product_id"))
        .withColumn("shared_sessions", lit(1))
    )


def _generate_candidate_pairs(
    long_entries: DataFrame,
    min_shared: int,
    min_overlap: float,
    num_representatives: int,
    order_by: Sequence[str],
) -> DataFrame:
    """Emit shared_sessions = 0 for each pair that could qualify through long sessions alone."""
    # Every long session has hundreds of products, so no single product can skew this window.
    prefix_window = (
        Window.partitionBy("product_id")
        .orderBy(desc("length"), "user_session")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Identify a prefix of any length by a 128-bit fingerprint: the XOR of its session hashes.
    prefix_hashes = (
        bit_xor(xxhash64(lit(seed), "user_session")).over(prefix_window)
        for seed in (0, 1)
    )
    prefix_length = col("depth")
    probe_entries = materialize(
        long_entries.withColumns(
            {"trail": array(*prefix_hashes), "depth": count("*").over(prefix_window)}
        ).filter(
            (prefix_length >= min_shared)
            & (prefix_length / col("sessions") >= min_overlap)
        )
    )
    prefix_key = ["user_session", "trail"]
    num_blocks = ceil(col("length") / _BLOCK_SIZE)
    representatives = top_n_per_group(
        probe_entries, prefix_key, order_by, num_representatives
    ).select(
        "user_session",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("product_id").alias("offer"),
        col("sessions").alias("offer_sessions"),
    )
    size_cols = ("sessions", "offer_sessions")
    return (
        probe_entries.withColumn("block", pmod(xxhash64("product_id"), num_blocks))
        .join(representatives, ["user_session", "block"])
        .filter(col("product_id") != col("offer"))
        .filter(least(*size_cols) / greatest(*size_cols) >= min_overlap)
        .select(
            least("product_id", "offer").alias("product_id"),
            greatest("product_id", "offer").alias("other_product_id"),
            lit(0).alias("shared_sessions"),
        )
    )


def _count_long_session_pairs(
    pairs: DataFrame, long_entries: DataFrame, min_shared: int
) -> DataFrame:
    """Emit shared_sessions = 1 for each long session that contains both products of a pair.

    Expands the sessions of the less frequent product, then semi joins against the other's sessions.
    """
    # Materialize first: Spark can split a hot product's skewed join partition only if the other
    # side is not an aggregate.
    degrees = materialize(
        long_entries.groupBy("product_id").agg(count("*").alias("degree"))
    )
    is_left_rarer = col("degree") <= col("other_degree")
    left_id, right_id = (col(name) for name in _PAIR_KEY)
    entries = long_entries.select(_SESSION_PRODUCT_KEY)
    return (
        pairs.join(degrees, "product_id")
        .join(degrees.toDF("other_product_id", "other_degree"), "other_product_id")
        .filter(col("shared_sessions") + least("degree", "other_degree") >= min_shared)
        .select(
            *_PAIR_KEY,
            when(is_left_rarer, left_id).otherwise(right_id).alias("rarer"),
            when(is_left_rarer, right_id).otherwise(left_id).alias("commoner"),
        )
        .join(entries.toDF("user_session", "rarer"), "rarer")
        .join(
            entries.toDF("user_session", "commoner"),
            ["user_session", "commoner"],
            "left_semi",
        )
        .select(*_PAIR_KEY, lit(1).alias("shared_sessions"))
    )
