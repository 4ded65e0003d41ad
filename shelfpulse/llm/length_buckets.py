"""Length-bucketed training batches that minimize padding for a given number of buckets.

Every sequence is padded to the length of its bucket. The length histogram has at most
``max_length`` rows regardless of corpus size, and dynamic programming over it finds the bucket
lengths that minimize padding. Within each bucket, sequences are then shuffled and split into
batches that fit a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    xxhash64,
)

from shelfpulse.llm.ragged import lengths_to_offsets
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.operators.ordered import with_row_number


def batch_by_length(
    lengths_df: DataFrame,
    max_length: int = 2048,
    max_buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given as doc_id and n_tokens, to batches, returning one row per sequence.

    Each document gets one end token and is split into sequences of ``max_length`` plus a remainder,
    so no tokens are dropped. The output columns are the sequence's doc_id, token_start and
    n_tokens; bucket (zero-based) and its padded_length; batch_id (consecutive from 0); and slot,
    the sequence's index in its batch. A batch holds at most ``token_budget`` tokens including
    padding, and only the last batch of a bucket can be partial.

    A null or negative n_tokens is treated as 0, leaving only the end token. Duplicate rows and null
    ids are batched like any other row. Other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or max_buckets < 1:
        raise ValueError("need 1 <= max_length <= token_budget and at least one bucket")
    total_tokens = (greatest(col("n_tokens").cast("bigint"), lit(0)) + 1).alias("total")
    starts = sequence(lit(0), col("total") - 1, lit(max_length))
    sequences_df = (
        checkpoint_to_parquet(lengths_df.select("doc_id", total_tokens))
        .select("doc_id", "total", explode(starts).alias("token_start"))
        .withColumn(
            "n_tokens", least(col("total") - col("token_start"), lit(max_length))
        )
        .drop("total")
    )
    histogram = {
        length: count
        for length, count in sequences_df.groupBy("n_tokens").count().collect()
    }
    bounds = np.array(find_optimal_bounds(histogram, max_buckets), np.int64)
    bucket_sizes = np.zeros(len(bounds), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(bounds, length)] += count
    batch_sizes = token_budget // bounds

    bucketed_df = sequences_df.withColumns(
        {
            "bucket": size(
                F.filter(_array_literal(bounds), lambda bound: bound < col("n_tokens"))
            ),
            "draw": xxhash64(lit(seed), "doc_id", "token_start"),
        }
    )
    sort_keys = ["bucket", "draw", "doc_id", "token_start", "n_tokens"]
    bucket = col("bucket")
    rank = (
        col("position") - 1 - _array_literal(lengths_to_offsets(bucket_sizes))[bucket]
    )
    batch_size = _array_literal(batch_sizes)[bucket]
    first_batch_id = _array_literal(
        lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    )[bucket]
    return with_row_number(bucketed_df, sort_keys, "position").select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        _array_literal(bounds)[bucket].alias("padded_length"),
        (first_batch_id + call_function("div", rank, batch_size)).alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )


def find_optimal_bounds(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` ascending bucket lengths that minimize total padding."""
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    # cost[i]: minimum padded token count for the i shortest lengths with the buckets added so far.
    cost = cum_counts * np.array([0, *lengths])
    splits = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(1, min(max_buckets, len(lengths))):
        cost, split = _add_bucket(cost, cum_counts, lengths)
        splits.append(split)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = splits.pop()[end]
    return bounds[::-1]


def _add_bucket(
    cost: np.ndarray, cum_counts: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's cost with one more bucket, and the start index of its last bucket.

    The optimal split is non-decreasing in the end index, which allows divide and conquer: solving
    the midpoint splits the search range in two.
    """
    new_cost = np.zeros_like(cost)
    split = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            end = (first + last) // 2
            starts = slice(low, min(high + 1, end))
            totals = (
                cost[starts] + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
            )
            new_cost[end], split[end] = totals.min(), low + totals.argmin()
            stack += [
                (first, end - 1, low, split[end]),
                (end + 1, last, split[end], high),
            ]
    return new_cost, split


def _array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<bigint>")
