"""Test bucket bounds against brute force, and batching invariants, on synthetic lengths."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.length_buckets import batch_by_length, find_optimal_bounds
from shelfpulse.schemas import LONG, STRING, schema
from tests.support import create_df

LENGTHS_SCHEMA = schema(
    doc_id=LONG, n_tokens=LONG, bucket=STRING, total=STRING, position=STRING
)


def count_padded_tokens(histogram: dict[int, int], bounds: list[int]) -> int:
    return sum(
        bounds[bisect_left(bounds, length)] * count
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_optimal_bounds_minimise_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    min_tokens = min(
        count_padded_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )
    bounds = find_optimal_bounds(histogram, num_buckets)
    assert (
        len(bounds) <= num_buckets
        and count_padded_tokens(histogram, bounds) == min_tokens
    )


def test_assigns_each_token_to_one_batch_within_budget(spark):
    rng = random.Random(1)
    lengths = [(doc_id, rng.choice([7, rng.randrange(90)])) for doc_id in range(600)]
    lengths += [
        (None, 5),
        (-1, None),
        (-2, 0),
        (-3, 63),
        (-4, 64),
        (-5, 50_000),
        *lengths[:3],
    ]
    actual = batch_by_length(
        create_df(spark, lengths, LENGTHS_SCHEMA), 64, 4, token_budget=300
    ).collect()

    totals = [(doc_id, (n_tokens or 0) + 1) for doc_id, n_tokens in lengths]
    chunks = [
        (doc_id, start, min(n - start, 64))
        for doc_id, n in totals
        for start in range(0, n, 64)
    ]
    assert Counter(row[:3] for row in actual) == Counter(chunks)
    bounds = find_optimal_bounds(Counter(row.n_tokens for row in actual), 4)
    batches = defaultdict(list)
    for row in actual:
        assert row.bucket == bisect_left(bounds, row.n_tokens)
        assert row.padded_length == bounds[row.bucket]
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert sum(
        len(slots) < 300 // length for (_, length), slots in batches.items()
    ) <= len(bounds)
    for (_, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 300
