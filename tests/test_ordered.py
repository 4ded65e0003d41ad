"""Tests that partitioned ordering, group totals and rankings match an in-memory reference."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import (
    with_row_number,
    with_previous_row,
    with_running_aggregates,
)
from shelfpulse.operators.ranking import (
    ranking_order,
    rank_selected_products,
    top_n_per_group,
)
from shelfpulse.schemas import LONG, schema
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

DAILY_VIEWS_SCHEMA = schema(day=LONG, product_id=LONG, views=LONG)


@pytest.fixture(params=[0, 1, 500])
def counts(request) -> list[tuple]:
    """Return rows with mostly tied view counts, skewed so that one day has most products."""
    rng = random.Random(2)
    ids = rng.sample(range(-1000, 1000), request.param)
    return [
        (rng.choice([0, 0, 0, 1, 2]), id_, rng.choice([1, 1, 1, -3, 0, 7]))
        for id_ in ids
    ]


def sort_by_views(counts: list[tuple]) -> list[tuple]:
    return sorted(counts, key=lambda row: (-row[2], row[1]))


def test_row_numbers(spark, counts):
    numbered_df = with_row_number(
        create_df(spark, counts, DAILY_VIEWS_SCHEMA), ranking_order("views"), "rank"
    )
    assert rows(numbered_df) == sorted(
        (*row, rank) for rank, row in enumerate(sort_by_views(counts), 1)
    )


def test_running_sums_and_maxima(spark, counts):
    sorted_rows = sort_by_views(counts)
    sums = accumulate(row[2] for row in sorted_rows)
    maxima = accumulate((r[1] for r in sorted_rows), max)
    result_df = with_running_aggregates(
        create_df(spark, counts, DAILY_VIEWS_SCHEMA),
        ranking_order("views"),
        {"sum": "views"},
        {"max": "product_id"},
    )
    assert rows(result_df) == sorted(
        (*row, *aggregates) for row, *aggregates in zip(sorted_rows, sums, maxima)
    )


def test_previous_row(spark, counts):
    sorted_rows = sorted(counts)
    result_df = with_previous_row(
        create_df(spark, counts, DAILY_VIEWS_SCHEMA), DAILY_VIEWS_SCHEMA.names
    )
    assert rows(result_df) == [
        (*row, previous) for row, previous in zip(sorted_rows, [None, *sorted_rows])
    ]


def test_group_totals(spark, counts):
    totals = Counter()
    for day, _, views in counts:
        totals[day] += views
    result_df = with_group_totals(
        create_df(spark, counts, DAILY_VIEWS_SCHEMA),
        "day",
        "product_id",
        {"all": "views"},
    )
    assert rows(result_df) == sorted((*row, totals[row[0]]) for row in counts)


def test_ranks_selected_products_against_all_products(spark, counts):
    all_products_df = create_df(spark, counts, DAILY_VIEWS_SCHEMA)
    selected_df = top_n_per_group(all_products_df, ["day"], ["product_id"], 2)
    expected = []
    for day in range(3):
        day_rows = [row for row in sort_by_views(counts) if row[0] == day]
        expected += [
            (*row[:2], day_rows.index(row) + 1) for row in sorted(day_rows)[:2]
        ]
    assert (
        rows(rank_selected_products(selected_df, all_products_df, "day", "views"))
        == expected
    )
