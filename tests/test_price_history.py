"""Tests for price history across days, missing prices and invalid rows, and its shuffle cost."""

import random
from datetime import timedelta

import pytest

from shelfpulse import partitions
from shelfpulse.operators.histories import build_price_history
from shelfpulse.plans import traffic, traffic_sql
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    create_events_df,
    rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_repeated_prices_are_merged_before_global_sort(spark, shuffles):
    times = [at("23:00") + timedelta(seconds=n) for n in range(6000)]
    events = [make_event(time, 1, price=5.0, category_id=7) for time in times]
    assert rows(build_price_history(create_events_df(spark, events))) == [
        (1, 1, times[0], None, 5.0, 7, 6000)
    ]
    assert sum(map(sum, shuffles())) < 3 * len(events)


def test_task_count_scales_with_input_even_if_no_price_repeats(
    spark, shuffles, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    times = [at("00:00") + timedelta(hours=6 * n) for n in range(2400)]
    events = [
        make_event(time, 1, price=float(n), category_id=7)
        for n, time in enumerate(times)
    ]
    versions_df = build_price_history(create_events_df(spark, events))
    assert max(map(max, shuffles())) < 2 * partitions.ROWS_PER_TASK
    assert versions_df.count() == len(events)


def test_null_prices_are_forward_filled_across_days(spark):
    prices = {
        "2024-09-30 23:59:59": None,
        "2024-10-01 08:00": None,
        "2024-10-01 09:00": 5.0,
        "2024-10-02 00:00": None,
        "2024-10-03 08:00": None,
        "2024-10-03 09:00": 5.0,
        "2024-10-03 10:00": None,
        "2024-10-03 11:00": 5.0,
        "2024-10-04 08:00": None,
        "2024-10-04 09:00": 4.0,
        "2024-10-04 10:00": None,
    }
    events = [
        make_event(time, 1, price=price, category_id=7)
        for time, price in prices.items()
    ]
    assert rows(build_price_history(create_events_df(spark, events))) == [
        (1, 1, at("09:00"), at("2024-10-04 09:00"), 5.0, 7, 7),
        (1, 2, at("2024-10-04 09:00"), None, 4.0, 7, 2),
    ]


@pytest.mark.parametrize("size", [0, 600])
def test_matches_sql_with_nulls_duplicates_and_invalid_prices(spark, tmp_path, size):
    rng = random.Random(5)
    events = [
        make_event(
            at("00:00")
            + timedelta(hours=rng.randrange(96), seconds=rng.choice([-1, 0])),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["view", "view", "cart", None]),
            price=rng.choice(
                [5.0] * 8 + [4.0, 0.0, -1.0, None, float("nan"), float("inf")]
            ),
            category_id=rng.choice([7] * 8 + [8, None]),
        )
        for _ in range(size)
    ]
    tables = write_tables(tmp_path, shop_events=events + events[::3])
    result_df = traffic.product_price_history(spark, tables)
    assert bool(
        assert_matches_sql(result_df, tables, traffic_sql.PRODUCT_PRICE_HISTORY)
    ) == bool(size)
