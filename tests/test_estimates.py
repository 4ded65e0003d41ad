"""Compare sketch estimates with exact results, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit

from shelfpulse.functions.times import time_literal
from shelfpulse.jobs.reach import DailyReach
from shelfpulse.operators import sketches
from shelfpulse.plans import discovery, streams
from shelfpulse.streaming.live_tables import ViewerEstimates
from tests.support import (
    at,
    make_event,
    create_events_df,
    rows,
    query_streamed_views,
    query_logged_views,
)

LARGE_COUNT = 400_000


@pytest.fixture
def busy_days(spark):
    """Generate two days of views from the same 200,000 users.

    Products 0 to 4 each get 1% of the views, and products 5 to 9 each get 0.4%.
    """
    return spark.range(LARGE_COUNT, numPartitions=8).select(
        (time_literal(at("08:00")) + expr("make_dt_interval(id % 2)")).alias(
            "event_time"
        ),
        expr("id DIV 2 AS user_id"),
        expr("""CASE
            WHEN id DIV 2 % 1000 < 50 THEN id DIV 2 % 5
            WHEN id DIV 2 % 1000 < 70 THEN id DIV 2 % 5 + 5
            ELSE id + 10
        END AS product_id"""),
    )


def is_close(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def test_daily_and_weekly_reach(spark, tables):
    views = query_logged_views(tables)
    view_dates = views.view_date.dt.date
    result = discovery.approx_daily_kpis(spark, tables).collect()
    assert sorted(row.view_date for row in result) == sorted(set(view_dates))
    for row in result:
        daily_views = views[view_dates == row.view_date]
        weekly_views = views[
            view_dates.between(row.view_date - timedelta(days=6), row.view_date)
        ]
        exact_counts = [
            df[col].nunique()
            for df in (daily_views, weekly_views)
            for col in ("product_id", "user_id")
        ]
        assert row.views == len(daily_views)
        assert all(
            is_close(*pair, 0.05) for pair in zip(row[2:], exact_counts, strict=True)
        )


def test_weekly_reach_merges_incremental_daily_sketches(spark, tmp_path):
    reach = DailyReach(spark, tmp_path)
    for day, users in [("01", [1, 2]), ("07", [9]), ("07", [2, 3]), ("08", [None])]:
        reach.add(
            create_events_df(
                spark,
                [make_event(f"2024-10-{day} 08:00", 1, user_id=user) for user in users],
            )
        )
    estimates = rows(reach.estimates(), "view_date", "viewers", "viewers_7d")
    assert [row[1:] for row in estimates] == [(2, 2), (2, 3), (0, 2)]


def test_high_cardinality_sketches_ignore_duplicates_and_have_bounded_size(busy_days):
    sketches_df = sketches.daily_sketches(busy_days)
    columns = ("view_date", "products", "viewers", "products_7d", "viewers_7d")
    baseline = rows(sketches.estimate_distinct_counts(sketches_df), *columns)
    duplicated_df = busy_days.union(busy_days.filter("user_id % 3 = 0")).repartition(5)

    assert (
        rows(
            sketches.estimate_distinct_counts(sketches.daily_sketches(duplicated_df)),
            *columns,
        )
        == baseline
    )
    exact_counts = [186_010, 200_000, 372_010, 200_000]
    assert all(is_close(*pair, 0.05) for pair in zip(baseline[-1][1:], exact_counts))
    assert all(len(row.viewer_sketch) < 140_000 for row in sketches_df.collect())


def test_heavy_hitters(spark, tables):
    views = query_logged_views(tables)
    exact_counts = views.groupby([views.view_date.dt.date, "product_id"]).size()
    daily_totals = exact_counts.groupby(level=0).sum()
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(discovery.approx_heavy_hitters(spark, tables))
    }

    assert {
        key
        for key, count in exact_counts.items()
        if count * 100 >= daily_totals[key[0]]
    } <= set(heavy_hitters)
    for key, (estimate, day_views) in heavy_hitters.items():
        assert day_views == daily_totals[key[0]]
        assert exact_counts[key] >= 0.005 * day_views
        assert abs(estimate - exact_counts[key]) <= 0.0025 * day_views


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(busy_days):
    heavy_hitters = sketches.find_heavy_hitters(busy_days).collect()
    assert sorted(row.product_id for row in heavy_hitters) == sorted([*range(5)] * 2)
    assert all(
        abs(row.estimated_views - 2000) <= 0.0025 * row.day_views
        for row in heavy_hitters
    )


def test_delay_quantiles(spark, tables):
    views = query_streamed_views(tables)
    views["delay"] = (views.received_at - views.event_time) // timedelta(milliseconds=1)
    delays_by_day = {
        day: sorted(delays)
        for day, delays in views.groupby(views.received_at.dt.date).delay
    }
    result = rows(discovery.approx_delay_quantiles(spark, tables))

    assert [row[0] for row in result] == sorted(delays_by_day)
    for day, count, late_count, *quantiles in result:
        delays = delays_by_day[day]
        assert (count, late_count) == (
            len(delays),
            sum(delay > 600_000 for delay in delays),
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert estimate in delays
            assert bisect_left(delays, estimate) / count <= probability + 0.002
            assert bisect_right(delays, estimate) / count >= probability - 0.002


def test_streaming_viewer_estimates(spark, tables):
    exact_counts = (
        query_streamed_views(tables).groupby(["window_start", "product_id"]).user_id
    )
    exact_counts = (
        exact_counts.agg(["size", "nunique"]).reset_index().itertuples(index=False)
    )
    result = rows(streams.stream_approx_viewers(spark, tables))
    for (*actual, estimate), (*expected, exact_viewers) in zip(
        result, exact_counts, strict=True
    ):
        assert actual == expected
        assert is_close(estimate, exact_viewers, 0.1) and (estimate == 0) == (
            exact_viewers == 0
        )


def test_viewer_estimates_for_hot_product(spark, busy_days, tmp_path):
    views_df = busy_days.withColumn("product_id", lit("1"))
    hourly_estimates = ViewerEstimates(spark, tmp_path).compute(views_df).collect()
    assert [
        is_close(row.viewers, LARGE_COUNT // 2, 0.1) for row in hourly_estimates
    ] == [True, True]
