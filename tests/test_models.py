"""Tests that evaluate models on held-out views against baselines and check for data leakage."""

from collections import Counter
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfpulse.functions.times import time_literal
from shelfpulse.models import forecast, rhythms, suggestions
from shelfpulse.plans import discovery, inputs
from tests.awkward_tables import PRODUCTS
from tests.support import (
    assert_same_rows,
    make_event,
    rows,
    query_logged_views,
    create_views_df,
)

HOUR = timedelta(hours=1)

# Below this many views, comparing a model with its baseline is dominated by noise.
ENOUGH_VIEWS = 10_000


def test_forecast_beats_zero_and_previous_hour_baselines(spark, tables):
    views_pdf = query_logged_views(tables)
    hourly_counts = Counter(zip(views_pdf.window_start, views_pdf.product_id))
    hours = [views_pdf.window_start.max() - lag * HOUR for lag in range(24, 0, -1)]
    products = sorted(set(views_pdf.product_id[views_pdf.event_time < hours[0]]))
    result = rows(discovery.forecast_next_hour_views(spark, tables))

    assert [row[:3] for row in result] == [
        (h, p, hourly_counts[h, p]) for h in hours for p in products
    ]
    actual, predicted = np.array([row[2:] for row in result]).T
    lagged_counts = np.array(
        [hourly_counts[hour - HOUR, product] for hour, product, *_ in result]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(views_pdf) >= ENOUGH_VIEWS:
        squared_errors = [
            ((estimate - actual) ** 2).sum()
            for estimate in (predicted, 0, lagged_counts)
        ]
        assert squared_errors[0] < min(squared_errors[1:])


def test_forecast_does_not_leak_target_or_future_hours(spark, data_dir):
    views_df = inputs.views(spark, str(data_dir / "sf0.001"))
    predictions = rows(
        forecast.backtest(views_df), "window_start", "product_id", "predicted_views"
    )
    cutoff = predictions[len(predictions) // 2][0]
    spike_df = views_df.union(views_df.where(col("event_time") >= time_literal(cutoff)))
    spike_predictions = rows(
        forecast.backtest(spike_df), "window_start", "product_id", "predicted_views"
    )

    cutoff_index = sum(hour <= cutoff for hour, _, _ in predictions)
    assert_same_rows(spike_predictions[:cutoff_index], predictions[:cutoff_index])
    assert max(abs(a[2] - b[2]) for a, b in zip(spike_predictions, predictions)) > 0.01


def test_current_hour_forecast_matches_backtest_one_hour_later(spark, tables):
    views_df = inputs.views(spark, tables)
    next_hour_df = create_views_df(
        spark, [make_event(query_logged_views(tables).event_time.max() + HOUR, 1)]
    )
    expected = rows(forecast.backtest(views_df.union(next_hour_df), test_hours=1))
    assert expected
    assert_same_rows(rows(discovery.forecast_running_hour(spark, tables)), expected)


def test_daily_profile_clusters_have_lower_inertia_than_single_cluster(spark, tables):
    views_pdf = query_logged_views(tables)
    hourly_counts = pd.crosstab(views_pdf.product_id, views_pdf.event_time.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    result_pdf = discovery.daily_rhythm_clusters(spark, tables).toPandas()
    result_pdf = result_pdf.set_index("product_id").sort_index()

    assert list(result_pdf.index) == list(profiles.index)
    assert list(result_pdf.views) == list(hourly_counts.sum(axis=1))
    assert list(result_pdf.peak_hour) == list(profiles.idxmax(axis=1))
    assert set(result_pdf.cluster_id) <= {0, 1, 2, 3}
    residuals = profiles - profiles.groupby(result_pdf.cluster_id).transform("mean")
    assert list(result_pdf.distance) == pytest.approx(np.linalg.norm(residuals, axis=1))
    if len(profiles) >= 100:
        assert (result_pdf.distance**2).sum() <= 0.85 * (
            (profiles - profiles.mean()) ** 2
        ).values.sum()


def test_equal_profiles_share_a_cluster(spark):
    view_patterns = {
        1: ("08:00", 20),
        2: ("08:30", 45),
        3: ("20:00", 20),
        4: ("20:00", 19),
    }
    events = [
        make_event(time, product)
        for product, (time, n) in view_patterns.items()
        for _ in range(n)
    ]
    clusters = dict(
        rows(
            rhythms.cluster_daily_profiles(create_views_df(spark, events)),
            "product_id",
            "cluster_id",
        )
    )
    assert clusters[1] == clusters[2] != clusters[3]
    assert 4 not in clusters


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, tables):
    views_pdf = query_logged_views(tables).dropna(subset="user_id")
    is_training = views_pdf.event_time < views_pdf.event_time.max() - 72 * HOUR
    seen_by_user = views_pdf[is_training].groupby("user_id").product_id.agg(set)
    counts = Counter(views_pdf.product_id[is_training])
    candidates = sorted(counts, key=lambda product: (-counts[product], product))[8:]
    held_out = set(
        zip(views_pdf.user_id[~is_training], views_pdf.product_id[~is_training])
    )
    result_pdf = (
        discovery.recommend_products(spark, tables).toPandas().sort_values("rank")
    )

    assert set(result_pdf.user_id) <= set(seen_by_user.index)
    hits = baseline_hits = 0
    for user, seen in seen_by_user.items():
        user_pdf = result_pdf[result_pdf.user_id == user]
        most_viewed = list(
            islice((product for product in candidates if product not in seen), 8)
        )
        assert list(user_pdf["rank"]) == list(range(1, len(most_viewed) + 1))
        assert (
            user_pdf.product_id.is_unique
            and set(user_pdf.product_id) <= set(candidates) - seen
        )
        assert (
            np.isfinite(user_pdf.score).all() and user_pdf.score.is_monotonic_decreasing
        )
        hits += sum((user, product) in held_out for product in user_pdf.product_id)
        baseline_hits += sum((user, product) in held_out for product in most_viewed)
    if len(views_pdf) >= ENOUGH_VIEWS:
        assert hits > baseline_hits


def test_candidate_pruning_preserves_top_recommendations(spark, awkward):
    views_df = inputs.views(spark, awkward)
    all_candidates_df = suggestions.suggest(views_df, n=len(PRODUCTS))
    top_df = suggestions.suggest(views_df, n=3)
    assert_same_rows(rows(top_df), rows(all_candidates_df.where("rank <= 3")))


def test_training_views_precede_holdout_period(spark):
    events = [
        make_event("07:59:59", 1, user_id=1),
        make_event("08:00", 2, user_id=1),
        make_event("10:00", 3, user_id=2),
        make_event("06:00", 4),
        make_event("23:00", 5),
    ]
    training_df = suggestions.select_training_views(
        create_views_df(spark, events), held_out_hours=2
    )
    assert rows(training_df, "product_id") == [(1,)]


def test_recommends_popular_products_from_browsed_categories(spark):
    kettles, lamps = [1, 2, 3, 4], [11, 12]
    products_by_user = {1: kettles[:3], 2: kettles, 3: kettles + lamps} | dict.fromkeys(
        range(4, 9), lamps
    )
    events = [
        make_event("08:00", product, user_id=user, category_id=product // 10)
        for user, products in products_by_user.items()
        for product in [*products, *range(100 * user, 100 * user + 5)]
    ]
    top_df = suggestions.suggest(create_views_df(spark, events), n=1, skip_top=0)
    assert rows(top_df.where("user_id < 3"), "user_id", "product_id") == [
        (1, 4),
        (2, 11),
    ]
