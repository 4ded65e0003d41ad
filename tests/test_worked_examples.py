"""Boundary tests for each rule, using small synthetic inputs and hand-computed results.

These complement the SQL comparison tests, where the reference query could share the
implementation's misinterpretation of a rule.
"""

import pytest

from shelfpulse.plans import discovery, snapshots, traffic
from tests.support import assert_same_rows, at, make_event, message, rows, write_tables

DAY_1, DAY_2, DAY_3 = (at(f"2024-10-0{day} 00:00").date() for day in (1, 2, 3))
EIGHT_AM_WINDOW = (at("08:00"), at("09:00"))


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, events=(), **other_tables) -> list[tuple]:
        return rows(
            query(spark, write_tables(tmp_path, shop_events=events, **other_tables))
        )

    return run_query


def test_lag_of_exactly_ten_minutes_is_not_late(result_of):
    arrivals = [
        ("09:10", "10:00"),
        ("07:00", "10:00"),
        ("09:00", "10:01"),
        ("08:59:59", "10:01"),
    ]
    records = [
        (i, 0, at(arrival_time), message(event_time, 1))
        for i, (event_time, arrival_time) in enumerate(arrivals)
    ]
    assert result_of(traffic.late_view_audit, event_messages=records) == [
        (at("07:00"), 1, 0, 0, 0),
        (at("08:00"), 1, 1, 1, 601),
        (at("09:00"), 2, 0, 0, 600),
    ]


def test_exactly_four_times_prior_mean_is_hot_spot(result_of):
    prior_events = [make_event("00:00", 1)] * 30 + [make_event("23:59", 2)] * 31
    spike_events = [
        make_event("2024-10-02 00:30", product) for product in [1, 2, 3] * 5 + [4] * 4
    ]
    hour = at("2024-10-02 00:00")
    expected = [(hour, 1, 5, 30, 4.0), (hour, 3, 5, 0, None)]
    assert result_of(traffic.hot_spots, prior_events + spike_events) == expected


def test_product_that_lost_eighth_place_tiebreak_is_new_entry(result_of):
    day_1_events = [make_event("08:00", product) for product in range(1, 10)]
    day_2_events = [
        make_event("2024-10-02 08:00", product) for product in (9, 9, 8, 20)
    ]
    rank_moves = result_of(traffic.daily_rank_moves, day_1_events + day_2_events)
    assert [row[2] for row in rank_moves[:8]] == list(range(1, 9))
    assert rank_moves[8:] == [
        (DAY_2, 1, 9, 2, 9, 8, True),
        (DAY_2, 2, 8, 1, 8, 6, False),
        (DAY_2, 3, 20, 1, None, None, True),
    ]


def test_view_stays_in_trailing_window_for_exactly_24_hours(result_of):
    events = [make_event("00:00", 1), make_event("2024-10-02 00:00", 2)]
    leaderboard = result_of(traffic.trailing_day_leaderboard, events)
    assert len(leaderboard) == 25
    assert leaderboard[-2:] == [
        (at("2024-10-02 00:00"), 1, 1, 1),
        (at("2024-10-02 01:00"), 1, 2, 1),
    ]


def test_momentum_halves_daily_and_includes_days_without_views(result_of):
    events = [make_event("08:00", 1)] * 4 + [make_event("2024-10-03 08:00", 2)]
    expected = [(1, 4, 1.0, -2.0), (2, 1, 1.0, 0.5)]
    assert_same_rows(result_of(traffic.product_momentum, events), expected)


def test_hour_without_views_ends_streak(result_of):
    events = [make_event(hour, 2) for hour in ("08:00", "09:00", "11:00")] + [
        make_event("11:30", 1)
    ]
    assert result_of(traffic.leaderboard_streaks, events) == [
        (1, at("11:00"), at("12:00"), 1, 1, 1),
        (2, at("08:00"), at("10:00"), 2, 2, 1),
        (2, at("11:00"), at("12:00"), 1, 1, 2),
    ]


def test_category_share_denominator_includes_products_outside_top_n(result_of):
    events = [make_event("08:00", product) for product in (10, 9, 8, 7, 7)]
    assert result_of(
        traffic.category_leaders, events, product_catalog=[("8", "mug")]
    ) == [
        (DAY_1, None, 1, 7, "7", 2, 0.4),
        (DAY_1, None, 2, 8, "mug", 1, 0.2),
        (DAY_1, None, 3, 9, "9", 1, 0.2),
    ]


def test_category_path_is_truncated_at_first_empty_level(result_of):
    views = [(1, "a.b", 5), (1, "a..c", 6), (2, ".a", None), (3, None, 5)]
    events = [
        make_event("08:00", product, category_code=code, user_id=user)
        for product, code, user in views
    ]
    expected = [("", 0, 4, 3, 2), ("a", 1, 2, 1, 2), ("a.b", 2, 1, 1, 1)]
    assert result_of(traffic.category_tree_views, events) == expected


def test_brands_are_case_insensitive_and_blanks_become_null(result_of):
    brands = [(1, " Él "), (2, "él"), (3, "el"), (4, " "), (4, None)]
    events = [make_event("08:00", product, brand=brand) for product, brand in brands]
    expected = [
        (DAY_1, None, 2, 1, 0.4),
        (DAY_1, "el", 1, 1, 0.2),
        (DAY_1, "él", 2, 2, 0.4),
    ]
    assert result_of(traffic.brand_daily_share, events) == expected


def test_duplicates_must_match_on_all_columns(result_of):
    events = [make_event("08:00", 1)] * 3 + [
        make_event("08:00", 1, price=1.0),
        make_event("08:00", 2),
    ]
    assert result_of(traffic.repeated_event_audit, events) == [
        (at("08:00"), 1, 4, 2, 2, 3)
    ]


def test_heavy_viewer_threshold_is_twenty_views(result_of):
    heavy_viewer_events = [
        make_event("08:00", product, user_id=1) for product in (7, 6)
    ] * 10
    other_events = [make_event("08:00", 6, user_id=2)] * 19 + [
        make_event("08:00", 6)
    ] * 21
    expected = [(at("08:00"), 1, 20, 2, 6, 10, 0.2)]
    assert (
        result_of(traffic.heavy_viewer_audit, heavy_viewer_events + other_events)
        == expected
    )


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(result_of):
    sessions = {
        "equal": (0, 0, 0),
        "carted first": (1, 0, 2),
        "bought early": (0, 2, 1),
    }
    events = [
        make_event(f"08:0{minute}", 1, event_type, user_session=session)
        for session, minutes in sessions.items()
        for minute, event_type in zip(minutes, ("view", "cart", "purchase"))
    ]
    assert result_of(traffic.product_funnel, [*events, make_event("08:00", 2)]) == [
        (1, 3, 2, 1, 1 / 3)
    ]


def test_pagerank_on_single_edge_graph(result_of):
    events = [
        make_event("08:00", 1, user_session="s"),
        make_event("08:01", 2, user_session="s"),
    ]
    # Product 2 is a dangling node, so half of its rank goes to product 1, which has no in-edges.
    source_rank = 0.5
    for _ in range(10):
        source_rank = 0.15 / 2 + 0.85 * (1 - source_rank) / 2
    expected = [(1, 0, 1, source_rank), (2, 1, 0, 1 - source_rank)]
    assert_same_rows(result_of(discovery.browse_pagerank, events), expected)


def test_snapshot_changes_and_rejected_batches_across_runs(result_of):
    records = [
        (1, 0, None, 9),
        (1, 1, "a", 2),
        (1, 1, "a", 2),
        (1, 1, "b", 1),
        (1, 1, "c", 4),
    ]
    records += [(2, 0, "a", 1), (2, 0, "c", 4), (2, 0, None, 1)]
    batches = [
        (run, batch, *EIGHT_AM_WINDOW, *product_and_count)
        for run, batch, *product_and_count in records
    ]
    assert result_of(snapshots.snapshot_rollback_log, sink_batches=batches) == [
        (1, 0, 1, "refused", None, None, 0, 0),
        (1, 1, 3, "written", 1, 1, 3, 7),
        (2, 0, 3, "refused", 1, 1, 3, 7),
    ]
    assert result_of(snapshots.snapshot_version_changes, sink_batches=batches)[2:] == [
        (1, 1, at("08:00"), "c", "added", None, 4),
        (2, 0, at("08:00"), "a", "changed", 2, 1),
        (2, 0, at("08:00"), "b", "removed", 1, None),
    ]


def test_purchase_is_attributed_to_buyers_latest_view_as_of_purchase_time(result_of):
    view_events = [
        make_event(time, 1, user_id=1) for time in ("07:00", "08:00", "12:00:01")
    ]
    view_events += [make_event("06:00", 1), make_event("06:00", 2, user_id=2)]
    purchases = [
        ("08:00", 1, 2.0),
        ("12:00", 1, -1.0),
        ("06:30", 1, 4.0),
        ("09:00", 2, 1.0),
    ]
    purchases.append(("09:00", None, float("nan")))
    purchase_events = [
        make_event(time, 1, "purchase", user_id=user, price=price)
        for time, user, price in purchases
    ]
    expected = [(None, 1, 3, 5.0, None), (at("08:00"), 1, 2, 2.0, 7200.0)]
    assert (
        result_of(traffic.purchase_attribution, view_events + purchase_events)
        == expected
    )


def test_reverting_to_earlier_price_starts_new_version(result_of):
    prices = [
        ("08:00", 5.0),
        ("09:00", 5.0),
        ("09:00", 1.0),
        ("10:00", 0.0),
        ("11:00", 5.0),
    ]
    events = [
        make_event(time, 1, None, price=price, category_id=7) for time, price in prices
    ]
    events += [make_event(time, 1) for time in ("07:59", "08:00", "09:59:59", "10:00")]
    assert result_of(
        traffic.product_price_history, [*events, make_event("12:00", 2, price=1.0)]
    ) == [
        (1, 1, at("08:00"), at("10:00"), 5.0, 7, 2),
        (1, 2, at("10:00"), at("11:00"), 0.0, 7, 1),
        (1, 3, at("11:00"), None, 5.0, 7, 0),
    ]


def test_viewer_is_retained_after_inactive_day(result_of):
    visits = [(1, 1), (1, 2), (3, 1), (3, 1), (3, 3), (2, None)]
    events = [
        make_event(f"2024-10-0{day} 08:00", 1, user_id=user) for day, user in visits
    ]
    assert result_of(traffic.viewer_retention, events) == [
        (DAY_1, DAY_1, 0, 2, 2, 2, 1.0),
        (DAY_1, DAY_3, 2, 2, 1, 2, 0.5),
        (DAY_3, DAY_3, 0, 1, 1, 1, 1.0),
    ]
