"""Compare session graphs with brute-force results, using data that exercises every optimization."""

import random

import pytest

from shelfpulse.operators import browsing
from shelfpulse.operators.co_views import co_view_pairs
from shelfpulse.operators.graphs import find_component_roots
from shelfpulse.partitions import ROWS_PER_TASK
from shelfpulse.plans import discovery_sql, inputs
from shelfpulse.schemas import LONG, schema
from tests.support import (
    assert_matches_sql,
    make_event,
    create_df,
    rows,
    session_settings,
    create_views_df,
    write_tables,
)


def make_session_events(sessions) -> list[dict]:
    return [
        make_event("08:00", product_id, user_session=f"s{session_index}")
        for session_index, product_ids in enumerate(sessions)
        for product_id in product_ids
    ]


def crawlers_and_shoppers(dice) -> list:
    crawler_sessions = [
        range(90),
        range(90),
        range(20, 80),
        range(0, 90, 2),
        dice.sample(range(90), 30),
    ]
    return crawler_sessions + [
        dice.sample(range(40), dice.randint(1, 6)) for _ in range(120)
    ]


def many_long_sessions(dice) -> list:
    return [[0, *dice.sample(range(1, 40), dice.randint(3, 20))] for _ in range(70)]


def separate_aisles(dice) -> list:
    product_groups = [range(start, start + 12) for start in range(0, 100, 11)]
    return [
        dice.sample(dice.choice(product_groups), dice.randint(2, 8)) for _ in range(60)
    ]


def daily_crawls(dice) -> list:
    return (
        [range(40)] * 20
        + [range(30, 60)] * 18
        + [[0, 1]] * 200
        + [[0, *range(70, 76)]] * 3
    )


@pytest.mark.parametrize(
    "shape", [crawlers_and_shoppers, many_long_sessions, separate_aisles, daily_crawls]
)
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (browsing.top_partners, discovery_sql.CO_VIEWED_PRODUCTS),
        (browsing.product_families, discovery_sql.CO_VIEW_GROUPS),
    ],
    ids=["partners", "families"],
)
def test_long_sessions_are_not_truncated(spark, tmp_path, shape, operator, sql):
    tables_dir = write_tables(
        tmp_path, shop_events=make_session_events(shape(random.Random(4)))
    )
    result_df = operator(inputs.views(spark, tables_dir), short_session=4)
    assert assert_matches_sql(result_df, tables_dir, sql) > 0


@pytest.mark.parametrize("crawls", [3, 17, 100])
def test_pair_count_is_linear_for_full_catalog_crawls(spark, crawls):
    catalog, max_pairs_per_product = range(2000), 9
    views_df = create_views_df(spark, make_session_events([catalog] * crawls))
    pairs_df = co_view_pairs(views_df, 2, max_pairs_per_product, ["product_id"])
    assert len(catalog) < pairs_df.count() <= len(catalog) * max_pairs_per_product


def test_task_size_stays_bounded_as_pair_count_grows(spark, shuffles):
    disjoint_sessions = [range(start, start + 200) for start in range(0, 12_000, 200)]
    views_df = create_views_df(spark, make_session_events([*disjoint_sessions, [0, 1]]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert rows(browsing.top_partners(views_df)) == [
            (0, 1, 1, 2, 1.0),
            (1, 1, 0, 2, 1.0),
        ]
    pairs_per_task = max(shuffles(), key=sum)
    assert sum(pairs_per_task) > 2 * ROWS_PER_TASK
    assert max(pairs_per_task) <= ROWS_PER_TASK


def test_hot_pair_is_aggregated_before_shuffle(spark, like_a_cluster, shuffles):
    views_df = create_views_df(spark, make_session_events([[1, 2]] * 3000))
    assert rows(browsing.top_partners(views_df)) == [
        (1, 1, 2, 3000, 1.0),
        (2, 1, 1, 3000, 1.0),
    ]
    assert max(map(max, shuffles())) < 3000


def test_top_partners_ignores_nulls_and_duplicate_views(spark):
    events = make_session_events([[1, 2, 2, None], [2, 1, None], [1, 3, 3, 1], [4]]) * 2
    events += [make_event("08:00", product_id) for product_id in (1, 3, 1, 3)]
    events += [
        make_event("08:00", product_id, user_session="") for product_id in (1, 2)
    ]
    partners_df = browsing.top_partners(create_views_df(spark, events))
    assert rows(partners_df) == [(1, 1, 2, 3, 0.75), (2, 1, 1, 3, 0.75)]
    for sessionless_events in ([], [make_event("08:00", 1)]):
        assert (
            rows(browsing.top_partners(create_views_df(spark, sessionless_events)))
            == []
        )


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(6)
    path_nodes = rng.sample(range(100, 160), 60)
    leaf_nodes = range(-40, 0)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((7, leaf) for leaf in leaf_nodes),
        (3, 3),
        (1, 2),
        (2, 1),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (path_nodes, [*leaf_nodes, 7], [1, 2])
        for node in nodes
    ]
    roots_df = find_component_roots(create_df(spark, edges, schema(a=LONG, b=LONG)))
    assert rows(roots_df) == sorted(
        (node, root) for node, root in expected if node != root
    )
