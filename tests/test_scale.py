"""Scalability tests for pushdown, shared scratch storage and shuffle skew."""

import random
import re
from datetime import timedelta
from functools import partial
from threading import Timer
from unittest.mock import Mock

import pytest

from shelfpulse.operators.messages import extract_message_views
from shelfpulse.operators.scope import NEWEST_WINDOW
from shelfpulse.operators.views import (
    filter_by_time_range,
    extract_logged_views,
    window_counts,
)
from shelfpulse.partitions import ROWS_PER_TASK, partitions_for
from shelfpulse.plans import discovery_sql, inputs, reports_sql
from shelfpulse.plans.directory import discover_queries
from shelfpulse.scratch import materialize, scratch_path
from shelfpulse.streaming.runs import StreamOptions
from shelfpulse.streaming.snapshot import start_count_stream
from tests.support import (
    CLUSTER_LIKE_CONF,
    SMALL_SCALE_SKEW_CONF,
    assert_matches_sql,
    at,
    make_csv_line,
    make_event,
    message,
    session_settings,
    stored,
    write_tables,
)

QUERIES = discover_queries()
NUM_ROWS = 12_000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_window_counts_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, awkward, plan_of
):
    events_df = filter_by_time_range(
        inputs.event_log(spark, awkward), at("08:00"), None
    )
    plan = plan_of(window_counts(extract_logged_views(events_df)))
    assert (
        "ReadSchema: struct<event_time:string,event_type:string,product_id:bigint>"
        in plan
    )
    assert "EqualTo(event_type,view)" in plan
    assert "GreaterThanOrEqual(event_time,2024-10-01 08:00:00)" in plan
    assert "partial_count" in plan and plan.count("hashpartitioning") == 1
    assert plan.count("RLIKE") == 1


def test_each_message_and_line_is_parsed_once(spark, awkward, plan_of):
    counts_df = window_counts(extract_message_views(inputs.records(spark, awkward)))
    assert plan_of(counts_df).count("from_json") == 1
    assert plan_of(QUERIES["file_ingest_counts"](spark, awkward)).count("from_csv") == 1


def test_scope_filter_is_pushed_down_to_snapshot_scan(spark, awkward, plan_of):
    plan = plan_of(inputs.counts(spark, awkward, NEWEST_WINDOW))
    assert "StringStartsWith(window_start,2024-03-10)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert "TakeOrderedAndProject" in plan_of(QUERIES["top_products"](spark, awkward))
    assert "row_number(), 8, Partial" in plan_of(
        QUERIES["top_products_per_window"](spark, awkward)
    )


def test_large_catalog_is_not_broadcast(spark, like_a_cluster, awkward, plan_of):
    assert "Broadcast" not in plan_of(QUERIES["report_load"](spark, awkward))


@pytest.mark.parametrize(
    "name", ["top_products", "report_kpis", "top_products_per_window"]
)
def test_name_lookup_for_small_result_does_not_shuffle_catalog(
    spark, like_a_cluster, awkward, plan_of, name
):
    result_df = QUERIES[name](spark, awkward)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in final_plan and "ShuffledHashJoin" not in final_plan
    assert final_plan.count("Generate") <= 1, "the stored counts are parsed twice"


def test_store_without_catalog_is_read_in_place(spark, awkward):
    [source] = QUERIES["report_without_catalog"](spark, awkward).inputFiles()
    assert source.endswith(f"{awkward}/view_snapshot.parquet")


def test_starting_offsets_are_pushed_down_to_scan(inbox, store):
    inbox.send(*[message("08:00", 1)] * 50)
    inbox.send(message("08:00", 2))
    query = start_count_stream(
        inbox.topic, store, options=StreamOptions({0: 50}, drain=True)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    files = materialize(session.range(3)).inputFiles()
    assert files and all(path.startswith(tmp_path.as_uri()) for path in files)


def test_shuffle_partitions_only_increase_and_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with partitions_for(spark, ROWS_PER_TASK):
        assert spark.conf.getAll == original_conf
    with pytest.raises(ConnectionError), partitions_for(spark, 20 * ROWS_PER_TASK):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        raise ConnectionError("made-up crash")
    assert spark.conf.getAll == original_conf


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(sparkContext=Mock(master="yarn"))
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=re.escape("spark.checkpoint.dir")):
        scratch_path(cluster_session, "step")


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("product_totals", reports_sql.PRODUCT_TOTALS),
        ("dashboard_refresh", reports_sql.DASHBOARD_REFRESH),
        ("browse_pagerank", discovery_sql.BROWSE_PAGERANK),
    ],
    ids=["ranks", "reports", "iterations"],
)
def test_results_are_correct_after_shuffle_file_loss(
    spark, like_a_cluster, awkward, name, sql
):
    spark_env = spark.sparkContext._jsc.sc().env()
    remove_map_outputs = partial(
        spark_env.mapOutputTracker().removeOutputsOnExecutor, spark_env.executorId()
    )
    timers = [Timer(seconds, remove_map_outputs) for seconds in (0.4, 0.8, 1.4)]
    for timer in timers:
        timer.start()
    try:
        assert_matches_sql(QUERIES[name](spark, awkward), awkward, sql)
    finally:
        for timer in timers:
            timer.join()


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Write skewed tables where each hot key, and one duplicate group, has a third of the rows."""
    rng = random.Random(8)

    def sample_skewed_key(cardinality: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    def sample_hour():
        return at("00:00") + timedelta(hours=-sample_skewed_key(200))

    def sample_time():
        return sample_hour() + timedelta(seconds=rng.randrange(3600))

    def sample_event() -> dict:
        user = sample_skewed_key(3000)
        event_type = rng.choice(["view"] * 4 + ["cart", "purchase"])
        product_attrs = {
            "category_id": sample_skewed_key(99),
            "category_code": f"a.{sample_skewed_key(99)}",
            "brand": f"b{sample_skewed_key(999)}",
        }
        return make_event(
            sample_time(),
            sample_skewed_key(NUM_ROWS),
            event_type,
            user_id=user,
            user_session=f"s{user}",
            **product_attrs,
        )

    row_ids = range(NUM_ROWS)
    messages = [
        message(sample_time(), sample_skewed_key(NUM_ROWS), sample_skewed_key(3000))
        for _ in row_ids
    ]
    messages += messages[:1] * (NUM_ROWS // 2)
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        shop_events=[sample_event() for _ in row_ids]
        + [sample_event() | {"event_type": "view"}] * (NUM_ROWS // 2),
        event_messages=[
            (n, sample_skewed_key(9), sample_time(), value)
            for n, value in enumerate(messages)
        ],
        export_lines=[
            (
                f"{sample_skewed_key(99)}.csv",
                n,
                make_csv_line(sample_time(), sample_skewed_key(NUM_ROWS)),
            )
            for n in row_ids
        ],
        view_snapshot=[
            stored(str(sample_hour()), str(n), sample_skewed_key(3)) for n in row_ids
        ],
        sink_batches=[
            (
                sample_skewed_key(3),
                -sample_skewed_key(9),
                *[sample_hour()] * 2,
                str(n),
                1,
            )
            for n in row_ids
        ],
        product_catalog=[
            (str(n), f"name {sample_skewed_key(NUM_ROWS)}") for n in row_ids
        ],
        catalog_updates=[
            (n, str(sample_skewed_key(NUM_ROWS)), "new name") for n in row_ids
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_view_counts",
        "repeated_event_audit",
        "late_view_audit",
        "heavy_viewer_audit",
        "product_funnel",
        "category_leaders",
        "unique_viewer_leaderboard",
        "trailing_day_leaderboard",
        "product_totals",
        "window_detail",
        "heatmap_all_windows",
        "rising_falling_products",
        "snapshot_reconcile",
        "snapshot_version_changes",
        "catalog_upsert",
        "stream_dedup_counts",
        "stream_view_alerts",
        "stream_user_visits",
        "co_viewed_products",
        "browse_pagerank",
        "recommend_products",
        "purchase_attribution",
        "product_price_history",
        "viewer_retention",
    ],
)
def test_hot_keys_do_not_skew_shuffle_tasks(spark, lopsided, shuffles, name):
    with session_settings(spark, CLUSTER_LIKE_CONF | SMALL_SCALE_SKEW_CONF):
        QUERIES[name](spark, lopsided).write.format("noop").mode("overwrite").save()
    large_shuffles = [
        task_sizes for task_sizes in shuffles() if sum(task_sizes) > NUM_ROWS / 4
    ]
    assert large_shuffles
    assert max(max(task_sizes) / sum(task_sizes) for task_sizes in large_shuffles) < 0.2
