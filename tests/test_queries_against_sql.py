"""Tests that compare every query expressible in SQL with its reference SQL statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import pytest

from shelfpulse.plans import snapshots, snapshots_sql, streams, streams_sql
from shelfpulse.plans.directory import discover_queries
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    connect_duckdb,
    session_settings,
    write_tables,
)

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in SQL_STATEMENTS.items() if sql]
QUERIES_WITHOUT_SQL = [name for name, sql in SQL_STATEMENTS.items() if not sql]

MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward, empty):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    table_dirs = {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward,
        "empty": empty,
    }

    def compare(name: str, source: str) -> int:
        session = spark.newSession()
        tables = table_dirs[source]
        with session_settings(
            session, CLUSTER_LIKE_CONF if source == "awkward" else {}
        ):
            return assert_matches_sql(
                QUERIES[name](session, tables), tables, SQL_STATEMENTS[name]
            )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    selected = [
        item for item in request.session.items if item.function is test_against_sql
    ]
    yield {item: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_against_sql(request, comparisons, name, source):
    row_count = comparisons[request.node].result()
    if source == "awkward":
        assert row_count > 0, f"the awkward tables give {name} nothing to do"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_views_for_empty_tables(spark, empty, name):
    assert all(row.views == 0 for row in QUERIES[name](spark, empty).collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (snapshots.snapshot_replace, snapshots_sql.LAST_BATCH),
        (streams.stream_snapshot_store, streams_sql.STREAMED_COUNTS),
    ],
    ids=["snapshot_replace", "stream_snapshot_store"],
)
def test_timestamped_results_match_sql_and_record_write_time(spark, tables, query, sql):
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    result_df = query(spark, tables)
    assert_matches_sql(result_df.drop("updated_at"), tables, sql)
    [(updated_at,)] = result_df.select("updated_at").distinct().collect()
    assert started_at <= updated_at <= datetime.now(UTC).replace(tzinfo=None)
    assert updated_at.microsecond == 0


def test_docs_list_every_query_with_its_columns(empty):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_columns = dict(
        re.findall(r"^\| \*\*(\w+)\*\* \|.*\| (.*) \|$", docs, re.MULTILINE)
    )
    assert list(documented_columns) == list(QUERIES)
    connection = connect_duckdb(empty)
    for name in QUERIES_WITH_SQL:
        assert (
            documented_columns[name].split(", ")
            == connection.sql(SQL_STATEMENTS[name]).columns
        )
