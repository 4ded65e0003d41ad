"""Helpers for building small synthetic inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse.operators.views import extract_logged_views
from shelfpulse.plans import inputs_sql
from shelfpulse.schemas import SHOP_EVENT, TOPIC_RECORD, UNTYPED_SNAPSHOT
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.sources.warehouse import TABLE_SCHEMAS, table_path
from shelfpulse.streaming.replay import process_all_available

CSV_HEADER = ",".join(SHOP_EVENT.names)

# Plan as if the data were large: disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# AQE skew join thresholds, scaled down for the test tables.
SMALL_SCALE_SKEW_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def at(text: str) -> datetime:
    """Parse a timestamp. A time without a date, such as '08:30', defaults to 2024-10-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-10-01 {text}")


def format_event_time(time: str | datetime) -> str:
    """Return a timestamp in the event log format."""
    return f"{at(time) if isinstance(time, str) else time} UTC"


def make_event(time, product_id, event_type="view", **fields) -> dict:
    """Build an event log row, with unspecified fields set to null."""
    base_fields = {
        "event_time": format_event_time(time),
        "event_type": event_type,
        "product_id": product_id,
    }
    return dict.fromkeys(SHOP_EVENT.names) | base_fields | fields


def message(time, product_id, user_id=1, event_type="view") -> bytes:
    fields = {
        "event_time": format_event_time(time),
        "event_type": event_type,
        "product_id": product_id,
    }
    return json.dumps(fields | {"user_id": user_id}).encode()


def make_csv_line(time, product_id, **fields) -> str:
    """Build a line for a valid event CSV file. Fields are written as is, without quoting."""
    row = (
        make_event(time, product_id, category_id=2, user_id=3, user_session="s")
        | fields
    )
    return ",".join("" if value is None else str(value) for value in row.values())


def write_valid_csv(path: Path, *lines: str) -> None:
    path.write_text("".join(f"{line}\n" for line in (CSV_HEADER, *lines)))


def write_malformed_csv(path: Path, *records: str) -> None:
    """Write a spreadsheet-corrupted CSV: quoted lines, tabs in the header, no trailing newline."""
    lines = (
        text.replace('"', '""') for text in (CSV_HEADER.replace("_t", "_\tt"), *records)
    )
    path.write_bytes("\r\n".join(f'"{line}"' for line in lines).encode())


def stored(time: str, product_id: str, view_count: int | str) -> tuple:
    """Build an untyped snapshot row whose write time is the end of its hourly window."""
    window_end = at(time) + timedelta(hours=1)
    return (
        str(at(time)),
        str(window_end),
        product_id,
        str(view_count),
        f"{window_end.isoformat()}+00:00",
    )


def populate_store(store, *counts: tuple) -> None:
    """Import (window_start, product_id, view_count) tuples into a store."""
    untyped_rows = [stored(*count) for count in counts]
    store.import_counts(create_df(store.root.spark, untyped_rows, UNTYPED_SNAPSHOT))


def read_store_counts(store) -> list[tuple]:
    """Return the stored counts in the format accepted by ``populate_store``."""
    return [
        (f"{start:%Y-%m-%d %H:%M}".removeprefix("2024-10-01 "), *rest)
        for start, *rest in rows(
            store.counts(), "window_start", "product_id", "view_count"
        )
    ]


def create_events_df(spark, events):
    return spark.createDataFrame(create_arrow_table(events, SHOP_EVENT))


def create_views_df(spark, events):
    return extract_logged_views(create_events_df(spark, events))


def create_arrow_table(records, schema) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in the Spark schema's column order."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(spark, records, schema):
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            table_path(folder, name),
        )
    return str(folder)


class FolderTopicProducer:
    """Test producer that appends messages to a folder topic, one file per send."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.topic = FolderTopic(spark, folder)
        self.sent = 0

    def send(self, *values: bytes | None, received: str = "23:00") -> None:
        records = [
            (self.sent + index, 0, at(received), value)
            for index, value in enumerate(values)
        ]
        self.sent += len(records)
        staging_path = self.folder / f".{uuid4().hex}"
        pq.write_table(create_arrow_table(records, TOPIC_RECORD), staging_path)
        staging_path.rename(self.folder / f"{self.sent:06d}.parquet")

    def play(self, query, *batches: list) -> None:
        """Send each batch and wait for the streaming query to process it, then stop the query."""
        try:
            for batch in batches:
                self.send(*batch)
                process_all_available(query)
        finally:
            query.stop()


def crash_after(target, method_name: str):
    """Patch a method to raise ``ConnectionError`` after the original call completes."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise ConnectionError("made-up crash")

    return patch.object(target, method_name, call_then_raise)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view registered for each source table."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(table_path(tables_dir, name)).create_view(name)
    return conn


def query_logged_views(tables_dir: str) -> pd.DataFrame:
    """Query view events from the event log using DuckDB."""
    return (
        connect_duckdb(tables_dir)
        .sql(f"WITH {inputs_sql.VIEWS_CTE} SELECT * FROM views")
        .df()
    )


def query_streamed_views(tables_dir: str) -> pd.DataFrame:
    """Query view events from the recorded messages using DuckDB."""
    return (
        connect_duckdb(tables_dir)
        .sql(f"WITH {inputs_sql.MESSAGES_CTE} SELECT * FROM streamed")
        .df()
    )


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls first. Float columns are compared last, as their rounding may differ."""
    records = list(records)
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*records)
    ]
    sort_indices = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert that the columns and rows match the DuckDB query result, and return the row count."""
    expected = connect_duckdb(tables_dir).sql(sql)
    actual = rows(df)
    assert df.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
    return len(actual)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
