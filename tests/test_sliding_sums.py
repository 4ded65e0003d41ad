"""Sliding sums match Spark's sliding windows while shuffling about one row per input row."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from shelfpulse.operators.views import sum_sliding_windows
from shelfpulse.schemas import LONG, STRING, TIMESTAMP, schema
from tests.support import at, create_df, rows

COUNTS_SCHEMA = schema(window_start=TIMESTAMP, product_id=STRING, view_count=LONG)

# The timestamp range limits, the Unix epoch, and both DST transitions in the session time zone.
TIMES = [
    "0001-01-01 00:00",
    "1969-12-31 22:00",
    "2024-03-10 01:00",
    "2024-11-03 01:00",
    "9999-12-31 20:00",
]


def test_each_count_is_shuffled_once(spark, shuffles):
    counts_df = create_df(
        spark, [(at("08:00"), str(product), 1) for product in range(500)], COUNTS_SCHEMA
    )
    assert len(rows(sum_sliding_windows(counts_df, "1 hour", "10 minutes"))) == 6 * 500
    assert sum(map(sum, shuffles())) == 500


def test_skewed_product_is_distributed_across_tasks(spark, like_a_cluster, shuffles):
    history = [
        (at("00:00") + timedelta(minutes=10 * i), "1", 1) for i in range(60 * 144)
    ]
    sums_df = sum_sliding_windows(
        create_df(spark, history, COUNTS_SCHEMA), "1 hour", "10 minutes"
    )
    assert sum(views for *_, views in rows(sums_df)) == 6 * len(history)
    rows_per_task = max(shuffles(), key=sum)
    assert max(rows_per_task) < sum(rows_per_task) / 3
    assert sum(rows_per_task) < 1.1 * len(history)


@pytest.mark.parametrize("size", [0, 300])
@pytest.mark.parametrize(
    ("width", "step"),
    [("1 hour", "10 minutes"), ("1 hour 30 minutes", "20 minutes"), ("1 day", "1 day")],
)
def test_matches_spark_windows_with_gaps_nulls_duplicates_and_edge_dates(
    spark, size, width, step
):
    rng = random.Random(3)
    edge_case_rows = [
        (
            (
                at(rng.choice(TIMES)) + timedelta(minutes=5 * rng.randrange(48))
                if i % 20
                else None
            ),
            rng.choice(["7", "7", "7", "007", "", None]),
            rng.choice([1, 2, 30, 0, -1, None]),
        )
        for i in range(size)
    ]
    counts_df = create_df(spark, edge_case_rows + edge_case_rows[::7], COUNTS_SCHEMA)
    expected_df = (
        counts_df.groupBy(window("window_start", width, step), "product_id")
        .agg(F.sum("view_count").alias("view_count"))
        .select("window.*", "product_id", "view_count")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    actual_df = sum_sliding_windows(counts_df, width, step)
    assert actual_df.dtypes == expected_df.dtypes
    string_columns = [col(name).cast("string") for name in actual_df.columns]
    assert rows(actual_df, *string_columns) == rows(expected_df, *string_columns)
