"""Table writes are atomic, replays are idempotent, and writers clean up only their own files."""

import random
import shutil
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from shelfpulse.schemas import LONG, STRING, TIMESTAMP, schema
from shelfpulse.sources.paths import SharedPath
from shelfpulse.sources.table import MAX_PENDING_UPSERTS, MicroBatch, Table
from shelfpulse.sources.versions import Version, VersionExpiredError
from tests.support import at, create_df, rows, session_settings

TABLE_SCHEMA = schema(time=TIMESTAMP, name=STRING, value=LONG)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_table(spark, path) -> Table:
    return Table(SharedPath(spark, path), TABLE_SCHEMA, ["time", "name"], "time")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return make_table(spark, tmp_path / "table")


@pytest.fixture
def named(spark):
    return lambda **values: create_df(
        spark, [(at("08:00"), *pair) for pair in values.items()], TABLE_SCHEMA
    )


def content(table: Table, version: Version | None = None) -> dict:
    return dict(rows(table.read(version), "name", "value"))


def test_create_is_idempotent(table, named):
    assert table.read().schema == TABLE_SCHEMA
    assert table.create() == table.create()
    version = table.replace(named(a=1))
    assert table.create() == version
    assert content(table) == {"a": 1}


def test_previous_version_remains_readable_after_replace(table, named):
    first_version = table.replace(named(a=1, b=2))
    table.replace(named(b=3))
    assert content(table) == {"b": 3}
    assert content(table, first_version) == {"a": 1, "b": 2}
    table.replace(named())
    assert content(table) == {}


def test_failed_write_is_rolled_back(table, named, tmp_path):
    table.replace(named(a=1))
    paths_before = sorted(tmp_path.rglob("*"))
    fails_on_b = when(col("name") == "b", raise_error("made-up failure")).otherwise(0)
    with pytest.raises(SPARK_ERRORS, match="made-up failure"):
        table.replace(named(a=2, b=2).repartition(1).withColumn("value", fails_on_b))
    assert content(table) == {"a": 1}
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_uncommitted_write_is_not_visible(table, named):
    table.replace(named(a=1))
    with table.versions.draft(table.versions.next_number()) as staging_dir:
        named(a=2).write.parquet(str(table.versions.data / staging_dir))
    assert content(table) == {"a": 1}


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_replayed_batch_is_skipped(table, named, write):
    first_version = write(table, named(a=1), MicroBatch(1, 0))
    assert write(table, named(a=99), MicroBatch(1, 0)) == first_version
    assert content(table) == {"a": 1}
    write(table, named(a=2), MicroBatch(2, 0))
    assert content(table) == {"a": 2}


def test_empty_upsert_records_batch_without_adding_data_files(table, named):
    first_version = table.upsert(named(a=1), MicroBatch(1, 0))
    assert table.upsert(named(), MicroBatch(1, 1)).folders == first_version.folders
    assert table.last_batch() == MicroBatch(1, 1)
    assert table.last_written().isEmpty()
    assert len(table.versions.data.names()) == 1


def test_upserts_keep_latest_value_per_key_across_compaction(spark, table):
    rng, expected = random.Random(3), {}
    keys = [
        (at("08:00") + timedelta(hours=13 * i), name) for i in range(5) for name in "ab"
    ]
    for iteration in range(MAX_PENDING_UPSERTS + 3):
        changes = {key: rng.choice([iteration, None]) for key in rng.sample(keys, 3)}
        version = table.upsert(
            create_df(spark, [(*key, changes[key]) for key in changes], TABLE_SCHEMA)
        )
        expected |= changes
        if iteration >= MAX_PENDING_UPSERTS - 1:
            assert rows(table.read()) == [
                (*key, expected[key]) for key in sorted(expected)
            ]
    assert len(version.changes) == 3
    day = at("08:00").date()
    assert rows(table.read(days=[day]), "time", "name") == [
        k for k in keys if k[0].date() == day
    ]


def test_minimum_date_partition_is_readable_after_compaction(spark, table):
    min_date_row = (at("0001-01-01 00:00"), "a", 1)
    table.upsert(create_df(spark, [min_date_row, (at("08:00"), "a", 2)], TABLE_SCHEMA))
    assert rows(table.read(table.compact(), days=[min_date_row[0].date()])) == [
        min_date_row
    ]


def test_merge_on_read_shuffles_only_upserted_partitions(
    spark, like_a_cluster, table, named, shuffles
):
    history = [(at("2024-09-30 08:00"), str(name), 0) for name in range(100)]
    table.replace_days(
        create_df(spark, history, TABLE_SCHEMA).union(named(a=1, b=1)), gather=False
    )
    table.upsert(named(a=2))
    assert sum(content(table).values()) == 3
    assert sum(map(sum, shuffles())) == 3


def test_superseded_versions_are_cleaned_up(table, named, tmp_path):
    for value in range(5):
        table.replace(named(a=value))
    assert len(table.versions.data.names()) == 2
    assert len(list(tmp_path.glob("table/versions/*.json"))) == 2
    assert table.versions.leftovers() == []


def test_files_from_previous_run_are_listed_but_not_deleted(
    spark, table, named, tmp_path
):
    old_version = table.replace(named(a=1))
    copy_dir = shutil.copytree(tmp_path / "table", tmp_path / "inherited")
    paths_before = set(copy_dir.rglob("*"))
    copied_table = make_table(spark, copy_dir)
    copied_table.upsert(named(b=1))
    for value in range(3):
        copied_table.replace(named(a=value))

    assert paths_before <= set(copy_dir.rglob("*"))
    assert copied_table.versions.leftovers() == [
        str(copy_dir / "versions" / f"{old_version.number:010d}.json"),
        str(copy_dir / "data" / old_version.changes[0]),
    ]


def test_cleanup_of_replaced_partition_preserves_other_partitions(
    spark, table, named, tmp_path
):
    next_day_df = create_df(spark, [(at("2024-10-02 08:00"), "b", 1)], TABLE_SCHEMA)
    replaced_partition = table.replace_days(named(a=1).union(next_day_df)).parts[
        "2024-10-01"
    ]
    copy_dir = shutil.copytree(tmp_path / "table", tmp_path / "inherited")
    copied_table = make_table(spark, copy_dir)
    for writer in (table, copied_table):
        for value in (2, 3):
            writer.replace_days(named(a=value))
        assert content(writer) == {"a": 3, "b": 1}

    assert not (table.versions.data / replaced_partition).exists()
    assert table.versions.leftovers() == []
    assert copied_table.versions.leftovers()[1:] == [
        str(copy_dir / "data" / replaced_partition)
    ]


def test_second_writer_cannot_commit_same_version(table):
    table.create()
    with pytest.raises(FileExistsError):
        table.versions.commit(Version(0, notes={"by": "someone else"}))


def test_pinned_version_is_retained_until_released(table, named):
    with table.versions.reading(table.replace(named(a=0)), table.read) as pinned_df:
        for value in range(1, 6):
            table.replace(named(a=value))
        assert rows(pinned_df, "value") == [(0,)]
        assert len(table.versions.data.names()) == 3
    table.replace(named(a=6))
    assert len(table.versions.data.names()) == 2


def test_read_raises_after_pin_expires(spark, table, named, monkeypatch):
    monkeypatch.setattr("shelfpulse.sources.versions.PIN_SECONDS", 0)
    first_version = table.replace(named(a=1))
    ignore_missing_files = session_settings(
        spark, {"spark.sql.files.ignoreMissingFiles": "true"}
    )
    with ignore_missing_files, pytest.raises(
        VersionExpiredError
    ), table.versions.reading(first_version, table.read) as pinned_df:
        table.replace(named(a=2))
        table.replace(named(a=3))
        pinned_df.collect()
