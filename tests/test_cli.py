"""End-to-end CLI tests that run the README workflows on synthetic input."""

import shlex
from pathlib import Path
from unittest.mock import patch

import pytest

from shelfpulse.cli import main
from shelfpulse.session import get_shell_settings
from shelfpulse.sources.store import STORE_ENV_VAR
from tests.support import (
    at,
    read_store_counts,
    make_csv_line,
    make_event,
    message,
    rows,
    write_valid_csv,
    write_tables,
)


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the command's output."""
    monkeypatch.setenv(STORE_ENV_VAR, str(store.root))

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    views = [("08:00", 1), ("09:00", 1), ("09:00", 2)]
    write_valid_csv(
        tmp_path / "files" / "a.csv", *(make_csv_line(*view) for view in views)
    )


def test_pipeline_from_csv_to_dashboard_and_export(run, files, tmp_path):
    write_tables(tmp_path / "tables", catalog_updates=[(1, "1", "mug")])
    run("publish @/files @/topic @/rejects")
    run("count @/topic --drain --mode update --progress-log @/log")
    run("update-catalog @/tables/catalog_updates.parquet")

    assert run("report").count("mug") == 2
    assert run("report --scope newest").count("mug") == 1
    assert "newest window" in run(
        "dashboard @/dashboard --scope newest --top 5 --trend mug 2"
    )
    [export_path] = Path(run("export @/csv --scope '08:00 - 09:00'").strip()).glob(
        "*.csv"
    )
    assert export_path.read_text().splitlines()[1:] == ["08:00 - 09:00,1,mug,1"]
    assert len(list(tmp_path.glob("log/*.json"))) == 1
    assert run("leftovers @/store/snapshot") == ""


def test_file_ingestion_commands(spark, run, files, tmp_path):
    run("chain @/files @/topic --save @/top")
    top_products_df = spark.read.parquet(str(tmp_path / "top"))
    assert rows(top_products_df, "rank", "product_id", "total_views") == [
        (1, "1", 2),
        (2, "2", 1),
    ]
    assert (
        run("count-files @/files @/counts --drain").count("|2024-10-01 10:00:00|") == 2
    )
    run("load-events @/files @/events")
    assert spark.read.parquet(str(tmp_path / "events" / "rows")).count() == 3


def test_watch_respects_starting_offsets(run, inbox):
    inbox.send(*[message("08:00", "early")] * 2, *[message("08:00", "later")] * 2)
    output = run(
        """watch alerts @/inbox @/alerts --drain --threshold 2 --start '{"0": 1}'"""
    )
    assert "later" in output and "early" not in output
    assert run("show alerts @/alerts") == output


def test_folder_topic_accepts_reader_options(run, inbox):
    for product_id in (1, 2):
        inbox.send(message("08:00", product_id))
    output = run(
        "watch ranking @/inbox?maxFilesPerTrigger=1 @/ranking --drain --lateness 600"
    )
    assert output.count("Ranking after batch") == 2


def test_maintenance_commands(run, store, tmp_path):
    window_bounds = (at("08:00"), at("09:00"))
    write_tables(
        tmp_path / "tables",
        sink_batches=[(1, 0, *window_bounds, "1", 4), (2, 0, *window_bounds, "1", 1)],
        shop_events=[make_event("10:00", 1), make_event("2024-10-02 10:00", 1)],
        event_messages=[(0, 0, at("08:00"), b"{")],
    )
    run("merge @/tables/sink_batches.parquet")
    assert read_store_counts(store) == [("08:00", "1", 1)]
    run("recover @/tables/sink_batches.parquet")
    run("backfill @/tables/shop_events.parquet --since 2024-10-01T09:00")
    run("fold --hourly-days 1")
    assert read_store_counts(store) == [("00:00", "1", 6), ("2024-10-02 10:00", "1", 1)]

    run("clean-views @/tables/shop_events.parquet @/views")
    assert len(list(tmp_path.glob("views/data/*/day=*"))) == 2
    assert "viewers_7d" in run("reach @/tables/shop_events.parquet @/reach")
    assert "bad_json" in run("check-messages @/tables/event_messages.parquet @/faulty")


def test_runs_query_by_name(run, data_dir):
    assert run(f"query top_products {data_dir / 'sf0.001'} --rows 3").count("\n|") == 4


def test_missing_paths_and_invalid_arguments_exit_with_errors(run):
    assert "no event files at" in run("publish @/nowhere @/topic @/rejects", status=1)
    assert "Path does not exist" in run("count @/nowhere --drain", status=1)
    for command in (
        "dashboard @ --top 16",
        "export @ --scope soon",
        "count @ --start 7",
    ):
        with pytest.raises(SystemExit, match="2"):
            run(command)


def test_live_deployment_supports_rerun_and_repair(run, inbox, store, tmp_path):
    inbox.send(
        message("08:00", "missed"), message("08:00", "seen"), message("09:00", "seen")
    )
    output = run("""live @/inbox @/lists --drain --top 3 --start '{"0": 1}'""")
    assert "seen" in output and "missed" not in output
    assert run("live @/inbox @/lists --drain --top 3") == output
    assert "09:00 - 10:00" in run("report windows")

    assert "missed" in run("repair @/inbox --until 2024-10-02 --check-only")
    assert "missed" not in run("report names")
    run("repair @/inbox --until 2024-10-02")
    assert read_store_counts(store) == [
        ("08:00", "missed", 1),
        ("08:00", "seen", 1),
        ("09:00", "seen", 1),
    ]

    write_tables(
        tmp_path / "tables",
        shop_events=[make_event("09:00", 1, price=2.5, category_id=1)],
    )
    assert "only_stored" in run("reconcile @/tables/shop_events.parquet")
    assert "2.5" in run("price-history @/tables/shop_events.parquet @/prices")


@pytest.mark.parametrize("topic", ["kafka://broker:9092/clicks", "@/folder"])
def test_kafka_connector_is_requested_only_for_kafka_uris(run, topic):
    with patch(
        "shelfpulse.cli.build_session", side_effect=OSError("no session")
    ) as mock_build_session:
        run(f"count {topic}", status=1)
    packages = get_shell_settings(mock_build_session.call_args.args[1]).get(
        "spark.jars.packages", ""
    )
    assert ("spark-sql-kafka" in packages) == topic.startswith("kafka")
