import json
import os
from collections import defaultdict
from pathlib import Path

import pytest

from shelfpulse.sources.store import Store
from tests.awkward_tables import build_edge_case_tables
from tests.session import start_session
from tests.support import (
    CLUSTER_LIKE_CONF,
    FolderTopicProducer,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("event-log"))


@pytest.fixture
def shuffles(spark):
    """Yield a function that returns shuffle records read per task for each stage since the test began."""
    sc = spark.sparkContext

    def wait_for_listener_bus() -> None:
        sc._jsc.sc().listenerBus().waitUntilEmpty()

    def get_shuffle_read_counts() -> list[list[int]]:
        wait_for_listener_bus()
        counts_by_stage = defaultdict(list)
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerTaskEnd":
                metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                counts_by_stage[event["Stage ID"]].append(metrics["Total Records Read"])
        return list(counts_by_stage.values())

    wait_for_listener_bus()
    log_dir = Path(sc.getConf().get("spark.eventLog.dir"))
    with (log_dir / f"{sc.applicationId}.inprogress").open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield get_shuffle_read_counts


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory that holds the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def tables(request, data_dir, awkward) -> str:
    """Parametrize a test over the sample and edge-case table directories."""
    return awkward if request.param == "awkward" else str(data_dir / "sf0.01")


@pytest.fixture
def inbox(spark, tmp_path) -> FolderTopicProducer:
    return FolderTopicProducer(spark, tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield
