"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bondmill.operators.skew import HOT_KEY_ROWS_SETTING
from bondmill.session import build_session, temporary_settings
from bondmill.sources.store import TableStore
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "bondmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small inputs through the large-table code paths: shuffle joins and skew handling."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "20",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def lost_shuffles(spark):
    """Simulate executor loss by unregistering each shuffle's output once."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    lost_ids, stop_event = set(), threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    fault_injector = threading.Thread(
        target=drop_shuffle_outputs, args=(get_shuffle_ids(),)
    )
    fault_injector.start()
    yield lost_ids
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
