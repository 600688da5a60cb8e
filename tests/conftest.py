import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelstar.operators.joins import BROADCAST_SETTING
from reelstar.session import build_session
from tests.awkward_data import build_edge_case_tables
from tests.support import create_session_with_settings, write_dataset

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_SETTING: -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "6g",
            # The inputs are tiny, so the optimising JIT compiler would only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "3",
            # Fail on implicit cross joins in any plan, including those of materialized intermediate results.
            "spark.sql.crossJoin.enabled": "false",
            # Far from UTC, to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unbroadcast_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled."""
    return create_session_with_settings(spark, NO_BROADCAST_SETTINGS)


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs: many splits, no partition coalescing, no broadcast joins."""
    settings = {
        "spark.sql.files.maxPartitionBytes": 512,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return create_session_with_settings(spark, NO_BROADCAST_SETTINGS | settings)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
