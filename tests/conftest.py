from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from segue.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TIGHT_LIMITS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            # The test tables are so small that the optimising JIT compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Retain job and stage history for tests that inspect shuffle metrics.
            "spark.ui.retainedJobs": "3000",
            "spark.ui.retainedStages": "3000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Folder of realistic tables with about a thousand playlists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Folder of small edge-case tables with nulls, duplicates, hot keys and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield
