import os
from pathlib import Path

import pytest

from postalmanac import Warehouse, build_session
from tests import dirty_data
from tests.support import write_tables

# Test inputs are too small to benefit from the optimizing JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            # Use a large, fractional-hour UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    """Dataset directories by name. Skips tests that need shared data if TEST_DATA_DIR is unset."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the shared tables")
        scale = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[size]
        return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory) -> DataFolders:
    """Return the directories of the shared, dirty and empty datasets, each with all input tables."""
    return DataFolders(
        dirty=write_tables(tmp_path_factory.mktemp("dirty"), dirty_data.tables(seed=1)),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
