import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.checkpoint.dir", str(shared_dir))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset of about 1,000 accounts, fewer than the number of summary cells."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset of about 10,000 accounts, several per summary cell."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Dataset with a few handwritten rows per table, mostly edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
