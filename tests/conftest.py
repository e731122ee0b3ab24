import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import make_edge_case_tables, append_to_table
from tidewick.operators.mixed_series import MAX_SERIES_ROWS_CONF
from tidewick.workspace import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a non-UTC time zone and small Arrow batches, to expose assumptions about either."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config options for one test. The options are unset on teardown."""
    changed_keys = []

    def set_option(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def split_series(configure) -> None:
    """Split series longer than 50 rows across tasks, and disable AQE coalescing so small blocks stay separate."""
    configure(MAX_SERIES_ROWS_CONF, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory) -> str:
    """Write each edge-case table as two files, so row versions and duplicates are co-located only by a shuffle."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        append_to_table(data_dir, table_name, rows[::2])
        append_to_table(data_dir, table_name, rows[1::2])
    return str(data_dir)
