import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import append_input_file
from wattfold.session import build_session
from wattfold.sources.schemas import INPUT_COLUMNS
from wattfold.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "wattfold-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    """Create a data directory of synthetic rows, mostly edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), INPUT_COLUMNS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    """Create a data directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_COLUMNS:
        append_input_file(data_dir, table_name)
    return data_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
