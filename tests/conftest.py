import os
from pathlib import Path

import pytest

from shelfwave.operators.slicing import SLICE_ROWS_SETTING
from shelfwave.queries.inputs import QueryInputs
from shelfwave.session import build_session
from shelfwave.sources.warehouse import Warehouse
from tests.awkward_data import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour offset and daylight saving time expose any code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture
def awkward(spark, awkward_dir) -> QueryInputs:
    return QueryInputs(spark, awkward_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)


@pytest.fixture
def set_slice_rows(spark):
    """Yield a setter for the slice row limit, so tests can treat small groups as oversized."""
    yield lambda n_rows: spark.conf.set(SLICE_ROWS_SETTING, str(n_rows))
    spark.conf.unset(SLICE_ROWS_SETTING)
