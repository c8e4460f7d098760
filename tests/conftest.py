from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfscope.plans.dataset import Dataset
from shelfscope.session import session_builder
from tests.odd_dataset import generate_edge_case_tables, write_dataset
from tests.support import LARGE_DATA_SETTINGS, data_dir, settings, write_test_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_large_data(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["as_small_data", "as_large_data"])
def any_size(request) -> None:
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    if request.param == "as_large_data":
        request.getfixturevalue("as_large_data")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_tables_stored(spark, odd_data, tmp_path_factory) -> tuple[str, str]:
    """Write the edge-case product and review tables and return their paths."""
    dataset = Dataset(spark, odd_data)
    return write_test_tables(
        tmp_path_factory.mktemp("tables"), dataset.products, dataset.reviews
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
