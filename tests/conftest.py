import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stridewatch.operators.sequences import MIN_SLICE_ROWS_SETTING
from stridewatch.session import default_settings
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a daylight saving time zone, as results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset large enough to train and evaluate the models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with ties, boundary values and malformed rows, and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: table.slice(0, 0) for name, table in made_up.odd_tables().items()}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small inputs exercise the code path for skewed keys."""
    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
