import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from chartfold.session import build_session
from chartfold.sources.files import read_tables
from tests.odd_rows import make_edge_case_rows
from tests.support import ALL_SCHEMAS, CLUSTER_LIKE_CONF, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chartfold tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster(spark) -> Iterator[SparkSession]:
    """Yield the session configured to shuffle and partition small tables as if they were large."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_source(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_tables(spark, odd_source) -> dict[str, DataFrame]:
    return read_tables(spark, odd_source, ALL_SCHEMAS)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
