"""Shared Spark session and test data fixtures."""

import os

import pytest

from callrank.session import build_session
from tests import made_up
from tests.support import write_parquet_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        # Use only the C1 JIT compiler, which suits the thousands of tiny plans the tests compile.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_dir():
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )
