import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lowmark.sources.store import Store
from tests.support import awkward

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
DATASET_WRITERS = {"awkward": awkward.write_tables, "empty": awkward.write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="Comma-separated table sets to compare results on: awkward, empty, or the name of "
        "a folder in TEST_DATA_DIR such as sf0.01.",
    )
    parser.addoption(
        "--tables-seed", type=int, default=1, help="Varies the awkward tables."
    )


def pytest_generate_tests(metafunc):
    if "tables_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "awkward").split(",")
        metafunc.parametrize(
            "tables_dir", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On tiny inputs, execution tracking and JIT optimization cost more than the queries.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables_dir(request, tmp_path_factory) -> str:
    """Return a directory of exported tables, either generated or located in TEST_DATA_DIR."""
    if request.param not in DATASET_WRITERS:
        return str(request.getfixturevalue("data_root") / request.param)
    dataset_dir = tmp_path_factory.mktemp(request.param)
    DATASET_WRITERS[request.param](
        dataset_dir, request.config.getoption("--tables-seed", 1)
    )
    return str(dataset_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
