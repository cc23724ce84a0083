import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firmlake.plans.extract import Extract
from firmlake.session import SESSION_SETTINGS, temporary_settings
from firmlake.sources.tables import Layout
from tests.odd_rows import write_edge_case_extract
from tests.support import open_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so compilation takes more time than execution.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return the path to a copy of the small extract with edge-case rows added."""
    return write_edge_case_extract(Path(small_dir), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_extract(spark, odd_dir):
    return Extract(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return open_duckdb(odd_dir)


@pytest.fixture(scope="session")
def medium_db(medium_dir):
    return open_duckdb(medium_dir)


@pytest.fixture
def lake(tmp_path):
    return Layout(str(tmp_path / "lake"))
