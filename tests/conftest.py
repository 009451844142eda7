"""Shared fixtures for the Spark session and the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.session import build_session
from pacekeeper.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables

# The suite generates more code than fits in the JVM's default code cache.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "pacekeeper tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Fail any test in which a join degenerates into a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing a realistic sample of all tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_tables(spark: SparkSession, sample: str) -> Warehouse:
    return Warehouse.at(spark, sample)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture
def folder(spark: SparkSession, tmp_path: os.PathLike) -> HadoopDirectory:
    """Return a job output directory that doesn't exist yet."""
    return HadoopDirectory(spark, os.path.join(tmp_path, "output"))
