"""Shared pytest fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, rows, write_sources
from tillhouse import Warehouse, build_session
from tillhouse.jobs import find_jobs
from tillhouse.session import overridden

# Tests run many small queries, which do not benefit from the optimising JIT compiler or a large heap.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn700m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given rows per table to a new source directory; other tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture(scope="session")
def run(spark: SparkSession, sources: Callable[..., str]) -> Callable[..., list[tuple]]:
    """Return a helper that runs a job by name on the given rows per table and collects all or selected columns."""
    jobs = find_jobs()
    return lambda name, *columns, **tables: rows(
        jobs[name](spark, sources(**tables)), *columns
    )


@pytest.fixture(scope="session")
def odd_dir(sources: Callable[..., str]) -> str:
    return sources(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(sources: Callable[..., str]) -> str:
    return sources()


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_CONF):
        yield
