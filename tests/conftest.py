from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.support import NO_COALESCE_CONF, settings, write_tables
from tillbook.session import build_session
from tillbook.sources.files import HadoopDirectory

# The suite runs thousands of tiny queries, which do not benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_every_commit(monkeypatch) -> list[str]:
    """Fail each commit once, after its data is written, and record the failed commits in a list."""
    original_create_text = HadoopDirectory.create_text
    failed_commits = []

    def fail_on_first_attempt(directory: HadoopDirectory, name: str, text: str) -> None:
        if name not in failed_commits:
            failed_commits.append(name)
            raise InterruptedError("stopped by the test")
        original_create_text(directory, name, text)

    monkeypatch.setattr(HadoopDirectory, "create_text", fail_on_first_attempt)
    return failed_commits


@pytest.fixture
def shop_dir(tmp_path) -> str:
    return str(tmp_path / "shop")
