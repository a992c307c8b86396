"""Shared fixtures for the Spark session and test data directories."""

import io
import os
from collections.abc import Callable
from contextlib import ExitStack, redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from barloom.session import build_session, temporary_settings
from tests.odd_market import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("barloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the generated dataset with 5 symbols."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to the generated dataset with 30 symbols."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the generated dataset with 300 symbols."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small market dataset with schema-valid edge cases in every table."""
    output_dir = tmp_path_factory.mktemp("odd market")
    write_edge_case_dataset(output_dir)
    return str(output_dir)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def rows_read(spark) -> Callable[[Callable], int]:
    """Return a function that runs an action and counts the rows it reads from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def count_input_rows(action: Callable) -> int:
        first_stage_id = spark_context.dagScheduler().nextStageId()
        action()
        spark_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, spark_context.dagScheduler().nextStageId())
        return sum(
            spark_context.statusStore().lastStageAttempt(n).inputRecords()
            for n in stage_ids
        )

    return count_input_rows


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each ``DataFrameWriter.parquet`` call, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        with lock, redirect_stdout(io.StringIO()) as buffer:
            writer._df.explain()
        plans[path] = buffer.getvalue()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
