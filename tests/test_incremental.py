"""Tests that refresh and micro-batch costs scale with new data rather than the full history."""

from collections.abc import Callable
from itertools import count

import pytest
from barloom.schemas import BAR_FEED_SCHEMA, BAR_STORE_SCHEMA, FORECAST_LOG_SCHEMA
from barloom.streaming.forecast_metrics import stream_forecast_metrics
from barloom.streaming.ingest import stream_ingest
from tests.builders import (
    to_feed_rows,
    to_store_rows,
    instant,
    make_random_walk,
    write_parquet_rows,
)

NUM_DAYS = 1000
HISTORY = {
    symbol: make_random_walk(symbol, NUM_DAYS, "2018-01-01", n)
    for n, symbol in enumerate("ABCD")
}


@pytest.fixture
def shuffled_rows(spark) -> Callable[[Callable], int]:
    """Return a function that runs a callable and counts the shuffle records it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def count_shuffle_records(func: Callable) -> int:
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        func()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        return sum(
            jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in stage_ids
        )

    return count_shuffle_records


@pytest.fixture
def add_file(tmp_path) -> Callable[..., str]:
    """Return a function that adds a Parquet file to a directory and returns the directory path."""
    file_ids = count()

    def write_file(dir_name: str, rows: list, schema=BAR_STORE_SCHEMA) -> str:
        write_parquet_rows(
            tmp_path / dir_name / f"{next(file_ids)}.parquet", rows, schema
        )
        return f"{tmp_path}/{dir_name}"

    return write_file


@pytest.fixture
def store(add_file) -> str:
    """Write a bar store that is missing the last three days of A and an early six months of B."""
    bars = (
        HISTORY["A"][:-3]
        + HISTORY["B"][:100]
        + HISTORY["B"][225:]
        + HISTORY["C"]
        + HISTORY["D"]
    )
    return add_file("store", to_store_rows(bars))


def test_ingesting_late_bars_does_not_shuffle_store(
    spark, store, add_file, shuffled_rows, tmp_path
):
    feed_rows = to_feed_rows(
        [HISTORY["A"][0], HISTORY["B"][100], HISTORY["A"][-1]], 1, "2022-03-01"
    )
    input_dir = add_file("inbox", feed_rows, BAR_FEED_SCHEMA)
    assert (
        shuffled_rows(
            lambda: stream_ingest(spark, input_dir, store, f"{tmp_path}/state")
        )
        < 20
    )
    assert spark.read.parquet(store).count() == 4 * NUM_DAYS - 126


def test_forecast_batch_writes_only_changed_predictions(
    spark, store, add_file, shuffled_rows, tmp_path
):
    def run_batch(bars: list, logged_at: str):
        log_rows = [
            (1, symbol, date, 50.0, instant(logged_at)) for symbol, date, *_ in bars
        ]
        input_dir = add_file("inbox", log_rows, FORECAST_LOG_SCHEMA)
        return stream_forecast_metrics(spark, input_dir, store, f"{tmp_path}/out")

    run_batch(HISTORY["C"][::100] + HISTORY["D"], "2022-01-01")
    assert shuffled_rows(lambda: run_batch(HISTORY["C"][:1], "2022-01-02")) < 100
    latest_changes_dir = max((tmp_path / "out" / "predictions").glob("*-changes"))
    assert spark.read.parquet(str(latest_changes_dir)).count() == 1
