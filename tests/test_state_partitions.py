"""Tests that state partitions for streaming daily bars scale with cluster size, not trade input size."""

import pytest

from barloom.operators import partitioning
from barloom.queries import streams
from barloom.streaming import daily_bars
from tests.builders import SimulatedCrash


def test_state_partitions_are_capped_per_core_for_large_input(
    spark, small_dir, setting, monkeypatch
):
    def capture_state_partitions(*_args, state_partitions: int) -> None:
        raise SimulatedCrash(state_partitions)

    setting("spark.sql.shuffle.partitions", 10_000)
    monkeypatch.setattr(partitioning, "_LEAST_BYTES_PER_TASK", 1)
    monkeypatch.setattr(daily_bars, "stream_daily_bars", capture_state_partitions)
    with pytest.raises(SimulatedCrash) as exc_info:
        streams.stream_daily_bars(spark, small_dir)
    assert exc_info.value.args == (4 * spark.sparkContext.defaultParallelism,)
