"""Tests for streaming queries across micro-batches, restarts and batch replays."""

from itertools import count
from pathlib import Path

import pytest

from barloom.operators.indicators import build_indicator_panel
from barloom.schemas import (
    BAR_FEED_SCHEMA,
    BAR_STORE_SCHEMA,
    FORECAST_LOG_SCHEMA,
    TRADES_SCHEMA,
)
from barloom.streaming.daily_bars import stream_daily_bars
from barloom.streaming.forecast_metrics import stream_forecast_metrics
from barloom.streaming.indicators import stream_indicators
from barloom.streaming.ingest import stream_ingest
from tests.builders import (
    NAN,
    to_feed_rows,
    to_store_rows,
    make_bars_df,
    make_bars,
    day,
    instant,
    make_random_walk,
    collect_sorted_tuples,
    write_parquet_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one Parquet file to the input directory and returns that directory."""
    file_ids = count()

    def write_batch(rows, schema) -> str:
        write_parquet_rows(
            tmp_path / "inbox" / f"{next(file_ids)}.parquet", rows, schema
        )
        return f"{tmp_path}/inbox"

    return write_batch


def delete_last_commit(root_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between a batch's write and its commit."""
    for commits_dir in root_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_ingest_stores_earliest_completed_bar_exactly_once(spark, tmp_path, deliver):
    def run_stream(feed_rows: list) -> list:
        input_dir = deliver(feed_rows, BAR_FEED_SCHEMA)
        return collect_sorted_tuples(
            stream_ingest(spark, input_dir, f"{tmp_path}/store", f"{tmp_path}/state"),
            "close",
        )

    assert run_stream(
        to_feed_rows(make_bars("AAA", [1.0, 2.0]), 1, "2020-01-02 15:00")
    ) == [(1.0,)]
    delete_last_commit(tmp_path)
    second_batch = make_bars("AAA", [3.0, 4.0]) + make_bars(
        "AAA", [5.0], start="1990-01-01"
    )
    assert run_stream(to_feed_rows(second_batch, 2, "2020-01-03 15:00")) == [
        (1.0,),
        (4.0,),
        (5.0,),
    ]


def test_daily_bar_is_emitted_exactly_once_at_lateness_cutoff(spark, tmp_path, deliver):
    def make_trade(
        trade_id: int,
        traded_at: str,
        price: float,
        reported_at: str = "",
        symbol: str = "AAA",
    ):
        return (
            trade_id,
            symbol,
            instant(traded_at),
            instant(reported_at or traded_at),
            price,
            10,
        )

    def run_stream(*trades):
        return stream_daily_bars(
            spark, deliver(trades, TRADES_SCHEMA), f"{tmp_path}/out"
        )

    first_trade = make_trade(2, "2022-01-03 15:00", 5.0)
    assert run_stream(first_trade, make_trade(3, "2022-01-04 00:59:59.999999", 7.0))[
        "bars"
    ].isEmpty()
    delayed_trade = make_trade(1, "2022-01-03 15:00", 4.0, "2022-01-04 00:59:59.999999")
    assert run_stream(
        first_trade, delayed_trade, make_trade(4, "2022-01-04 01:00", NAN)
    )["bars"].isEmpty()

    late_trade = make_trade(5, "2022-01-03 16:00", 99.0, "2022-01-04 01:00")
    expected = [("AAA", day("2022-01-03"), 4.0, 5.0, 4.0, 5.0, 20, 2)]
    assert (
        collect_sorted_tuples(
            run_stream(
                late_trade, make_trade(6, "2022-01-04 01:00", 1.0, symbol="BBB")
            )["bars"]
        )
        == expected
    )
    delete_last_commit(tmp_path)
    tables = run_stream(make_trade(7, "2022-01-09 12:00", 1.0, "2022-01-04 02:00"))
    assert collect_sorted_tuples(tables["bars"]) == expected
    assert collect_sorted_tuples(tables["rejected"], "trade_id", "reason") == [
        (4, "invalid"),
        (5, "late"),
        (7, "reported_before_trade"),
    ]


def test_indicators_resume_after_batch_replay_and_long_data_gap(
    spark, tmp_path, deliver
):
    active_bars = make_random_walk("AAA", 90)
    idle_bars = make_random_walk("BBB", 30, seed=1)
    batches = (
        active_bars[:30] + idle_bars,
        active_bars[30:31],
        active_bars[31:] + make_random_walk("BBB", 5, "2024-01-01"),
    )
    for batch in batches:
        panel_df = stream_indicators(
            spark,
            deliver(to_store_rows(batch) * 2, BAR_STORE_SCHEMA),
            f"{tmp_path}/out",
        )
        delete_last_commit(tmp_path)
    assert_same_rows(
        panel_df,
        build_indicator_panel(
            make_bars_df(spark, [bar for batch_bars in batches for bar in batch_bars])
        ),
    )


def test_forecast_metrics_upsert_corrections_and_ignore_stale_predictions(
    spark, tmp_path, deliver
):
    store_path = write_parquet_rows(
        tmp_path / "store.parquet",
        to_store_rows(make_bars("AAA", [10.0, 20.0])),
        BAR_STORE_SCHEMA,
    )

    def run_stream(*predictions) -> list:
        rows = [
            (1, "AAA", day(target_date), value, instant(issued_at))
            for target_date, value, issued_at in predictions
        ]
        metrics_df = stream_forecast_metrics(
            spark, deliver(rows, FORECAST_LOG_SCHEMA), store_path, f"{tmp_path}/out"
        )
        return collect_sorted_tuples(metrics_df, "n", "mae")

    assert run_stream(
        ("2020-01-01", 14.0, "2022-01-02"), ("2020-01-02", 22.0, "2022-01-02")
    ) == [(2, 3.0)]
    delete_last_commit(tmp_path)
    assert run_stream(
        ("2020-01-01", 10.0, "2022-01-03"), ("2020-01-02", 99.0, "2022-01-01")
    ) == [(2, 1.0)]
    assert run_stream(
        ("2020-01-01", NAN, "2022-01-04"), ("2020-01-09", 1.0, "2022-01-04")
    ) == [(2, 1.0)]


def test_daily_bars_are_emitted_for_pre_epoch_dates(spark, tmp_path, deliver):
    dates = ("1929-10-29", "1969-12-31", "1970-01-01", "1970-01-05")
    trades = [
        (trade_id, "AAA", *[instant(f"{date} 12:00")] * 2, 1.0, 1)
        for trade_id, date in enumerate(dates)
    ]
    bars_df = stream_daily_bars(
        spark, deliver(trades, TRADES_SCHEMA), f"{tmp_path}/out"
    )["bars"]
    assert collect_sorted_tuples(bars_df, "date") == [
        (day(date),) for date in dates[:3]
    ]


def test_late_bar_is_rejected_and_logged(spark, tmp_path, deliver, caplog):
    bars = make_random_walk("AAA", 5)
    for batch in (bars[:1] + bars[2:4], bars[1:2] + bars[4:]):
        panel_df = stream_indicators(
            spark, deliver(to_store_rows(batch), BAR_STORE_SCHEMA), f"{tmp_path}/out"
        )
    assert panel_df.count() == 4 and "1 bars came after a later day" in caplog.text
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert collect_sorted_tuples(rejected_df, "date", "published_to") == [
        (bars[1][1], bars[3][1])
    ]
