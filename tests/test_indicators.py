"""Tests for indicators: hand-computed values and invariants that hold for any series."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.operators import indicators
from barloom.operators.panel_updates import (
    compute_panel_upserts,
    extend_panel,
    get_panel_tail,
)
from barloom.operators.series import apply_per_symbol
from barloom.operators.smoothing import with_ema
from barloom.queries import indicators as queries
from barloom.queries.ingest import CLEAN_BARS_SQL
from barloom.schemas import (
    DATE,
    DOUBLE,
    INDICATOR_COLUMNS,
    PANEL_SCHEMA,
    INCREMENTAL_PANEL_SCHEMA,
    build_schema,
)
from barloom.sources.tables import create_local_table, materialize
from tests.builders import (
    make_bars_df,
    make_bars,
    to_sorted_pandas,
    make_random_walk,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql, sql_frame

# Expected values were computed by hand with every period and span set to 3.
CLOSES = [10.0, 11.0, 11.0, 9.0, 12.0]
VOLUMES = [100, 200, 300, 400, 500]
EXPECTED_INDICATORS = {
    "sma": [None, None, 10.666667, 10.333333, 10.666667],
    "volatility": [None, None, 0.577350, 1.154701, 1.527525],
    "rsi": [None, None, 100, 33.333333, 60],
    "ema_3": [10, 10.5, 10.75, 9.875, 10.9375],
    "true_range": [2, 2, 2, 3, 4],
    "atr": [None, None, 2, 2.333333, 3],
    "obv": [0, 200, 200, -200, 300],
    "daily_return": [None, 0.1, 0, -0.181818, 0.333333],
}


def test_indicators_match_hand_computed_values(spark):
    window = rolling.series_window()
    result_df = with_ema(
        make_bars_df(spark, make_bars("AAA", CLOSES, VOLUMES)), "close", 3
    ).withColumns(
        {
            "sma": rolling.sma("close", window, 3),
            "volatility": rolling.volatility("close", window, 3),
            "rsi": rolling.rsi("close", window, 3),
            "true_range": rolling.true_range("high", "low", "close", window),
            "atr": rolling.atr("high", "low", "close", window, 3),
            "obv": rolling.obv("close", "volume", window),
            "daily_return": rolling.daily_return("close", window),
        }
    )
    columns = result_df.orderBy("date").toArrow().to_pydict()
    for name, expected in EXPECTED_INDICATORS.items():
        assert columns[name] == pytest.approx(expected, abs=1e-6), name


@pytest.mark.parametrize("span", [3, 4, 12])
def test_ema_carries_forward_over_nulls_with_decaying_weight(spark, span):
    bars_df = make_bars_df(spark, make_bars("AAA", [None, 10.0, None, None, 20.0]))
    alpha = 2 / (span + 1)
    decayed_weight = (1 - alpha) ** 3
    ema_values = [
        value
        for _, value in collect_sorted_tuples(
            with_ema(bars_df, "close", span), "date", f"ema_{span}"
        )
    ]
    assert ema_values == pytest.approx(
        [
            None,
            10,
            10,
            10,
            (decayed_weight * 10 + alpha * 20) / (decayed_weight + alpha),
        ]
    )


def test_panel_schema_and_warm_up_nulls(spark):
    panel_df = indicators.build_indicator_panel(
        make_bars_df(spark, make_random_walk("AAA", 50))
    )
    assert panel_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PANEL_SCHEMA
    ]
    null_counts = to_sorted_pandas(panel_df).isna().sum()
    assert null_counts[null_counts > 0].to_dict() == {
        **dict.fromkeys(("sma_20", "bb_upper", "bb_lower", "volatility_20"), 19),
        **dict.fromkeys(("rsi_14", "atr_14"), 13),
        **dict.fromkeys(("daily_return", "macd_hist_slope"), 1),
        **{name: int(name[-1]) for name in INDICATOR_COLUMNS if "_lag_" in name},
    }


def test_flat_rising_and_falling_prices(spark):
    prices = [100 + 0.1 * step for step in range(25)]
    bars = (
        make_bars("FLAT", [0.1] * 25)
        + make_bars("UP", prices)
        + make_bars("DOWN", prices[::-1])
    )
    panel_pdf = to_sorted_pandas(
        indicators.build_indicator_panel(make_bars_df(spark, bars)), "date"
    )
    latest = panel_pdf.drop_duplicates("symbol", keep="last").set_index("symbol")
    assert (latest.rsi_14.UP, latest.rsi_14.DOWN) == (100, 0) and pd.isna(
        latest.rsi_14.FLAT
    )
    assert latest.loc["FLAT", ["macd", "obv", "volatility_20"]].tolist() == [0, 0, 0]
    assert latest.bb_upper.FLAT == latest.bb_lower.FLAT == latest.sma_20.FLAT


def test_panel_is_independent_of_other_symbols_future_rows_and_row_order(spark):
    bars = make_random_walk("AAA", 80)
    expected_df = indicators.build_indicator_panel(make_bars_df(spark, bars[:50]))
    combined_df = indicators.build_indicator_panel(
        make_bars_df(spark, make_random_walk("BBB", 80, seed=1) + bars[::-1])
    )
    actual_df = combined_df.where(
        (F.col("symbol") == "AAA") & (F.col("date") <= bars[49][1])
    )
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_extend_panel_handles_null_gaps_longer_than_tail(spark):
    bars = [list(bar) for bar in make_random_walk("AAA", 130)]
    for bar in bars[:3] + bars[30:60]:
        bar[5] = None
    for bar in bars[70:100]:
        bar[6] = None
    tail_df = extended_df = create_local_table(spark, [], INCREMENTAL_PANEL_SCHEMA)
    for batch in (bars[:2], bars[2:58], bars[58:98], bars[90:]):
        new_df = materialize(extend_panel(tail_df, make_bars_df(spark, batch)))
        tail_df = materialize(get_panel_tail(tail_df.union(new_df)))
        extended_df = extended_df.union(new_df)
    assert_same_rows(
        extended_df.select(PANEL_SCHEMA.names),
        indicators.build_indicator_panel(make_bars_df(spark, bars)),
    )
    assert tail_df.count() == 20


def test_panel_upserts_start_at_first_changed_bar(spark):
    bars_a, bars_b, bars_c = (make_random_walk(symbol, 40) for symbol in "ABC")
    panel_df = materialize(
        indicators.build_resumable_panel(
            make_bars_df(spark, bars_a + bars_b[:30] + bars_c)
        )
    )
    bars_c[37] = (*bars_c[37][:5], 1.0, 5)
    upserts_df = compute_panel_upserts(
        make_bars_df(spark, bars_a + bars_b + bars_c), panel_df
    )
    assert collect_sorted_tuples(upserts_df, "symbol", "date") == [
        bar[:2] for bar in bars_b[30:] + bars_c[37:]
    ]


def test_panel_upserts_match_full_rebuild_with_random_gaps(spark):
    rng, old_bars, new_bars = random.Random(0), [], []
    for index in range(60):
        bars = [list(bar) for bar in make_random_walk(f"S{index}", 90, seed=index)]
        for column in (5, 6):
            first_null = rng.randrange(-20, 90)
            for bar in bars[max(first_null, 0) : first_null + rng.randrange(20, 50)]:
                bar[column] = None
        first_missing = rng.randrange(90)
        old_bars += bars[:first_missing] + bars[first_missing + rng.randrange(1, 90) :]
        new_bars += bars
    panel_df = materialize(
        indicators.build_resumable_panel(make_bars_df(spark, old_bars))
    )
    upserts_df = materialize(
        compute_panel_upserts(make_bars_df(spark, new_bars), panel_df)
    )
    refreshed_df = panel_df.join(upserts_df, ["symbol", "date"], "left_anti").union(
        upserts_df
    )
    assert_same_rows(
        refreshed_df,
        indicators.build_resumable_panel(make_bars_df(spark, new_bars)),
        tolerance=0,
    )


@pytest.mark.parametrize(("blocks", "batch_rows"), [(1, 7), (3, 10_000), (120, 4)])
def test_tick_indicators_are_independent_of_partitioning_and_batch_size(
    spark, odd_dir, setting, blocks, batch_rows
):
    setting("spark.sql.shuffle.partitions", blocks)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    expected = run_sql(odd_dir, queries.TICK_INDICATORS_SQL)
    assert_same_rows(queries.tick_indicators(spark, odd_dir), expected)


def test_apply_per_symbol_isolates_failures(spark):
    def process_symbol(pdf: pd.DataFrame):
        return {
            "MANY": lambda: pdf.assign(peak=pdf["close"].cummax()),
            "ONE": lambda: {"date": None, "peak": 1},
            "RAISES": lambda: 1 / 0,
            "MISSING": lambda: {"peak": 1.0},
            "MISTYPED": lambda: {"date": None, "peak": "high"},
            "NOTHING": lambda: None,
        }[pdf["symbol"][0]]()

    failing_symbols = ("MISSING", "MISTYPED", "NOTHING", "RAISES")
    bars = [
        bar
        for name in ("MANY", "ONE", *failing_symbols)
        for bar in make_bars(name, [2.0, 1.0, 3.0])[::-1]
    ]
    result_df = apply_per_symbol(
        make_bars_df(spark, bars), process_symbol, build_schema(date=DATE, peak=DOUBLE)
    )
    assert collect_sorted_tuples(
        result_df.where("status = 'ok' AND message IS NULL"), "symbol", "peak"
    ) == [
        ("MANY", 2.0),
        ("MANY", 2.0),
        ("MANY", 3.0),
        ("ONE", 1.0),
    ]
    errors_df = result_df.where("status = 'error' AND message != ''")
    assert collect_sorted_tuples(errors_df, "symbol", "row_count", "peak") == [
        (name, 3, None) for name in failing_symbols
    ]


def test_returns_per_symbol_match_pandas(spark, data_dir):
    result_pdf = to_sorted_pandas(
        queries.map_series_isolated(spark, data_dir)
    ).set_index("symbol")
    closes_by_symbol = sql_frame(data_dir, CLEAN_BARS_SQL).groupby("symbol")["close"]
    assert len(result_pdf) == closes_by_symbol.ngroups
    for symbol, closes in closes_by_symbol:
        row = result_pdf.loc[symbol]
        non_null_closes = closes.dropna()
        assert row.row_count == len(closes)
        assert row.status == (
            "ok" if len(non_null_closes) > 1 and non_null_closes.min() > 0 else "error"
        )
        if row.status == "ok":
            assert row.mean_return == pytest.approx(non_null_closes.pct_change().mean())
            assert row.total_return == pytest.approx(
                non_null_closes.iloc[-1] / non_null_closes.iloc[0] - 1
            )
