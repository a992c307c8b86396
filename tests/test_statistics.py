"""Tests for quantiles, rankings, histograms, sketches and correlations against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barloom.operators import histograms, profile
from barloom.operators.ranking import with_global_row_number
from barloom.queries import inputs, profiling
from barloom.queries.indicators import INDICATOR_PANEL_SQL
from barloom.schemas import PANEL_NUMERIC_COLUMNS
from tests.builders import (
    make_bars_df,
    make_bars,
    to_sorted_pandas,
    collect_sorted_tuples,
)
from tests.comparison import sql_frame


def assert_within_rank_error(
    estimate: float, values: pd.Series, p: float, relative_error: float
) -> None:
    sorted_values = np.sort(values.dropna().to_numpy(float))
    n = len(sorted_values)
    min_rank = max(math.floor((p - relative_error) * n), 1)
    max_rank = min(math.ceil((p + relative_error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def assert_valid_histogram(
    bins: pd.DataFrame, counts: pd.Series, values: pd.Series, tolerance: float
) -> None:
    assert bins.bin.tolist() == list(range(len(bins))) and counts.sum() == len(values)
    for edge, cumulative_count in list(
        zip(bins.upper_edge, counts.cumsum(), strict=True)
    )[:-1]:
        assert (
            (values < edge - tolerance).sum()
            <= cumulative_count
            <= (values < edge + tolerance).sum()
        )


@pytest.fixture(scope="module")
def awkward_numbers() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "wide": rng.normal(size=900) * 10.0 ** rng.integers(-300, 300, 900),
            "narrow": 1e9 + rng.random(900) * 1e-3,
            "tied": rng.choice([-1.0, -0.0, 0.0, 5e-324, 2.0], 900),
            "sparse": np.where(np.arange(900) == 7, 3.0, np.nan),
            "empty": np.nan,
        }
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores_df = spark.range(5_000).withColumn("score", F.col("id") % 3)
    ranked = to_sorted_pandas(
        with_global_row_number(scores_df, [F.desc("score"), "id"]), "place"
    )
    assert ranked.place.tolist() == list(range(1, 5_001))
    assert ranked.id.tolist() == sorted(
        range(5_000), key=lambda row_id: (-(row_id % 3), row_id)
    )


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    panel = sql_frame(data_dir, INDICATOR_PANEL_SQL)
    summary = to_sorted_pandas(profiling.approx_describe(spark, data_dir)).set_index(
        "column_name"
    )
    assert sorted(summary.index) == sorted(PANEL_NUMERIC_COLUMNS)
    for column, row in summary.iterrows():
        exact_stats = panel[column].astype(float).agg(["count", "mean", "min", "max"])
        np.testing.assert_allclose(
            row[["n", "mean", "min", "max"]], exact_stats, rtol=1e-9, atol=1e-9
        )
        for p in (25, 50, 75):
            assert_within_rank_error(row[f"q{p}"], panel[column], p / 100, 0.001)


def test_sketches_merged_across_many_partitions_are_within_rank_error(spark):
    n = 3_000_000
    row = profile.approx_describe(spark.range(n, numPartitions=64), ["id"]).first()
    assert [row.q25, row.q50, row.q75] == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=0.001 * n
    )


def test_approx_trade_profile_is_within_error_bounds(spark, data_dir):
    trades = pd.read_parquet(inputs.path(data_dir, "trades"))
    trades_by_day = trades.groupby(trades.traded_at.dt.date)
    rows = profiling.approx_trade_profile(spark, data_dir).collect()
    assert len(rows) == trades_by_day.ngroups
    for row in rows:
        day_trades = trades_by_day.get_group(row.date)
        assert row.row_count == len(day_trades)
        assert row.symbols == pytest.approx(
            day_trades.symbol.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_trades == pytest.approx(
            day_trades.trade_id.nunique(), rel=0.05, abs=2
        )
        assert_within_rank_error(
            row.median_price, day_trades.price[np.isfinite(day_trades.price)], 0.5, 0.01
        )


def test_return_histogram(spark, data_dir):
    returns = sql_frame(data_dir, INDICATOR_PANEL_SQL).daily_return.dropna()
    bins = to_sorted_pandas(profiling.return_histogram(spark, data_dir), "bin")
    edges = np.linspace(returns.min(), returns.max(), 101)
    np.testing.assert_allclose(
        [bins.lower_edge, bins.upper_edge], [edges[:-1], edges[1:]], atol=1e-12
    )
    assert_valid_histogram(bins, bins.n, returns, 1e-12)


def test_histogram_handles_constant_and_all_null_columns(spark):
    bars_df = make_bars_df(spark, make_bars("AAA", [None] * 3, [7] * 3))
    assert collect_sorted_tuples(histograms.histogram(bars_df, "volume", 2)) == [
        (0, 6.5, 7.0, 0),
        (1, 7.0, 7.5, 3),
    ]
    empty_df = histograms.histogram(bars_df, "close")
    assert empty_df.isEmpty() and dict(empty_df.dtypes)["lower_edge"] == "double"


def test_rsi_histogram_selects_bin_count_per_symbol(spark, data_dir):
    panel = sql_frame(data_dir, INDICATOR_PANEL_SQL)
    rsi_by_symbol = panel.dropna(subset="rsi_14").groupby("symbol").rsi_14
    bins_by_symbol = to_sorted_pandas(
        profiling.rsi_histogram_by_symbol(spark, data_dir), "bin"
    ).groupby("symbol")
    assert bins_by_symbol.ngroups == rsi_by_symbol.ngroups
    for symbol, values in rsi_by_symbol:
        bins = bins_by_symbol.get_group(symbol)
        n = len(values)
        value_range = np.ptp(values)
        iqr = values.quantile(0.75) - values.quantile(0.25)
        n_bins = math.ceil(
            max(
                math.log2(n) + 1,
                value_range * n ** (1 / 3) / (2 * iqr) if iqr > 1e-9 else 0,
            )
        )
        np.testing.assert_allclose(
            bins.upper_edge, np.linspace(values.min(), values.max(), n_bins + 1)[1:]
        )
        assert_valid_histogram(bins, bins.bin_count, values, 1e-9)


def test_histogram_by_symbol_uses_one_bin_for_constant_values(spark):
    bars_df = make_bars_df(
        spark, make_bars("FLAT", [4.0] * 3) + make_bars("VOID", [None])
    )
    assert collect_sorted_tuples(histograms.histogram_by_symbol(bars_df, "close")) == [
        ("FLAT", 0, 3.5, 4.5, 3)
    ]


def test_extreme_outliers_produce_millions_of_bins_or_raise_with_symbol_name(spark):
    def build_histogram(step: float):
        closes = [0.0, 100.0, *(50 + step * i for i in range(100))]
        return histograms.histogram_by_symbol(
            make_bars_df(spark, make_bars("WILD", closes)), "close"
        )

    n_bins = math.ceil(100 * 102 ** (1 / 3) / (2 * 50.5e-6))
    totals_df = build_histogram(1e-6).selectExpr(
        "count(*)", "sum(bin)", "sum(bin_count)"
    )
    assert (
        tuple(totals_df.first()) == (n_bins, n_bins * (n_bins - 1) // 2, 102)
        and n_bins > 4e6
    )
    with pytest.raises(PySparkException, match="WILD needs"):
        build_histogram(1e-10).count()
