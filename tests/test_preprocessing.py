"""Tests for feature preprocessing: parity with a pandas reference and no data leakage."""

import numpy as np
import pandas as pd
import pytest

from barloom.operators import features
from barloom.operators.indicators import build_indicator_panel
from barloom.queries.indicators import INDICATOR_PANEL_SQL
from barloom.schemas import PANEL_NUMERIC_COLUMNS, PRICE_LEVEL_COLUMNS
from barloom.sources.tables import write_table
from tests.builders import make_bars_df, make_bars, collect_sorted_tuples

PRICES = list(PRICE_LEVEL_COLUMNS)
COMPONENTS = ["pc1", "pc2", "pc3"]


def compute_reference_pca(
    prices: pd.DataFrame, train_prices: pd.DataFrame
) -> np.ndarray:
    mean = train_prices.mean()
    std = train_prices.std(ddof=0)
    axes = np.linalg.svd((train_prices - mean) / std, full_matrices=False).Vh[:3]
    signed_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    return ((prices - mean) / std).to_numpy() @ np.transpose(signed_axes)


def compute_reference_features(labelled_pdf: pd.DataFrame) -> pd.DataFrame:
    is_train = labelled_pdf.split == "train"
    pdf = labelled_pdf[list(PANEL_NUMERIC_COLUMNS)].astype(float)
    pdf[["volume", "obv"]] = np.log1p(pdf[["volume", "obv"]].abs())
    pdf["daily_return"] = pdf.daily_return.clip(-0.3, 0.3)
    for name, values in pdf.items():
        train_values = values[is_train]
        if name in ("rsi_14", "daily_return"):
            pdf[name] = (values - train_values.min()) / (
                train_values.max() - train_values.min()
            )
        else:
            pdf[name] = (values - train_values.mean()) / train_values.std(ddof=0)
    pdf[COMPONENTS] = compute_reference_pca(pdf[PRICES], pdf.loc[is_train, PRICES])
    pdf = pdf.drop(columns=PRICES)

    winsorized_columns = ["macd", "atr_14", "daily_return"]
    correlated_columns = pdf.columns[
        (np.triu(pdf[is_train].corr().abs(), 1) > 0.95).any(axis=0)
    ]
    protected_columns = [
        *winsorized_columns,
        "volatility_20",
        "pc1",
        "rsi_14",
        "macd_hist_slope",
    ]
    pdf[correlated_columns.difference(protected_columns)] = np.nan
    for name in winsorized_columns:
        sorted_values = np.sort(pdf.loc[is_train, name])
        pdf[name] = pdf[name].clip(
            sorted_values[len(sorted_values) // 100],
            sorted_values[-1 - len(sorted_values) // 100],
        )

    dates = pd.to_datetime(labelled_pdf.date).dt
    return pdf.assign(
        volatility_ratio=pdf.volatility_20 / pdf.pc1,
        rsi_14_change=pdf.rsi_14.groupby(labelled_pdf.symbol).diff().fillna(0),
        trend_direction=(pdf.macd_hist_slope > 0).astype(int),
        day_of_week=dates.dayofweek,
        month=dates.month,
        year=dates.year,
    )


def test_forward_fill_and_target_do_not_leak_across_symbols(spark):
    bars_df = make_bars_df(
        spark, make_bars("A", [9.0]) + make_bars("B", [None, 1.0, None, None, 4.0])
    )
    labelled_df = features.with_next_value_target(
        features.forward_fill(bars_df, ["close"])
    )
    closes = [
        row[1:]
        for row in collect_sorted_tuples(labelled_df, "date", "close", "next_close")
    ]
    assert closes == [(None, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 4.0)]


def test_impute_fills_nulls_with_mean_or_constant(spark):
    bars_df = make_bars_df(spark, make_bars("A", [1.0, None, 5.0]))
    assert collect_sorted_tuples(features.impute(bars_df, "close"), "close") == [
        (1.0,),
        (3.0,),
        (5.0,),
    ]
    assert collect_sorted_tuples(features.impute(bars_df, "close", 0.0), "close") == [
        (0.0,),
        (1.0,),
        (5.0,),
    ]
