"""Standard indicator definitions, matching those used by charting packages."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.operators.indicators import MOMENTUM_PERIOD, with_bollinger_bands
from barloom.operators.selection import drop_null_rows
from barloom.operators.series import with_series_columns
from barloom.operators.smoothing import DEFAULT_MACD_SPANS, compute_sma_seeded_ema
from barloom.schemas import KEY_COLUMNS


def wilder_indicators(bars_df: DataFrame) -> DataFrame:
    """Compute RSI, ATR, MACD, Bollinger Bands and on-balance volume (OBV).

    Bars with a null high, low, close or volume are dropped. RSI and ATR use Wilder's smoothing,
    every EMA is seeded with a simple mean, the bands use the population standard deviation, and
    OBV starts at the first bar's volume.
    """
    symbol_window = rolling.series_window()
    complete_df = drop_null_rows(bars_df, ("high", "low", "close", "volume"))
    first_volume = F.first("volume").over(rolling.cumulative_window(symbol_window))
    windowed_df = with_bollinger_bands(complete_df, population=True).select(
        *KEY_COLUMNS,
        "close",
        "bb_upper",
        "bb_lower",
        rolling.true_range("high", "low", "close", symbol_window).alias("true_range"),
        (first_volume + rolling.obv("close", "volume", symbol_window)).alias("obv"),
    )
    smoothed_cols = ("rsi_14", "atr_14", "macd", "macd_signal", "macd_hist")
    result_df = with_series_columns(
        windowed_df,
        _compute_smoothed_indicators,
        ("close", "true_range"),
        smoothed_cols,
    )
    return result_df.select(*KEY_COLUMNS, *smoothed_cols, "bb_upper", "bb_lower", "obv")


def _compute_smoothed_indicators(
    close: np.ndarray, true_range: np.ndarray
) -> list[np.ndarray]:
    def wilder_smooth(values: np.ndarray) -> np.ndarray:
        return compute_sma_seeded_ema(
            values, 1 / MOMENTUM_PERIOD, MOMENTUM_PERIOD, MOMENTUM_PERIOD
        )

    change = np.diff(close, prepend=np.nan)
    avg_gain = wilder_smooth(np.maximum(change, 0))
    avg_abs_change = wilder_smooth(np.abs(change))
    rsi = 100 * np.divide(
        avg_gain, avg_abs_change, out=np.zeros_like(avg_gain), where=avg_abs_change != 0
    )

    spans = DEFAULT_MACD_SPANS
    fast_alpha, slow_alpha, signal_alpha = spans.weights
    macd_start = spans.slow - 1
    fast = compute_sma_seeded_ema(close, fast_alpha, spans.fast, macd_start)
    slow = compute_sma_seeded_ema(close, slow_alpha, spans.slow, macd_start)
    signal_start = macd_start + spans.signal - 1
    signal = compute_sma_seeded_ema(
        fast - slow, signal_alpha, spans.signal, signal_start
    )
    macd_line = np.where(np.isnan(signal), np.nan, fast - slow)
    return [rsi, wilder_smooth(true_range), macd_line, signal, macd_line - signal]
