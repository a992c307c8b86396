"""Build the technical indicator panel, Bollinger Bands and rolling statistics."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.scalar import band_bounds, price_ranges
from barloom.operators.bars import clean_bars
from barloom.operators.partitioning import repartition_by_keys
from barloom.operators.selection import filter_period
from barloom.operators.smoothing import MACD_COLUMNS, with_macd
from barloom.schemas import KEY_COLUMNS, PANEL_NUMERIC_COLUMNS, INCREMENTAL_PANEL_SCHEMA

PANEL_START = dt.date(2000, 1, 1)
CLOSE_LAGS = (1, 2, 3, 5)
VOLUME_LAGS = (1, 3)
BAND_PERIOD = 20
BAND_WIDTH = 2
MOMENTUM_PERIOD = 14


def prepare_panel_bars(raw_bars: DataFrame, start: dt.date = PANEL_START) -> DataFrame:
    """Return the cleaned input bars for a panel. Rows before ``start`` do not affect the result."""
    return clean_bars(filter_period(raw_bars, start))


def _rolling_moment_columns(period: int, population: bool = False) -> dict[str, Column]:
    window = rolling.series_window()
    return {
        f"sma_{period}": rolling.sma("close", window, period),
        f"volatility_{period}": rolling.volatility("close", window, period, population),
    }


def _bollinger_band_columns(period: int, width: float) -> dict[str, Column]:
    upper, lower = band_bounds(f"sma_{period}", f"volatility_{period}", width)
    return {"bb_upper": upper, "bb_lower": lower}


def with_bollinger_bands(
    bars: DataFrame,
    period: int = BAND_PERIOD,
    width: float = BAND_WIDTH,
    population: bool = False,
) -> DataFrame:
    """Add ``sma_<period>``, ``volatility_<period>``, ``bb_upper`` and ``bb_lower`` of the close."""
    with_moments = repartition_by_keys(bars, "symbol").withColumns(
        _rolling_moment_columns(period, population)
    )
    return with_moments.withColumns(_bollinger_band_columns(period, width))


def rolling_statistics(bars: DataFrame, period: int = BAND_PERIOD) -> DataFrame:
    """Compute the moving average +/- one standard deviation, daily returns and their volatility."""
    daily_return = rolling.daily_return("close", rolling.series_window())
    with_moments = repartition_by_keys(bars, "symbol").withColumns(
        _rolling_moment_columns(period)
    )
    return rolling_statistics_from_panel(
        with_moments.withColumn("daily_return", daily_return), period
    )


def rolling_statistics_from_panel(
    panel: DataFrame, period: int = BAND_PERIOD
) -> DataFrame:
    """Like ``rolling_statistics``, but reuse the panel's SMA, volatility and returns."""
    upper, lower = band_bounds(f"sma_{period}", f"volatility_{period}", 1)
    return_volatility = rolling.volatility(
        "daily_return", rolling.series_window(), period
    )
    return panel.select(
        *KEY_COLUMNS,
        F.col(f"sma_{period}").alias("rolling_mean"),
        upper.alias("band_upper"),
        lower.alias("band_lower"),
        "daily_return",
        return_volatility.alias("return_volatility"),
    )


def with_window_indicators(bars: DataFrame) -> DataFrame:
    """Add all panel indicators except the four MACD columns, which are recursive."""
    window = rolling.series_window()
    with_indicators = bars.withColumns(
        {
            **_rolling_moment_columns(BAND_PERIOD),
            "rsi_14": rolling.rsi("close", window, MOMENTUM_PERIOD),
            "atr_14": rolling.atr("high", "low", "close", window, MOMENTUM_PERIOD),
            "obv": rolling.obv("close", "volume", window),
            **rolling.lag_columns("close", window, CLOSE_LAGS),
            **rolling.lag_columns("volume", window, VOLUME_LAGS),
            "daily_return": rolling.daily_return("close", window),
        }
    )
    return with_indicators.withColumns(
        _bollinger_band_columns(BAND_PERIOD, BAND_WIDTH) | price_ranges()
    )


def build_indicator_panel(
    bars: DataFrame,
    columns: Sequence[str] = PANEL_NUMERIC_COLUMNS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 20 indicator columns to cleaned bars, shuffling once by symbol.

    Spark cannot prune columns through the Python step for MACD, so pass only the ``columns`` you
    need. That step is skipped if no MACD column is requested.
    """
    panel = with_window_indicators(
        repartition_by_keys(bars, "symbol", tasks=num_partitions)
    )
    non_macd_columns = [name for name in columns if name not in MACD_COLUMNS]
    if len(non_macd_columns) < len(columns):
        panel = with_macd(
            panel.select(*KEY_COLUMNS, *dict.fromkeys([*non_macd_columns, "close"]))
        )
    return panel.select(*KEY_COLUMNS, *columns)


def build_resumable_panel(
    bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the panel, keeping the MACD line's two EMAs as state for incremental updates."""
    with_indicators = with_window_indicators(
        repartition_by_keys(bars, "symbol", tasks=num_partitions)
    )
    return with_macd(with_indicators).select(INCREMENTAL_PANEL_SCHEMA.names)
