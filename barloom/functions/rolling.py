"""Technical indicators implemented with window functions.

Periods count rows, not days. Every function takes the ordered window that defines a series, so
any number of indicators over the same window share one shuffle and one sort.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName, as_column


def series_window(key: str = "symbol", time: str = "date") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``time``.

    With one row per key and day, partition size is bounded (36,525 rows per century) however
    skewed the raw data was. Use ``operators.ticks`` for intraday series.
    """
    return Window.partitionBy(key).orderBy(time)


def trailing_window(window: WindowSpec, period: int) -> WindowSpec:
    """Return a frame of the last ``period`` rows, including the current row."""
    if period < 1:
        raise ValueError(f"period must be at least 1, got {period}")
    return window.rowsBetween(1 - period, Window.currentRow)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of the whole partition, preserving the window's sort order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling_aggregate(
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    window: WindowSpec,
    period: int,
) -> Column:
    """Apply an arithmetic aggregate to the last ``period`` values; null if any is missing."""
    # Spark recomputes a sliding frame for every row. Propagating NaN through frames that contain
    # a null is much cheaper than also counting their non-null values.
    result = agg_func(F.coalesce(value, F.lit(math.nan))).over(
        trailing_window(window, period)
    )
    return F.when(F.row_number().over(window) >= period, F.nanvl(result, F.lit(None)))


def sma(value: ColumnOrName, window: WindowSpec, period: int = 20) -> Column:
    """Compute the simple moving average; null unless all ``period`` values are present."""
    return rolling_aggregate(F.sum, value, window, period) / period


def volatility(
    value: ColumnOrName, window: WindowSpec, period: int = 20, population: bool = False
) -> Column:
    """Compute the rolling standard deviation; null unless all ``period`` values are present."""
    return rolling_aggregate(
        F.stddev_pop if population else F.stddev_samp, value, window, period
    )


def first_difference(
    value: ColumnOrName, window: WindowSpec, fill: float | None = None
) -> Column:
    """Return the change from the previous row, or ``fill`` if either value is null."""
    change = as_column(value) - F.lag(value).over(window)
    return change if fill is None else F.coalesce(change, F.lit(fill))


def lag_columns(
    name: str, window: WindowSpec, offsets: tuple[int, ...]
) -> dict[str, Column]:
    """Return one ``<name>_lag_<offset>`` column per offset."""
    return {
        f"{name}_lag_{offset}": F.lag(name, offset).over(window) for offset in offsets
    }


def last_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    """Forward-fill nulls with the most recent non-null value."""
    return F.last(value, ignorenulls=True).over(cumulative_window(window))


def previous_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the most recent non-null value before the current row."""
    return F.last(value, ignorenulls=True).over(preceding_window(window))


def daily_return(close: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the relative change of the forward-filled close; null after a close of zero."""
    prev_close = previous_non_null(close, window)
    return F.try_divide(F.coalesce(close, prev_close), prev_close) - 1


def rsi(close: ColumnOrName, window: WindowSpec, period: int = 14) -> Column:
    """Compute the relative strength index (RSI) over ``period`` price changes.

    RSI is the gains as a percentage of the total absolute change. A null change counts as 0, so
    the first value appears on row ``period``. It is null if the price is flat over the period.
    """
    frame = trailing_window(window, period)
    change = first_difference(close, window, fill=0.0)
    gains = F.sum(F.greatest(change, F.lit(0.0))).over(frame)
    total_abs_change = F.sum(F.abs(change)).over(frame)
    return F.when(
        F.row_number().over(window) >= period,
        100 * F.try_divide(gains, total_abs_change),
    )


def true_range(
    high: ColumnOrName, low: ColumnOrName, close: ColumnOrName, window: WindowSpec
) -> Column:
    """Compute the high-low range, extended to the previous close. Null terms are ignored."""
    high = as_column(high)
    low = as_column(low)
    prev_close = F.lag(close).over(window)
    return F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))


def atr(
    high: ColumnOrName,
    low: ColumnOrName,
    close: ColumnOrName,
    window: WindowSpec,
    period: int = 14,
) -> Column:
    """Compute the average true range as a simple moving average."""
    return sma(true_range(high, low, close, window), window, period)


def price_direction(close: ColumnOrName, window: WindowSpec) -> Column:
    """Return 1 if the close rose, -1 if it fell, and 0 if it is unchanged or the change is null."""
    return F.signum(first_difference(close, window, fill=0.0)).cast("int")


def obv(close: ColumnOrName, volume: ColumnOrName, window: WindowSpec) -> Column:
    """Compute on-balance volume from 0. It is null where volume is null and resumes afterwards."""
    volume = as_column(volume)
    running_total = F.sum(price_direction(close, window) * volume).over(
        cumulative_window(window)
    )
    return F.when(volume.isNotNull(), running_total)
