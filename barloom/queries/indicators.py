"""Technical indicator queries over daily bars and individual trades."""

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barloom.errors import NoDataError
from barloom.functions import rolling
from barloom.operators import indicators, ticks, wilder
from barloom.operators.selection import with_symbol_date_match, melt
from barloom.operators.series import apply_per_symbol
from barloom.operators.smoothing import with_macd
from barloom.plans import panel as panel_jobs
from barloom.plans.exploration import KEY_INDICATORS
from barloom.plans.ingest import backfill_bars
from barloom.queries import inputs, sql
from barloom.schemas import DOUBLE, KEY_COLUMNS, PANEL_SCHEMA, build_schema
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import create_local_table

log = logging.getLogger(__name__)


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 27-column indicator panel used for profiling, preprocessing and forecasting."""
    store_path = inputs.path(data_dir, "bar_store")
    try:
        return panel_jobs.build_panel(spark, store_path, new_temp_path(spark, "panel"))[
            "panel"
        ]
    except NoDataError as error:
        log.error("No panel was written: %s", error)
        return create_local_table(spark, [], PANEL_SCHEMA)


INDICATOR_PANEL_SQL = f"{sql.WITH_PANEL} SELECT * FROM panel"


def refresh_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, then refresh it after a backfill. ``is_new`` flags the backfilled bars."""
    store_path = inputs.copy_bar_store(spark, data_dir)
    panel_path = new_temp_path(spark, "panel")
    panel_jobs.refresh_panel(spark, store_path, panel_path)
    backfilled_bars = backfill_bars(
        spark, inputs.path(data_dir, "bar_feed"), store_path
    )
    return with_symbol_date_match(
        panel_jobs.refresh_panel(spark, store_path, panel_path),
        backfilled_bars,
        "is_new",
    )


REFRESH_INDICATOR_PANEL_SQL = f"""
{sql.WITH_BARS}, {sql.FEED_CTE}, {sql.BACKFILLED_CTE},
{sql.build_panel_cte("(FROM bars UNION ALL FROM backfilled)")}
SELECT panel.*, backfilled.symbol IS NOT NULL AS is_new
FROM panel LEFT JOIN backfilled USING (symbol, date)
"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day moving average, price volatility and Bollinger bands."""
    bands_df = indicators.with_bollinger_bands(inputs.load_bars(spark, data_dir))
    return bands_df.select(
        *KEY_COLUMNS, "sma_20", "volatility_20", "bb_upper", "bb_lower"
    )


BOLLINGER_BANDS_SQL = f"""
{sql.WITH_BARS}
SELECT symbol, date, {sql.rolling_agg("avg", "close", 20)} AS sma_20,
    {sql.rolling_agg("stddev_samp", "close", 20)} AS volatility_20,
    sma_20 + 2 * volatility_20 AS bb_upper, sma_20 - 2 * volatility_20 AS bb_lower
FROM bars
"""


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index from simple averages of gains and losses."""
    rsi = rolling.rsi("close", rolling.series_window())
    return inputs.load_bars(spark, data_dir).select(*KEY_COLUMNS, rsi.alias("rsi_14"))


RELATIVE_STRENGTH_SQL = (
    f"{sql.WITH_STEPS} SELECT symbol, date, {sql.RSI_EXPR} AS rsi_14 FROM steps"
)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs and the MACD line, signal, histogram and histogram slope."""
    return with_macd(
        inputs.load_bars(spark, data_dir).select(*KEY_COLUMNS, "close")
    ).drop("close")


MACD_LINES_SQL = f"""
{sql.WITH_STEPS}, {sql.averages("steps")}
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
    macd - macd_signal AS macd_hist, macd_hist - lag(macd_hist) OVER {sql.SYMBOL_WINDOW} AS macd_hist_slope
FROM steps JOIN averages USING (symbol, i)
"""


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily true range and its 14-day simple moving average."""
    range_args = ("high", "low", "close", rolling.series_window())
    return inputs.load_bars(spark, data_dir).select(
        *KEY_COLUMNS,
        rolling.true_range(*range_args).alias("true_range"),
        rolling.atr(*range_args).alias("atr_14"),
    )


AVERAGE_TRUE_RANGE_SQL = f"""
{sql.WITH_STEPS}
SELECT symbol, date, true_range, {sql.rolling_agg("avg", "true_range", 14)} AS atr_14 FROM steps
"""


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of volume, added on up days and subtracted on down days."""
    window = rolling.series_window()
    return inputs.load_bars(spark, data_dir).select(
        *KEY_COLUMNS,
        rolling.price_direction("close", window).alias("direction"),
        rolling.obv("close", "volume", window).alias("obv"),
    )


ON_BALANCE_VOLUME_SQL = f"""
{sql.WITH_STEPS} SELECT symbol, date, sign(change)::INT AS direction, {sql.OBV_EXPR} AS obv FROM steps
"""


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, their 20-day volatility and a one-sigma moving average band."""
    return indicators.rolling_statistics(inputs.load_bars(spark, data_dir))


ROLLING_STATISTICS_SQL = f"""
{sql.WITH_STEPS}
SELECT symbol, date, {sql.rolling_agg("avg", "close", 20)} AS rolling_mean,
    rolling_mean + {sql.rolling_agg("stddev_samp", "close", 20)} AS band_upper,
    rolling_mean - {sql.rolling_agg("stddev_samp", "close", 20)} AS band_lower,
    daily_return, {sql.rolling_agg("stddev_samp", "daily_return", 20)} AS return_volatility
FROM (SELECT *, {sql.DAILY_RETURN_EXPR} AS daily_return FROM steps)
"""


def wilder_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder-smoothed RSI and ATR, SMA-seeded MACD and population-stddev bands."""
    return wilder.wilder_indicators(inputs.load_bars(spark, data_dir))


WILDER_INDICATORS_SQL = f"""
{sql.WITH_BARS}, {sql.build_steps_cte("bars WHERE high + low + close + volume IS NOT NULL")},
seeds AS MATERIALIZED (
    SELECT *, greatest(change, 0) AS gain, greatest(-change, 0) AS loss,
        avg(gain) OVER {sql.trailing_window(14)} AS gain_seed,
        avg(loss) OVER {sql.trailing_window(14)} AS loss_seed,
        avg(true_range) OVER {sql.trailing_window(14)} AS range_seed,
        avg(close) OVER {sql.trailing_window(12)} AS fast_seed,
        avg(close) OVER {sql.trailing_window(26)} AS slow_seed
    FROM steps
),
smoothed(symbol, i, gains, losses, atr_14, fast, slow, signal) AS (
    SELECT symbol, i, gain_seed, loss_seed, range_seed, close, close, 0::DOUBLE
    FROM seeds WHERE i = 15
    UNION ALL
    SELECT n.symbol, n.i, (13 * gains + gain) / 14, (13 * losses + loss) / 14,
        (13 * atr_14 + true_range) / 14,
        if(n.i = 26, fast_seed, fast + 2 / 13 * (close - fast)) AS next_fast,
        if(n.i = 26, slow_seed, slow + 2 / 27 * (close - slow)) AS next_slow,
        CASE WHEN n.i < 26 THEN 0 WHEN n.i <= 34 THEN signal + (next_fast - next_slow) / 9
            ELSE signal + 0.2 * (next_fast - next_slow - signal) END
    FROM smoothed s JOIN seeds n ON n.symbol = s.symbol AND n.i = s.i + 1
)
SELECT symbol, date, if(gains + losses = 0, 0, 100 * gains / (gains + losses)) AS rsi_14, atr_14,
    if(i >= 34, fast - slow, NULL) AS macd, if(i >= 34, signal, NULL) AS macd_signal,
    macd - macd_signal AS macd_hist,
    {sql.rolling_agg("avg", "close", 20)} + 2 * {sql.rolling_agg("stddev_pop", "close", 20)} AS bb_upper,
    {sql.rolling_agg("avg", "close", 20)} - 2 * {sql.rolling_agg("stddev_pop", "close", 20)} AS bb_lower,
    sum(if(i = 1, 1, sign(change)) * volume) OVER {sql.SYMBOL_WINDOW}::BIGINT AS obv
FROM steps LEFT JOIN smoothed USING (symbol, i)
"""


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, MACD and on-balance volume for each trade."""
    return ticks.compute_tick_indicators(inputs.load_table(spark, data_dir, "trades"))


TICK_INDICATORS_SQL = f"""
WITH RECURSIVE {sql.VALID_TRADES_CTE},
ticks AS MATERIALIZED (
    SELECT trade_id, symbol, traded_at, price AS close, row_number() OVER tape AS i,
        coalesce(sign(price - lag(price) OVER tape), 0) * shares AS signed_shares
    FROM valid WINDOW tape AS (PARTITION BY symbol ORDER BY traded_at, trade_id)
), {sql.averages("ticks")}
SELECT trade_id, symbol, traded_at,
    if(i >= 20, avg(close) OVER (PARTITION BY symbol ORDER BY i ROWS 19 PRECEDING), NULL) AS sma_20,
    ema_12 - ema_26 AS macd, macd_signal,
    sum(signed_shares) OVER (PARTITION BY symbol ORDER BY i)::BIGINT AS obv
FROM ticks JOIN averages USING (symbol, i)
"""


def trades_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into daily bars and compute their moving average, RSI and ATR."""
    trades_path = inputs.path(data_dir, "trades")
    output_dir = new_temp_path(spark, "trade-indicators")
    return panel_jobs.trades_to_indicators(spark, trades_path, output_dir)["indicators"]


TRADES_TO_INDICATORS_SQL = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.build_trade_bars_cte("valid")}, {sql.build_steps_cte("trade_bars")}
SELECT symbol, date, close, volume, {sql.rolling_agg("avg", "close", 20)} AS sma_20,
    {sql.RSI_EXPR} AS rsi_14, {sql.rolling_agg("avg", "true_range", 14)} AS atr_14
FROM steps
"""


def melt_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel's RSI, MACD and ATR to long format for comparison and charting."""
    return melt(inputs.load_panel(spark, data_dir, KEY_INDICATORS), KEY_INDICATORS)


MELT_INDICATORS_SQL = f"""
{sql.WITH_CELLS}
SELECT symbol, date, column_name AS indicator, value AS reading FROM cells
WHERE column_name IN {KEY_INDICATORS}
"""


def map_series_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean and total return, emitting an error row for symbols that fail."""
    closes = inputs.load_bars(spark, data_dir).select(*KEY_COLUMNS, "close")
    return apply_per_symbol(
        closes, _compute_returns, build_schema(mean_return=DOUBLE, total_return=DOUBLE)
    )


def _compute_returns(series: pd.DataFrame) -> dict[str, float]:
    closes = series["close"].dropna().to_numpy()
    if len(closes) < 2:
        raise ValueError("a return needs at least two closes")
    if closes.min() <= 0:
        raise ValueError("a return needs positive closes")
    return {
        "mean_return": (closes[1:] / closes[:-1] - 1).mean(),
        "total_return": closes[-1] / closes[0] - 1,
    }
