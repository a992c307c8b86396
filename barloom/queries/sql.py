"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from barloom.schemas import (
    MODEL_FEATURES,
    PANEL_SCHEMA,
    PANEL_NUMERIC_COLUMNS,
    PRICE_COLUMNS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def day(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def trailing_window(n: int) -> str:
    """Build a window spec over each symbol's trailing ``n`` rows, including the current row."""
    return f"(PARTITION BY symbol ORDER BY date ROWS {n - 1} PRECEDING)"


def rolling_agg(agg_func: str, value_expr: str, n: int) -> str:
    """Build a rolling aggregate that is null unless the window has ``n`` non-null values."""
    window = trailing_window(n)
    return f"if(count({value_expr}) OVER {window} = {n}, {agg_func}({value_expr}) OVER {window}, NULL)"


def _ema_step_expr(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow({span - 1} / {span + 1}, gap + 1)"
    updated_ema = f"({decay} * ema_{span} + {alpha} * close) / ({decay} + {alpha})"
    return f"if(close = ema_{span}, close, coalesce({updated_ema}, ema_{span}, close))"


def averages(source_table: str) -> str:
    """Build the ``averages`` EMA CTE from a table with ``symbol``, ``close`` and row number ``i``."""
    return f"""
averages(symbol, i, ema_12, ema_26, macd_signal, gap) AS (
    SELECT symbol, i, close, close, close - close, 0 FROM {source_table} WHERE i = 1
    UNION ALL
    SELECT symbol, i, fast, slow, coalesce(0.8 * signal + 0.2 * (fast - slow), fast - slow), gap
    FROM (
        SELECT n.symbol, n.i, {_ema_step_expr(12)} AS fast, {_ema_step_expr(26)} AS slow,
            macd_signal AS signal, if(close IS NULL, gap + 1, 0) AS gap
        FROM averages a JOIN {source_table} n ON n.symbol = a.symbol AND n.i = a.i + 1
    )
)"""


SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY date)"
BAR_COLUMNS = "open, high, low, close, volume"
FINITE_PRICE_EXPRS = format_each("if(isfinite({0}), {0}, NULL) AS {0}", PRICE_COLUMNS)
DEDUP_ORDER = format_each(
    "{0} DESC NULLS LAST", ("volume", "close", "high", "low", "open")
)
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

STORE_CTE = f"""
store AS (
    SELECT date AS stamp, symbol, {day("date")} AS date, {FINITE_PRICE_EXPRS}, volume FROM bar_store
)"""

FEED_CTE = f"""
feed AS (
    SELECT date AS stamp, symbol, {day("date")} AS date, {FINITE_PRICE_EXPRS}, volume, fetched_at,
        {day("bar_feed.date")} < {day("fetched_at")} AS finished
    FROM bar_feed
)"""

BACKFILLED_CTE = f"""
backfilled AS (
    SELECT symbol, date, {BAR_COLUMNS} FROM feed ANTI JOIN store USING (symbol, date)
    WHERE finished
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, {DEDUP_ORDER}) = 1
)"""

BARS_CTE = f"""{STORE_CTE},
bars AS (
    SELECT symbol, date, {BAR_COLUMNS} FROM store
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {DEDUP_ORDER}) = 1
)"""


def build_steps_cte(bars_table: str) -> str:
    """Build the ``steps`` CTE: bars with row number ``i``, ``change`` and ``true_range``."""
    return f"""
steps AS MATERIALIZED (
    SELECT *, row_number() OVER {SYMBOL_WINDOW} AS i, lag(close) OVER {SYMBOL_WINDOW} AS previous,
        coalesce(close - previous, 0) AS change,
        greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
        last_value(close IGNORE NULLS) OVER {SYMBOL_WINDOW} AS filled
    FROM {bars_table}
)"""


RSI_EXPR = f"""if(i >= 14, 100 * (sum(greatest(change, 0)) OVER {trailing_window(14)}
    / nullif(sum(abs(change)) OVER {trailing_window(14)}, 0)), NULL)"""
OBV_EXPR = (
    f"if(volume IS NULL, NULL, sum(sign(change) * volume) OVER {SYMBOL_WINDOW})::BIGINT"
)
DAILY_RETURN_EXPR = f"filled / nullif(lag(filled) OVER {SYMBOL_WINDOW}, 0) - 1"


def build_panel_cte(bars_table: str) -> str:
    """Build the ``panel`` CTE and its dependencies from a table of cleaned bars."""
    return f"""{build_steps_cte(f"{bars_table} WHERE date >= '2000-01-01'")}, {averages("steps")},
panel AS MATERIALIZED (
    SELECT {format_each("{0}", PANEL_SCHEMA.names)} FROM (
        SELECT *, {rolling_agg("avg", "close", 20)} AS sma_20,
            {rolling_agg("stddev_samp", "close", 20)} AS volatility_20,
            sma_20 + 2 * volatility_20 AS bb_upper, sma_20 - 2 * volatility_20 AS bb_lower,
            {RSI_EXPR} AS rsi_14, {rolling_agg("avg", "true_range", 14)} AS atr_14, {OBV_EXPR} AS obv,
            ema_12 - ema_26 AS macd, macd - macd_signal AS macd_hist,
            macd_hist - lag(macd_hist) OVER {SYMBOL_WINDOW} AS macd_hist_slope,
            {format_each(f"lag(close, {{0}}) OVER {SYMBOL_WINDOW} AS close_lag_{{0}}", "1235")},
            {format_each(f"lag(volume, {{0}}) OVER {SYMBOL_WINDOW} AS volume_lag_{{0}}", "13")},
            {DAILY_RETURN_EXPR} AS daily_return,
            high - low AS high_low_range, close - open AS open_close_range
        FROM steps JOIN averages USING (symbol, i)
    )
)"""


WITH_BARS = f"WITH RECURSIVE {BARS_CTE}"
WITH_STEPS = f"{WITH_BARS}, {build_steps_cte('bars')}"
WITH_PANEL = f"{WITH_BARS}, {build_panel_cte('bars')}"

# Unpivot the numeric panel columns. Names get their own CTE because a column may have no rows.
WITH_CELLS = f"""{WITH_PANEL},
names AS (
    SELECT unnest({list(PANEL_NUMERIC_COLUMNS)}) AS column_name, unnest(range(1, 26))::INT AS position
),
cells AS MATERIALIZED (
    SELECT symbol, date, unnest({list(PANEL_NUMERIC_COLUMNS)}) AS column_name,
        unnest([{format_each("{0}::DOUBLE", PANEL_NUMERIC_COLUMNS)}]) AS value
    FROM panel
)"""

WITH_PANEL_SAMPLES = f"""{WITH_PANEL},
complete AS (
    SELECT symbol, date, row_number() OVER {SYMBOL_WINDOW} > 60 AS is_sample,
        is_sample AND date < '2021-01-01' AS is_train, is_sample AND NOT is_train AS is_test
    FROM panel WHERE date >= '2001-01-01' AND {format_each("{0} IS NOT NULL", MODEL_FEATURES, " AND ")}
)"""

VALID_TRADES_CTE = """
valid AS (SELECT DISTINCT * FROM trades WHERE isfinite(price) AND price > 0 AND shares > 0)"""


def build_trade_bars_cte(trades_table: str) -> str:
    """Build the ``trade_bars`` CTE, which aggregates trades into daily OHLCV bars."""
    return f"""
trade_bars AS (
    SELECT symbol, {day("traded_at")} AS date, first(price ORDER BY traded_at, trade_id) AS open,
        max(price) AS high, min(price) AS low, last(price ORDER BY traded_at, trade_id) AS close,
        sum(shares)::BIGINT AS volume, count(*) AS trade_count
    FROM {trades_table} GROUP BY ALL
)"""


ERROR_METRIC_EXPRS = """avg((predicted - actual) ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(predicted - actual)) AS mae,
    if(min(actual) = max(actual), (rmse < 1e-9)::DOUBLE, 1 - mse / var_pop(actual)) AS r2"""
MEAN_ERROR_METRIC_EXPRS = format_each("avg({0}) AS {0}", ("mse", "rmse", "mae", "r2"))

WITH_SCORED = f"""{WITH_BARS},
latest AS (
    SELECT * FROM forecast_log WHERE isfinite(predicted)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, symbol, target_date ORDER BY logged_at DESC, predicted DESC) = 1
),
scored AS (
    SELECT * FROM latest JOIN (
        SELECT symbol, date AS target_date, close AS actual, lag(close) OVER {SYMBOL_WINDOW} AS naive
        FROM bars WHERE close IS NOT NULL
    ) USING (symbol, target_date)
)"""
