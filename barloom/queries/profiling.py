"""Data quality audits of the raw tables and summary statistics of the indicator panel."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import correlation, histograms, profile, quality
from barloom.operators.selection import filter_universe, nullify_non_finite
from barloom.plans import publish
from barloom.plans.exploration import KEY_INDICATORS, explore_panel
from barloom.queries import inputs, sql
from barloom.schemas import (
    BAR_STORE_SCHEMA,
    OHLCV_COLUMNS,
    PANEL_SCHEMA,
    PANEL_NUMERIC_COLUMNS,
)
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import materialize, write_tables


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's stored date range and the weekdays with no bar."""
    store_path = inputs.path(data_dir, "bar_store")
    return publish.audit_coverage(spark, store_path, new_temp_path(spark, "coverage"))


_WITH_MISSING_DAYS = f"""
WITH {sql.STORE_CTE},
periods AS (
    SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS record_count
    FROM store GROUP BY symbol
),
missing AS (
    SELECT * FROM (
        SELECT symbol, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
        FROM periods
    ) ANTI JOIN store USING (symbol, date)
    WHERE isodow(date) <= 5
)"""

COVERAGE_REPORT_SQL = f"""
{_WITH_MISSING_DAYS}
SELECT periods.*, count(date) AS missing_days,
    coalesce(list(date ORDER BY date) FILTER (date IS NOT NULL), []) AS missing_dates
FROM periods LEFT JOIN missing USING (symbol) GROUP BY ALL
"""


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol and weekday with no bar, as input for a backfill."""
    return quality.missing_business_days(
        inputs.load_table(spark, data_dir, "bar_store")
    )


MISSING_BUSINESS_DAYS_SQL = f"{_WITH_MISSING_DAYS} SELECT * FROM missing"


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's gaps: consecutive missing days on which most other symbols traded."""
    return quality.trading_day_gaps(inputs.load_table(spark, data_dir, "bar_store"))


TRADING_DAY_GAPS_SQL = f"""
{_WITH_MISSING_DAYS},
held AS (SELECT DISTINCT symbol, date FROM store WHERE isodow(date) <= 5),
trading_days AS (
    SELECT date FROM held GROUP BY date
    HAVING count(*) > (SELECT count(*) FROM missing WHERE missing.date = held.date)
)
SELECT m.symbol, min(m.date) AS first_missing, max(m.date) AS last_missing, count(*) AS n_days
FROM (FROM missing SEMI JOIN trading_days USING (date)) m
ASOF LEFT JOIN (FROM held SEMI JOIN trading_days USING (date)) h
    ON m.symbol = h.symbol AND m.date > h.date
GROUP BY m.symbol, h.date
"""


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive exchange sessions in which a listed symbol has no bar."""
    return quality.session_gaps(
        *inputs.tables(spark, data_dir, "bar_store", "exchange_calendar")
    )


SESSION_GAPS_SQL = f"""
WITH {sql.STORE_CTE},
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS session_no FROM exchange_calendar),
periods AS (SELECT symbol, min(date) AS listed, max(date) AS last_seen FROM store GROUP BY symbol),
missed AS (
    SELECT symbol, date, session_no - row_number() OVER {sql.SYMBOL_WINDOW} AS gap
    FROM (FROM periods JOIN sessions ON date BETWEEN listed AND last_seen)
    ANTI JOIN store USING (symbol, date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_days
FROM missed GROUP BY symbol, gap
"""


def symbol_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and row count of each stored symbol."""
    return quality.symbol_periods(inputs.load_table(spark, data_dir, "bar_store"))


SYMBOL_PERIODS_SQL = f"{_WITH_MISSING_DAYS} SELECT * FROM periods"


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-symbol row counts between the panel and the store filtered to the top list."""
    store, top_list = inputs.tables(spark, data_dir, "bar_store", "top_list")
    output_dir = new_temp_path(spark, "reconciliation")
    tables = {
        "filtered": filter_universe(store, top_list),
        "panel": inputs.load_panel(spark, data_dir, columns=()),
    }
    write_tables(spark, output_dir, tables)
    paths = (f"{output_dir}/{name}" for name in (*tables, "counts"))
    return publish.reconcile_tables(spark, *paths, "filtered_count", "panel_count")


RECONCILE_COUNTS_SQL = f"""
WITH {sql.STORE_CTE}
SELECT symbol, count(*) FILTER (symbol IN (SELECT symbol FROM top_list)) AS filtered_count,
    count(DISTINCT date) FILTER (date >= '2000-01-01') AS panel_count,
    count(*) FILTER (symbol IN (SELECT symbol FROM top_list)) - panel_count AS difference
FROM store GROUP BY symbol HAVING panel_count > 0 OR symbol IN (SELECT symbol FROM top_list)
"""


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate rows and conflicting days per symbol in the raw store."""
    return quality.store_quality_audit(inputs.load_table(spark, data_dir, "bar_store"))


STORE_QUALITY_AUDIT_SQL = f"""
WITH {sql.STORE_CTE}
SELECT symbol, count(*) AS row_count,
    count(*) - count(DISTINCT (stamp, {sql.BAR_COLUMNS})) AS duplicate_rows,
    count(DISTINCT date) FILTER (versions > 1) AS conflicting_days,
    {sql.format_each("count(*) - count({0}) AS null_{0}", OHLCV_COLUMNS)}
FROM store JOIN (
    SELECT symbol, date, count(DISTINCT ({sql.BAR_COLUMNS})) AS versions FROM store GROUP BY ALL
) USING (symbol, date)
GROUP BY symbol
"""


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw store: nulls per column, date range, and row/symbol/duplicate counts."""
    store = nullify_non_finite(inputs.load_table(spark, data_dir, "bar_store"))
    return quality.dataset_summary(store).drop("column_type")


def _build_summary_sql(table: str, columns: list[str]) -> str:
    return f"""
SELECT unnest({columns}) AS column_name, unnest(range({len(columns)}))::INT + 1 AS position,
    unnest([{sql.format_each("count(*) - count({0})", columns)}]) AS null_count,
    count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, min(date) AS first_date,
    max(date) AS last_date, count(*) - count(DISTINCT summarised) AS duplicate_rows
FROM {table} AS summarised"""


STORE_SUMMARY_SQL = _build_summary_sql(
    f"(SELECT date, symbol, {sql.FINITE_PRICE_EXPRS}, volume FROM bar_store)",
    BAR_STORE_SCHEMA.names,
)


def approx_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw trades as a cheap daily check: row count and symbol, trade and price estimates."""
    return quality.trade_profile(inputs.load_table(spark, data_dir, "trades"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory report and return its summary, one row per panel column."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    report = explore_panel(spark, panel_path, new_temp_path(spark, "exploration"))
    return report["summary"].drop("column_type")


EXPLORATION_REPORT_SQL = sql.WITH_PANEL + _build_summary_sql(
    "panel", PANEL_SCHEMA.names
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each numeric panel column."""
    return profile.describe_numeric(
        materialize(inputs.load_panel(spark, data_dir)), PANEL_NUMERIC_COLUMNS
    )


_QUARTILES = sql.format_each("quantile_cont(value, 0.{0}) AS q{0}", ("25", "50", "75"))

DESCRIBE_NUMERIC_SQL = f"""
{sql.WITH_CELLS}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, {_QUARTILES}, max(value) AS max
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
"""


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric panel columns in one pass, with quartiles within 0.1% rank error."""
    return profile.approx_describe(
        inputs.load_panel(spark, data_dir), PANEL_NUMERIC_COLUMNS
    )


def symbol_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each symbol's closing price over its full history."""
    return profile.compute_symbol_stats(inputs.load_bars(spark, data_dir), "close")


SYMBOL_CLOSE_STATS_SQL = f"""
{sql.WITH_BARS}
SELECT symbol, count(close) AS n, avg(close) AS mean, stddev_samp(close) AS std,
    min(close) AS min, max(close) AS max
FROM bars GROUP BY symbol
"""


def indicator_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for RSI, MACD and ATR."""
    panel = materialize(inputs.load_panel(spark, data_dir, KEY_INDICATORS))
    return profile.compute_box_stats(panel, KEY_INDICATORS)


INDICATOR_BOX_STATS_SQL = f"""
{sql.WITH_CELLS},
boxes AS (
    SELECT column_name, {_QUARTILES}, 1.5 * (q75 - q25) AS reach
    FROM names LEFT JOIN cells USING (column_name) WHERE column_name IN {KEY_INDICATORS}
    GROUP BY column_name
)
SELECT column_name AS indicator, count(value) AS n, q25, q50, q75,
    min(value) FILTER (value >= q25 - reach) AS whisker_low,
    max(value) FILTER (value <= q75 + reach) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN q25 - reach AND q75 + reach) AS outliers
FROM boxes LEFT JOIN cells USING (column_name) GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric panel columns across all symbols."""
    return correlation.correlation_matrix(
        inputs.load_panel(spark, data_dir), PANEL_NUMERIC_COLUMNS
    )


_WITH_PAIRS = f"""{sql.WITH_CELLS},
pairs AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, a.position AS place_a,
        b.position AS place_b
    FROM names a, names b
),
paired AS (
    SELECT symbol, a.column_name AS col_a, b.column_name AS col_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (symbol, date)
)"""
_VARIES = "max({0}) - min({0}) > 1e-9 * (1 + max(abs({0})))"
_PEARSON = f"count(x) AS n, if({sql.format_each(_VARIES, 'xy', ' AND ')}, corr(x, y), NULL) AS r"
WITH_CORRELATIONS = f"""{_WITH_PAIRS},
matrix AS (
    SELECT pairs.*, coalesce(n, 0) AS n, r
    FROM pairs LEFT JOIN (SELECT col_a, col_b, {_PEARSON} FROM paired GROUP BY ALL)
    USING (col_a, col_b)
)"""

CORRELATION_MATRIX_SQL = f"{WITH_CORRELATIONS} SELECT col_a, col_b, n, r FROM matrix"


def correlation_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric panel columns for each symbol."""
    return correlation.correlation_by_symbol(
        inputs.load_panel(spark, data_dir), PANEL_NUMERIC_COLUMNS
    )


CORRELATION_BY_SYMBOL_SQL = f"""
{_WITH_PAIRS}
SELECT symbol, col_a, col_b, {_PEARSON}
FROM paired JOIN pairs USING (col_a, col_b) WHERE place_a < place_b GROUP BY ALL
"""


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positively and five most negatively correlated panel column pairs."""
    return correlation.top_correlations(
        correlation_matrix(spark, data_dir), PANEL_NUMERIC_COLUMNS
    )


TOP_CORRELATIONS_SQL = f"""
{WITH_CORRELATIONS}
SELECT side, row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'highest', -r, r), col_a, col_b)::INT AS place,
    col_a, col_b, r
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM matrix)
WHERE place_a < place_b AND 1 - abs(r) > 1e-12 QUALIFY place <= 5
"""


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of daily returns across all symbols, using 100 equal-width bins."""
    returns = materialize(
        inputs.load_panel(spark, data_dir, ["daily_return"]).select("daily_return")
    )
    return histograms.histogram(returns, "daily_return")


def rsi_histogram_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an RSI histogram per symbol, choosing the bin count from that symbol's data."""
    return histograms.histogram_by_symbol(
        inputs.load_panel(spark, data_dir, ["rsi_14"]), "rsi_14"
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by mean 20-day price volatility, lowest first."""
    return profile.compute_volatility_ranking(
        inputs.load_panel(spark, data_dir, ["volatility_20"])
    )


VOLATILITY_RANKING_SQL = f"""
{sql.WITH_PANEL}
SELECT symbol, count(volatility_20) AS n, avg(volatility_20) AS mean_volatility,
    row_number() OVER (ORDER BY round(mean_volatility, 9) NULLS LAST, symbol) AS place
FROM panel GROUP BY symbol
"""
