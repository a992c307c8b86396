"""Queries for ingesting, cleaning, storing and publishing bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import bars, ingest
from barloom.operators.selection import nullify_non_finite, union_with_tag
from barloom.plans import ingest as ingest_jobs
from barloom.plans import publish
from barloom.queries import inputs, sql
from barloom.queries.inputs import RUN_DATE
from barloom.schemas import OHLCV_COLUMNS, DAILY_BARS_SCHEMA, PRICE_COLUMNS
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import write_tables
from barloom.sources.universe import read_universe


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars, deduplicated by symbol and date, as used by every time series job."""
    return inputs.load_bars(spark, data_dir)


CLEAN_BARS_SQL = f"{sql.WITH_BARS} SELECT * FROM bars"


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index constituents and the top list as CSV, then merge them into one universe."""
    output_dir = new_temp_path(spark, "universe")
    constituents, top_list = inputs.tables(spark, data_dir, "constituents", "top_list")
    write_tables(
        spark, output_dir, {"constituents.csv": constituents, "top_list.csv": top_list}
    )
    return read_universe(
        spark, f"{output_dir}/constituents.csv", f"{output_dir}/top_list.csv"
    )


LOAD_UNIVERSE_SQL = r"""
SELECT symbol, coalesce(listings, 0) AS listings, list_rank AS top_rank,
    if(regexp_full_match(trim(index_weight, ' '), '[0-9]+(\.[0-9]+)?%'),
        try_cast(trim(index_weight, ' %') AS DOUBLE) / 100, NULL) AS index_weight
FROM (SELECT symbol, count(*) AS listings FROM constituents GROUP BY symbol)
FULL JOIN (
    SELECT * FROM top_list QUALIFY list_rank = min(list_rank) OVER (PARTITION BY symbol)
) USING (symbol)
WHERE symbol <> ''
"""


def ingest_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range to fetch for each index constituent from its last stored date."""
    constituents, store_df = inputs.tables(spark, data_dir, "constituents", "bar_store")
    return ingest.compute_ingest_ranges(constituents, store_df, RUN_DATE)


INGEST_RANGES_SQL = f"""
WITH {sql.STORE_CTE}
SELECT symbol, max(date) AS last_stored, last_stored + 1 AS start_date,
    DATE '{RUN_DATE}' - 1 AS end_date,
    CASE WHEN last_stored IS NULL THEN 'full' WHEN start_date > end_date THEN 'skip'
        ELSE 'incremental' END AS fetch_mode
FROM constituents LEFT JOIN store USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
"""


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars dated before ``RUN_DATE`` to a copy of the store. ``is_new`` flags new rows."""
    return ingest_jobs.ingest_daily_bars(
        spark,
        constituents=inputs.path(data_dir, "constituents"),
        feed=inputs.path(data_dir, "bar_feed"),
        store=inputs.copy_bar_store(spark, data_dir),
        report=new_temp_path(spark, "ingest-report"),
        run_date=RUN_DATE,
    )["store"]


INGEST_DAILY_BARS_SQL = f"""
WITH {sql.STORE_CTE}, {sql.FEED_CTE}
SELECT stamp AS date, symbol, {sql.BAR_COLUMNS}, false AS is_new FROM store
UNION ALL
SELECT stamp, symbol, {sql.BAR_COLUMNS}, true FROM feed
WHERE symbol IN (SELECT symbol FROM constituents) AND date < '{RUN_DATE}'
    AND date > ALL (SELECT date FROM store WHERE store.symbol = feed.symbol)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY fetched_at DESC, {sql.DEDUP_ORDER}, stamp DESC) = 1
"""


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store and return the added completed bars, including gap fills."""
    feed_path = inputs.path(data_dir, "bar_feed")
    return ingest_jobs.backfill_bars(
        spark, feed_path, inputs.copy_bar_store(spark, data_dir)
    )


BACKFILL_BARS_SQL = f"""
WITH {sql.STORE_CTE}, {sql.FEED_CTE}, {sql.BACKFILLED_CTE}
SELECT *, EXISTS (FROM store s WHERE s.symbol = b.symbol AND s.date > b.date) AS fills_gap
FROM backfilled b
"""


def merge_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's revisions into the cleaned bars, with each row's merge ``outcome``."""
    feed_path, store_path = inputs.get_table_paths(data_dir, "bar_feed", "bar_store")
    output_dir = new_temp_path(spark, "revised-bars")
    tables = ingest_jobs.merge_revised_bars(
        spark, feed_path, store_path, f"{output_dir}/bars", f"{output_dir}/report"
    )
    return tables["bars"]


MERGE_REVISED_BARS_SQL = f"""
{sql.WITH_BARS}, {sql.FEED_CTE},
winners AS (
    SELECT * FROM feed WHERE finished AND close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, {sql.DEDUP_ORDER}) = 1
)
SELECT symbol, date, {sql.format_each("if(finished, w.{0}, b.{0}) AS {0}", OHLCV_COLUMNS)},
    CASE WHEN b.symbol IS NULL THEN 'inserted'
        WHEN finished AND ({sql.format_each("w.{0} IS DISTINCT FROM b.{0}", OHLCV_COLUMNS, " OR ")})
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM bars b FULL JOIN winners w USING (symbol, date)
"""


def adjust_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each symbol's revised bars for subsequent splits and dividends."""
    store_path, feed_path = inputs.get_table_paths(data_dir, "bar_store", "bar_feed")
    return ingest_jobs.adjust_bar_history(
        spark, store_path, feed_path, new_temp_path(spark, "adjusted-bars")
    )


_LATEST_REPORT = (
    "last({0} ORDER BY fetched_at, {0}) FILTER (isfinite({0}) AND {0} > 0) AS {0}"
)

ADJUST_BAR_HISTORY_SQL = f"""
WITH revised AS MATERIALIZED ({MERGE_REVISED_BARS_SQL}),
actions AS (
    SELECT symbol, {sql.day("date")} AS day,
        {sql.format_each(_LATEST_REPORT, ("stock_splits", "dividends"))}
    FROM bar_feed WHERE date IS NOT NULL AND (stock_splits > 0 OR dividends > 0) GROUP BY ALL
),
factors AS (
    SELECT a.symbol, day, coalesce(stock_splits, 1) AS split,
        if(close > dividends, 1 - dividends / close, 1) / split AS factor
    FROM actions a ASOF LEFT JOIN (FROM revised WHERE close IS NOT NULL) r
        ON a.symbol = r.symbol AND a.day > r.date
),
products AS (
    SELECT r.symbol, date, coalesce(product(factor), 1) AS price_factor,
        coalesce(product(split), 1) AS shares
    FROM revised r LEFT JOIN factors f ON f.symbol = r.symbol AND f.day > r.date GROUP BY ALL
)
SELECT symbol, date, {sql.format_each("{0} * price_factor AS {0}", PRICE_COLUMNS)}, volume * shares AS volume,
    price_factor
FROM revised JOIN products USING (symbol, date)
"""


def load_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the archived CSV exports into one typed table."""
    csv_dir = inputs.unpack_archive(spark, data_dir, "bar_files")
    return ingest_jobs.load_bar_files(
        spark, csv_dir, new_temp_path(spark, "loaded-bars")
    )["bars"]


_READABLE = f"""(regexp_full_match({{0}}, {sql.DECIMAL_PATTERN})
    OR lower({{0}}) IN ('', 'nan', 'inf', '-inf'))"""
_CELL = "coalesce(trim(fields[list_position(names, '{0}')], ' '), '') AS {0}"
_DATE_TEXT = r"'\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d[+-]\d\d:\d\d)?'"

LOAD_BAR_FILES_SQL = rf"""
WITH files AS (
    SELECT file_path, string_split_regex(body, '\r?\n') AS lines FROM bar_files
    WHERE ends_with(file_path, '.csv')
),
lines AS (
    SELECT file_path, [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS names,
        string_split(unnest(lines[2:]), ',') AS fields
    FROM files
),
cells AS (
    SELECT file_path, {sql.format_each(_CELL, DAILY_BARS_SCHEMA.names)} FROM lines WHERE len(names) = len(fields)
),
typed AS (
    SELECT file_path, symbol,
        if(len(date) = 10, try_cast(date AS DATE),
            {sql.day("try_cast(date AS TIMESTAMPTZ)")}) AS date,
        {sql.format_each("try_cast({0} AS DOUBLE) AS {0}", PRICE_COLUMNS)}, try_cast(volume AS BIGINT) AS volume
    FROM cells
    WHERE symbol <> '' AND regexp_full_match(date, {_DATE_TEXT})
        AND {sql.format_each(_READABLE, OHLCV_COLUMNS, " AND ")}
        AND (NOT regexp_full_match(volume, {sql.DECIMAL_PATTERN})
            OR try_cast(volume AS BIGINT) = try_cast(volume AS DECIMAL(38, 18)))
)
SELECT file_path, symbol, date, {sql.FINITE_PRICE_EXPRS}, volume FROM typed WHERE date IS NOT NULL
"""


def flatten_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten wide multi-symbol downloads into one row per bar."""
    return bars.flatten_downloads(inputs.load_table(spark, data_dir, "wide_downloads"))


FLATTEN_DOWNLOADS_SQL = f"""
SELECT download_id, ticker AS symbol, date,
    {sql.format_each("max(amount) FILTER (lower(field) = '{0}') AS {0}", PRICE_COLUMNS)},
    try_cast(trunc(max(amount) FILTER (field = 'Volume')) AS BIGINT) AS volume
FROM (SELECT download_id, date, unnest(cells, recursive := true) FROM wide_downloads)
WHERE field IN ('Open', 'High', 'Low', 'Close', 'Volume')
    AND ticker IS NOT NULL AND isfinite(amount)
GROUP BY ALL
"""


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, including late-reported ones, into one bar per symbol and day."""
    trades_path = inputs.path(data_dir, "trades")
    return ingest_jobs.bars_from_trades(
        spark, trades_path, new_temp_path(spark, "trade-bars")
    )


DAILY_BARS_FROM_TRADES_SQL = (
    f"WITH {sql.VALID_TRADES_CTE}, {sql.build_trade_bars_cte('valid')} FROM trade_bars"
)


def union_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and the feed by column name, tagging each row with its origin."""
    store_df, feed_df = inputs.tables(spark, data_dir, "bar_store", "bar_feed")
    return nullify_non_finite(union_with_tag({"store": store_df, "feed": feed_df}))


UNION_BAR_SOURCES_SQL = f"""
SELECT origin, date, symbol, {sql.FINITE_PRICE_EXPRS}, volume, fetch_id, fetched_at,
    {sql.format_each("if(isfinite({0}), {0}, NULL) AS {0}", ("dividends", "stock_splits"))}
FROM (
    SELECT 'store' AS origin, * FROM bar_store
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM bar_feed
)
"""


def filter_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored rows for symbols in the top list as CSV and read them back."""
    store_path, top_list_path = inputs.get_table_paths(
        data_dir, "bar_store", "top_list"
    )
    return publish.filter_top_symbols(
        spark, store_path, top_list_path, new_temp_path(spark, "top")
    )["bars"]


FILTER_TOP_SYMBOLS_SQL = f"""
WITH {sql.STORE_CTE}
SELECT stamp AS date, symbol, {sql.BAR_COLUMNS} FROM store WHERE symbol IN (SELECT symbol FROM top_list)
"""


def export_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV file per symbol and return the exported rows with their line numbers."""
    store_path = inputs.path(data_dir, "bar_store")
    return publish.export_by_symbol(spark, store_path, new_temp_path(spark, "export"))


EXPORT_BY_SYMBOL_SQL = f"""
{sql.WITH_BARS} SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} AS line_no FROM bars
"""
