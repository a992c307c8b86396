"""Streaming jobs replayed over historical data. Each input batch is processed by a new run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.dates import to_utc_date
from barloom.queries import inputs, sql
from barloom.schemas import DAILY_BARS_SCHEMA, KEY_COLUMNS
from barloom.sources.storage import new_temp_path, create_scratch_dir
from barloom.streaming import daily_bars, forecast_metrics, indicators, ingest
from barloom.streaming.inbox import replay_stream

LIVE_INDICATORS = (
    "close",
    "sma_20",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_lower",
    "atr_14",
    "obv",
    "daily_return",
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the provider feed in fetch order into a copy of the store and return the new bars."""
    feed = inputs.load_table(spark, data_dir, "bar_feed")
    store_path = inputs.copy_bar_store(spark, data_dir)
    input_dir = create_scratch_dir(spark)
    checkpoint_dir = new_temp_path(spark, "ingest-checkpoint")
    stored_bars = replay_stream(
        feed,
        input_dir,
        arrival=F.unix_seconds("fetched_at"),
        run=lambda: ingest.stream_ingest(spark, input_dir, store_path, checkpoint_dir),
    )
    new_bars = stored_bars.filter(F.col("fetched_at").isNotNull()).withColumn(
        "date", to_utc_date("date")
    )
    return new_bars.select(*DAILY_BARS_SCHEMA.names, "fetched_at")


STREAM_INGEST_SQL = f"""
WITH {sql.STORE_CTE}, {sql.FEED_CTE}
SELECT symbol, date, {sql.BAR_COLUMNS}, fetched_at FROM feed ANTI JOIN store USING (symbol, date)
WHERE finished
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, {sql.DEDUP_ORDER}) = 1
"""


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades in ``reported_at`` order and return the finalized daily bars."""
    trades = inputs.load_table(spark, data_dir, "trades")
    input_dir = create_scratch_dir(spark)
    output_dir = new_temp_path(spark, "live-bars")

    def run_stream() -> DataFrame:
        num_partitions = daily_bars.estimate_state_partitions(trades)
        return daily_bars.stream_daily_bars(
            spark, input_dir, output_dir, state_partitions=num_partitions
        )["bars"]

    return replay_stream(
        trades, input_dir, arrival=F.unix_seconds("reported_at"), run=run_stream
    )


STREAM_DAILY_BARS_SQL = f"""
WITH {sql.VALID_TRADES_CTE},
timely AS (
    SELECT *, epoch_us({sql.day("traded_at")} + INTERVAL 25 HOUR) AS deadline FROM valid
    WHERE reported_at >= traded_at AND epoch_us(reported_at) < deadline
), {sql.build_trade_bars_cte("timely WHERE deadline <= (SELECT epoch_us(max(traded_at)) FROM timely)")}
SELECT * FROM trade_bars
"""


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored bars in date order and update indicators incrementally across batches."""
    input_dir = create_scratch_dir(spark)
    output_dir = new_temp_path(spark, "live-indicators")
    panel = replay_stream(
        inputs.load_table(spark, data_dir, "bar_store"),
        input_dir,
        arrival=F.unix_date(to_utc_date("date")),
        run=lambda: indicators.stream_indicators(spark, input_dir, output_dir),
    )
    return panel.select(*KEY_COLUMNS, *LIVE_INDICATORS)


STREAM_INDICATORS_SQL = f"""
{sql.WITH_PANEL} SELECT symbol, date, {", ".join(LIVE_INDICATORS)} FROM panel
"""


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast log and keep the error metrics per run and symbol up to date."""
    store_path = inputs.path(data_dir, "bar_store")
    input_dir = create_scratch_dir(spark)
    output_dir = new_temp_path(spark, "live-metrics")
    return replay_stream(
        inputs.load_table(spark, data_dir, "forecast_log"),
        input_dir,
        arrival=F.unix_seconds("logged_at"),
        run=lambda: forecast_metrics.stream_forecast_metrics(
            spark, input_dir, store_path, output_dir
        ),
    )


STREAM_FORECAST_METRICS_SQL = f"""
{sql.WITH_SCORED}
SELECT run_id, symbol, count(*) AS n, max(target_date) AS last_target, {sql.ERROR_METRIC_EXPRS}
FROM scored GROUP BY run_id, symbol
"""
