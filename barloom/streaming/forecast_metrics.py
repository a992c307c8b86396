"""Incrementally update forecast error metrics as predictions and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.bars import clean_bars
from barloom.operators.metrics import (
    METRICS,
    PREDICTION_KEYS,
    error_aggregates,
    get_latest_predictions,
    with_actuals,
)
from barloom.operators.selection import semi_join_on_symbol_date
from barloom.schemas import (
    BAR_STORE_SCHEMA,
    DATE,
    DOUBLE,
    FORECAST_LOG_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import materialize, read_table
from barloom.streaming.inbox import read_file_stream, await_all, start_available_now

_RUN_SYMBOL_KEYS = ("run_id", "symbol")
LIVE_METRICS_SCHEMA = build_schema(
    run_id=LONG,
    symbol=STRING,
    n=LONG,
    last_target=DATE,
    **dict.fromkeys(METRICS, DOUBLE),
)


def stream_forecast_metrics(
    spark: SparkSession,
    inbox: str,
    store: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert ``metrics`` for the runs and symbols affected by each micro-batch.

    ``predictions`` stores the latest prediction per key, so a correction replaces it however
    late it arrives, and reprocessing a batch is idempotent. Each batch writes only the
    predictions that changed.
    """
    store_df = read_table(spark, store, BAR_STORE_SCHEMA)
    predictions_table = KeyedTable(
        spark, f"{output}/predictions", FORECAST_LOG_SCHEMA, PREDICTION_KEYS
    )
    metrics_table = KeyedTable(
        spark, f"{output}/metrics", LIVE_METRICS_SCHEMA, _RUN_SYMBOL_KEYS
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(
            get_latest_predictions(batch_df).select(FORECAST_LOG_SCHEMA.names)
        )
        existing_df = predictions_table.read(among=updates_df.select(*PREDICTION_KEYS))
        merged_df = get_latest_predictions(existing_df.union(updates_df)).select(
            FORECAST_LOG_SCHEMA.names
        )
        predictions_table.upsert(merged_df.subtract(existing_df))

        # A retried batch changes no predictions, but its metrics may not have been written yet.
        current_df = materialize(
            predictions_table.read(among=updates_df.select(*_RUN_SYMBOL_KEYS))
        )
        bars_df = clean_bars(
            semi_join_on_symbol_date(store_df, current_df, "target_date")
        )
        summary_aggs = (
            F.count("*").alias("n"),
            F.max("target_date").alias("last_target"),
        )
        grouped = with_actuals(current_df, bars_df).groupBy(*_RUN_SYMBOL_KEYS)
        metrics_table.upsert(grouped.agg(*summary_aggs, *error_aggregates()))

    stream_df = read_file_stream(spark, inbox, FORECAST_LOG_SCHEMA, files_per_batch)
    await_all(
        start_available_now(
            stream_df.writeStream.foreachBatch(process_batch), f"{output}/checkpoint"
        )
    )
    return metrics_table.read()
