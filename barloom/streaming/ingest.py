"""Streaming ingestion of the data provider's responses into the bar store."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.ingest import get_finalized_bars, filter_new_rows
from barloom.schemas import BAR_FEED_SCHEMA
from barloom.sources.bar_store import append_bars, read_store
from barloom.streaming.inbox import read_file_stream, await_all, start_available_now


def stream_ingest(
    spark: SparkSession,
    inbox: str,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append finalized bars for days missing from the store, keeping the earliest response.

    Batches are deduplicated against the store itself, so retries are idempotent and there is no
    watermark to drop old days. Returns the updated store.
    """

    def append_new_bars(batch_df: DataFrame, _batch_id: int) -> None:
        store_df = read_store(spark, store)
        append_bars(
            filter_new_rows(get_finalized_bars(batch_df, earliest=True), store_df),
            store,
        )

    feed_df = read_file_stream(spark, inbox, BAR_FEED_SCHEMA, files_per_batch)
    await_all(
        start_available_now(
            feed_df.writeStream.foreachBatch(append_new_bars), checkpoint
        )
    )
    return read_store(spark, store)
