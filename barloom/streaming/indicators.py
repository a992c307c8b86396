"""Incrementally compute each symbol's indicators as new daily bars arrive."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.indicators import PANEL_START, prepare_panel_bars
from barloom.operators.panel_updates import extend_panel, find_late_bars, get_panel_tail
from barloom.operators.partitioning import estimate_bucket_count
from barloom.operators.selection import utc_date_expr
from barloom.schemas import BAR_STORE_SCHEMA, PANEL_SCHEMA, INCREMENTAL_PANEL_SCHEMA
from barloom.sources import storage
from barloom.sources.buckets import write_buckets
from barloom.sources.tables import create_local_table, read_table, write_table
from barloom.streaming.inbox import read_file_stream, await_all, start_available_now

log = logging.getLogger(__name__)


def stream_indicators(
    spark: SparkSession,
    inbox: str,
    output: str,
    start: dt.date = PANEL_START,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append indicator rows for incoming raw bars to ``panel``, and return the panel.

    Days must arrive in order, each within a single batch. A late bar would change rows that are
    already published, so it is logged and quarantined in ``rejected``.

    The only state a batch reads is the previous batch's ``tail`` of about 20 rows per symbol. Each
    batch writes its own panel partition and alternates between two tail directories, so a retried
    batch starts from the same state and produces the same rows.
    """

    def read_or_empty(name: str) -> DataFrame:
        if not storage.exists(spark, f"{output}/{name}"):
            return create_local_table(spark, [], INCREMENTAL_PANEL_SCHEMA)
        return read_table(spark, f"{output}/{name}", INCREMENTAL_PANEL_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tail_df = read_or_empty(f"tail/{(batch_id - 1) % 2}")
        last_day = tail_df.agg(F.max(F.unix_date("date"))).first()[0]
        candidates_df = prepare_panel_bars(
            batch_df.filter(F.unix_date(utc_date_expr(batch_df)) <= last_day), start
        )
        late_df = write_table(
            find_late_bars(tail_df, candidates_df),
            f"{output}/rejected/batch={batch_id}",
        )
        if num_late := late_df.count():
            log.warning(
                "%d bars came after a later day and are in %s/rejected",
                num_late,
                output,
            )
        num_buckets = estimate_bucket_count(batch_df)
        new_rows_df = extend_panel(
            tail_df, prepare_panel_bars(batch_df, start), num_buckets
        )
        written_df = write_buckets(
            new_rows_df, f"{output}/panel/batch={batch_id}", num_buckets
        )
        # Reduce the batch to its tail within each bucket first, so only tail rows are shuffled.
        combined_tails_df = tail_df.unionByName(get_panel_tail(written_df))
        write_table(get_panel_tail(combined_tails_df), f"{output}/tail/{batch_id % 2}")

    stream_df = read_file_stream(spark, inbox, BAR_STORE_SCHEMA, files_per_batch)
    await_all(
        start_available_now(
            stream_df.writeStream.foreachBatch(process_batch), f"{output}/checkpoint"
        )
    )
    return read_or_empty("panel").select(PANEL_SCHEMA.names)
