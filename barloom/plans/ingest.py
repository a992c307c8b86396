"""Idempotent jobs that ingest bars into the store and the cleaned bar table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.operators import ingest
from barloom.operators.adjustments import adjust_bars, extract_corporate_actions
from barloom.operators.bars import clean_bars, aggregate_daily_bars, normalize_bars
from barloom.operators.selection import distinct_symbols, nullify_non_finite
from barloom.schemas import (
    BAR_FEED_SCHEMA,
    BAR_STORE_SCHEMA,
    DAILY_BARS_SCHEMA,
    KEY_COLUMNS,
    SYMBOLS_SCHEMA,
    TIMESTAMP,
    TRADES_SCHEMA,
)
from barloom.sources.bar_files import read_bar_exports
from barloom.sources.bar_store import append_bars, read_store
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import (
    Tables,
    materialize,
    read_validated_table,
    read_table,
    write_table,
    write_tables,
)


def ingest_daily_bars(
    spark: SparkSession,
    constituents: str,
    feed: str,
    store: str,
    report: str,
    run_date: dt.date,
) -> Tables:
    """Incrementally load bars for every index constituent through the day before ``run_date``.

    The store is append-only, and a rerun adds no rows. The report lists each constituent's rows
    added on this run date and its failed fetches. Row counts are derived from the store, so the
    report is the same after a restart.
    """
    symbols_df = distinct_symbols(
        read_validated_table(spark, constituents, SYMBOLS_SCHEMA)
    )
    feed_df = read_table(spark, feed, BAR_FEED_SCHEMA)
    incremental_df = ingest.get_incremental_bars(
        feed_df, symbols_df, read_store(spark, store), run_date
    )
    append_bars(incremental_df, store, run_date)

    is_new = F.col("run_date").eqNullSafe(F.lit(run_date)).alias("is_new")
    store_df = nullify_non_finite(read_store(spark, store)).select(
        *BAR_STORE_SCHEMA.names, is_new
    )
    added_counts_df = (
        store_df.filter("is_new")
        .groupBy("symbol")
        .agg(F.count("*").alias("rows_added"))
    )
    failure_counts_df = (
        feed_df.filter(F.col("date").isNull())
        .groupBy("symbol")
        .agg(F.count_distinct("fetch_id").alias("failed_fetches"))
    )
    report_df = (
        symbols_df.join(added_counts_df, "symbol", "left")
        .join(failure_counts_df, "symbol", "left")
        .fillna(0)
    )
    return {"store": store_df, "report": write_table(report_df, report)}


def backfill_bars(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Append and return all finalized bars missing from the store, including historical gaps."""
    store_df = read_store(spark, store)
    missing_df = ingest.filter_new_rows(
        ingest.get_finalized_bars(read_table(spark, feed, BAR_FEED_SCHEMA)), store_df
    )
    backfill_df = materialize(ingest.flag_backfill_rows(missing_df, store_df))
    append_bars(backfill_df, store)
    return backfill_df.withColumn("date", F.col("day")).select(
        *DAILY_BARS_SCHEMA.names, "fills_gap"
    )


def import_bars(
    spark: SparkSession, source: str, store: str, symbol: str | None = None
) -> DataFrame:
    """Append and return the bars from a raw bar table that are missing from the store.

    Use this to import a CSV store or a single download. ``symbol`` supplies the symbol for a source
    that has no symbol column.
    """
    source_schema = StructType(
        [
            field
            for field in BAR_STORE_SCHEMA
            if symbol is None or field.name != "symbol"
        ]
    )
    bars_df = normalize_bars(
        read_validated_table(spark, source, source_schema), symbol
    ).dropna(subset="symbol")
    deduped_df = ingest.deduplicate_feed(
        bars_df.withColumn("fetched_at", F.lit(None).cast(TIMESTAMP))
    )
    new_bars_df = materialize(
        ingest.filter_new_rows(deduped_df, read_store(spark, store))
    )
    append_bars(new_bars_df, store)
    return new_bars_df.select(BAR_STORE_SCHEMA.names)


def merge_revised_bars(
    spark: SparkSession, feed: str, store: str, table: str, report: str
) -> Tables:
    """Upsert the provider's latest finalized bars into the cleaned bar table.

    The table is created from the store on the first run. Only changed rows are written. The
    report counts the bars per ``outcome``: inserted, updated or unchanged.
    """
    feed_df = read_table(spark, feed, BAR_FEED_SCHEMA)
    target_table = KeyedTable(spark, table, DAILY_BARS_SCHEMA, KEY_COLUMNS)
    if not target_table.exists():
        target_table.replace(clean_bars(read_table(spark, store, BAR_STORE_SCHEMA)))
    existing_df = target_table.read()
    changes_df = materialize(ingest.detect_revisions(feed_df, existing_df))
    target_table.upsert(changes_df)

    unchanged_df = existing_df.join(changes_df, list(KEY_COLUMNS), "left_anti")
    merged_df = unchanged_df.withColumn("outcome", F.lit("unchanged")).unionByName(
        changes_df
    )
    counts_df = merged_df.groupBy("outcome").agg(F.count("*").alias("n_bars"))
    return {"bars": merged_df, "report": write_table(counts_df, report)}


def adjust_bar_history(
    spark: SparkSession, store: str, feed: str, output: str
) -> DataFrame:
    """Overwrite the output with the revised bars, adjusted for the feed's splits and dividends.

    The store stays unadjusted, so a rerun never applies an adjustment twice.
    """
    feed_df = read_table(spark, feed, BAR_FEED_SCHEMA)
    bars_df = ingest.upsert_revised_bars(
        feed_df, clean_bars(read_table(spark, store, BAR_STORE_SCHEMA))
    )
    return write_table(adjust_bars(bars_df, extract_corporate_actions(feed_df)), output)


def load_bar_files(spark: SparkSession, folder: str, output: str) -> Tables:
    """Load a folder of CSV exports into ``bars``, routing invalid lines to ``quarantine``."""
    lines_df = materialize(read_bar_exports(spark, folder))
    is_rejected = F.col("reason").isNotNull()
    tables = {
        "bars": lines_df.filter(~is_rejected).select(
            "file_path", *DAILY_BARS_SCHEMA.names
        ),
        "quarantine": lines_df.filter(is_rejected).select(
            "file_path", "line_no", "reason", "line"
        ),
    }
    return write_tables(spark, output, tables)


def bars_from_trades(spark: SparkSession, trades: str, output: str) -> DataFrame:
    """Aggregate trades into daily bars and overwrite the output table."""
    return write_table(
        aggregate_daily_bars(read_table(spark, trades, TRADES_SCHEMA)), output
    )
