"""Plan incremental fetches and select which provider rows to store.

The store is much larger than a feed, so it is always reduced to its keys before any shuffle.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import to_utc_date
from barloom.functions.scalar import is_finite
from barloom.operators.bars import COMPLETENESS_COLUMNS
from barloom.operators.selection import (
    distinct_symbols,
    filter_period,
    filter_universe,
    nullify_non_finite,
    max_row_per_key,
    semi_join_on_symbol_date,
)
from barloom.schemas import OHLCV_COLUMNS, DAILY_BARS_SCHEMA, KEY_COLUMNS
from barloom.sources.tables import materialize

_SYMBOL_DAY_KEYS = ["symbol", "day"]


def get_last_stored_days(store: DataFrame) -> DataFrame:
    """Return the latest stored day for each symbol as ``last_stored``."""
    return store.groupBy("symbol").agg(to_utc_date(F.max("date")).alias("last_stored"))


def compute_ingest_ranges(
    universe: DataFrame, store: DataFrame, run_date: dt.date
) -> DataFrame:
    """Compute each symbol's fetch range, from the day after its last stored day to yesterday.

    ``fetch_mode`` is 'full' (with a null ``start_date``) if the symbol is not in the store, 'skip'
    if it is up to date, and 'incremental' otherwise.
    """
    start = F.date_add("last_stored", 1)
    end = F.lit(run_date - dt.timedelta(days=1))
    mode = (
        F.when(start.isNull(), "full")
        .when(start > end, "skip")
        .otherwise("incremental")
    )
    return (
        distinct_symbols(universe)
        .join(get_last_stored_days(store), "symbol", "left")
        .withColumns({"start_date": start, "end_date": end, "fetch_mode": mode})
    )


def deduplicate_feed(feed: DataFrame, earliest: bool = False) -> DataFrame:
    """Keep the most complete row of the latest (or earliest) fetch per symbol and ``day``."""
    fetched_micros = F.unix_micros("fetched_at")
    candidates = nullify_non_finite(feed.filter(F.col("date").isNotNull())).withColumns(
        {
            "day": to_utc_date("date"),
            "preference": -fetched_micros if earliest else fetched_micros,
        }
    )
    order_by = ("preference", *COMPLETENESS_COLUMNS)
    return max_row_per_key(
        candidates, _SYMBOL_DAY_KEYS, order_by, ("date", "fetched_at")
    ).drop("preference")


def get_finalized_bars(feed: DataFrame, earliest: bool = False) -> DataFrame:
    """Return one bar per symbol and ``day``, using only rows fetched after that day ended."""
    return deduplicate_feed(
        feed.filter(to_utc_date("date") < to_utc_date("fetched_at")), earliest
    )


def get_incremental_bars(
    feed: DataFrame, universe: DataFrame, store: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return each universe symbol's deduplicated bars after its last stored day, to yesterday."""
    feed_bars = filter_universe(
        deduplicate_feed(filter_period(feed, before=run_date)), universe
    )
    last_stored = F.col("last_stored")
    return (
        feed_bars.join(get_last_stored_days(store), "symbol", "left")
        .filter(last_stored.isNull() | (F.col("day") > last_stored))
        .drop("last_stored")
    )


def filter_new_rows(feed_bars: DataFrame, store: DataFrame) -> DataFrame:
    """Keep the bars whose symbol and ``day`` have no row in the store."""
    feed_bars = materialize(feed_bars)
    stored_keys = semi_join_on_symbol_date(store, feed_bars, "day").select(
        "symbol", to_utc_date("date").alias("day")
    )
    return feed_bars.join(stored_keys.distinct(), _SYMBOL_DAY_KEYS, "left_anti")


def flag_backfill_rows(feed_bars: DataFrame, store: DataFrame) -> DataFrame:
    """Add a ``fills_gap`` flag, true if the store already has a later day for the symbol."""
    is_backfill = F.coalesce(F.col("day") < F.col("last_stored"), F.lit(False))
    joined = feed_bars.join(get_last_stored_days(store), "symbol", "left")
    return joined.withColumn("fills_gap", is_backfill).drop("last_stored")


def _get_latest_bars_with_close(feed: DataFrame) -> DataFrame:
    finalized_bars = get_finalized_bars(feed.filter(is_finite("close")))
    return finalized_bars.withColumn("date", F.col("day")).select(
        DAILY_BARS_SCHEMA.names
    )


def upsert_revised_bars(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert the feed's latest finalized bars that have a close into ``bars``."""
    updates = _get_latest_bars_with_close(feed)
    return bars.join(updates, list(KEY_COLUMNS), "left_anti").unionByName(updates)


def detect_revisions(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the feed's latest finalized bars that have a close and differ from ``bars``.

    ``outcome`` is 'inserted' if the key is missing from ``bars``, and 'updated' otherwise.
    """
    existing_bars = bars.select(*KEY_COLUMNS, F.struct(*OHLCV_COLUMNS).alias("held"))
    outcome = F.when(F.col("held").isNull(), "inserted").otherwise("updated")
    return (
        _get_latest_bars_with_close(feed)
        .join(existing_bars, list(KEY_COLUMNS), "left")
        .filter(~F.struct(*OHLCV_COLUMNS).eqNullSafe(F.col("held")))
        .select(*DAILY_BARS_SCHEMA.names, outcome.alias("outcome"))
    )
