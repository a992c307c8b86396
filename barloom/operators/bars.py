"""Build daily bars from raw store rows, provider downloads and individual trades."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import to_utc_date
from barloom.functions.scalar import is_finite
from barloom.operators.selection import (
    utc_date_expr,
    nullify_non_finite,
    max_row_per_key,
)
from barloom.schemas import (
    BAR_STORE_SCHEMA,
    OHLCV_COLUMNS,
    DAILY_BARS_SCHEMA,
    KEY_COLUMNS,
    PRICE_COLUMNS,
)

# Deduplication order: of a day's rows, the maximum by these columns is the most complete bar.
COMPLETENESS_COLUMNS = ("volume", "close", "high", "low", "open")


def normalize_bars(
    download: DataFrame,
    symbol: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform a download to the column names and order of the bar store schema.

    Columns are matched case-insensitively, and ``names`` renames any others. ``symbol`` sets the
    symbol column of a single-symbol download.
    """
    renamed = download.withColumnsRenamed(dict(names or {}))
    with_symbol = (
        renamed if symbol is None else renamed.withColumn("symbol", F.lit(symbol))
    )
    projected = nullify_non_finite(with_symbol.select(BAR_STORE_SCHEMA.names))
    return projected.withColumns(
        {
            name: F.col(name).cast(BAR_STORE_SCHEMA[name].dataType)
            for name in OHLCV_COLUMNS
        }
    )


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate to one bar per symbol and UTC day, keeping the most complete row.

    Values are never merged across rows. Non-finite prices become null; nothing else is repaired
    or dropped.
    """
    daily_rows = nullify_non_finite(raw_bars.select(BAR_STORE_SCHEMA.names)).withColumn(
        "date", utc_date_expr(raw_bars)
    )
    return max_row_per_key(daily_rows, KEY_COLUMNS, COMPLETENESS_COLUMNS).select(
        DAILY_BARS_SCHEMA.names
    )


def flatten_downloads(downloads: DataFrame) -> DataFrame:
    """Pivot downloads with one cell per field and ticker into bar rows.

    Duplicate fields resolve to the maximum amount. Invalid cells are ignored.
    """
    field, volume = F.col("field"), F.col("volume")
    field_labels = {name: name.capitalize() for name in OHLCV_COLUMNS}
    aggregates = [
        F.max(F.when(field == label, F.col("amount"))).alias(name)
        for name, label in field_labels.items()
    ]
    in_int64_range = (volume >= -(2.0**63)) & (volume < 2.0**63)
    return (
        downloads.select("download_id", "date", F.inline("cells"))
        .filter(
            field.isin(*field_labels.values())
            & F.col("ticker").isNotNull()
            & is_finite("amount")
        )
        .groupBy("download_id", F.col("ticker").alias("symbol"), "date")
        .agg(*aggregates)
        .withColumn("volume", F.when(in_int64_range, volume.try_cast("long")))
    )


def is_valid_trade() -> Column:
    """Check that a trade has a finite, positive price and a positive size. Never returns null."""
    is_valid = is_finite("price") & (F.col("price") > 0) & (F.col("shares") > 0)
    return F.col("price").isNotNull() & F.col("shares").isNotNull() & is_valid


def deduplicate_valid_trades(trades: DataFrame) -> DataFrame:
    """Return distinct valid trades. Rows that share a ``trade_id`` are identical redeliveries."""
    required_columns = ("trade_id", "symbol", "traded_at", "price", "shares")
    return trades.filter(is_valid_trade()).select(*required_columns).distinct()


def bar_aggregates(order_by: Column) -> list[Column]:
    """Return the OHLCV and trade count aggregates for a group of trades ordered by ``order_by``."""
    price_aggregates = (
        F.min_by("price", order_by),
        F.max("price"),
        F.min("price"),
        F.max_by("price", order_by),
    )
    return [
        *(
            price.alias(name)
            for name, price in zip(PRICE_COLUMNS, price_aggregates, strict=True)
        ),
        F.sum("shares").alias("volume"),
        F.count("*").alias("trade_count"),
    ]


def aggregate_daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate valid trades into one bar per symbol and UTC day, including ``trade_count``."""
    return (
        deduplicate_valid_trades(trades)
        .groupBy("symbol", to_utc_date("traded_at").alias("date"))
        .agg(*bar_aggregates(F.struct("traded_at", "trade_id")))
    )
