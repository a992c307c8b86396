"""Helpers to select, filter, join, reshape and union DataFrames."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from barloom.functions.dates import to_utc_date, utc_midnight
from barloom.functions.scalar import ColumnOrName, finite_or_null
from barloom.schemas import DATE, KEY_COLUMNS


def utc_date_expr(df: DataFrame) -> Column:
    """Return ``date`` as a UTC date. The column is a date in panels, a timestamp in raw tables."""
    return F.col("date") if df.schema["date"].dataType == DATE else to_utc_date("date")


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {field.name: finite_or_null(field.name) for field in float_fields}
    )


def select_features(
    panel: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the key columns and ``columns``, which defaults to all numeric columns."""
    return panel.select(
        *KEY_COLUMNS, *(get_numeric_columns(panel) if columns is None else columns)
    )


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols. Comparison is case- and whitespace-sensitive."""
    return df.select("symbol").filter(F.col("symbol").isNotNull()).distinct()


def filter_universe(df: DataFrame, universe: DataFrame | Iterable[str]) -> DataFrame:
    """Keep the rows whose symbol is in ``universe``. Duplicates in ``universe`` have no effect.

    Spark broadcasts a small universe table, and otherwise splits skewed partitions.
    """
    if isinstance(universe, DataFrame):
        return df.join(universe.select("symbol"), "symbol", "left_semi").select(
            df.columns
        )
    return df.filter(F.col("symbol").isin(list(universe)))


def filter_period(
    df: DataFrame, start: dt.date | None = None, before: dt.date | None = None
) -> DataFrame:
    """Keep the rows dated from ``start`` (inclusive) to ``before`` (exclusive).

    The bounds are converted rather than the column, so the predicate is pushed down to the scan.
    """
    is_date_type = df.schema["date"].dataType == DATE

    def to_bound(day: dt.date) -> Column:
        return F.lit(day) if is_date_type else utc_midnight(F.lit(day))

    if start is not None:
        df = df.filter(F.col("date") >= to_bound(start))
    if before is not None:
        df = df.filter(F.col("date") < to_bound(before))
    return df


def filter_to_date_range_of(
    df: DataFrame, other: DataFrame, date_col: ColumnOrName
) -> DataFrame:
    """Filter ``df`` to the ``date_col`` range of a smaller table, before joining the two.

    The bounds are collected so they can be pushed down to the scan, unlike a join condition.
    """
    start, end_exclusive = other.agg(
        F.min(date_col), F.date_add(F.max(date_col), 1)
    ).first()
    return df.limit(0) if start is None else filter_period(df, start, end_exclusive)


def semi_join_on_symbol_date(
    df: DataFrame, other: DataFrame, date_col: str
) -> DataFrame:
    """Keep the rows that match the materialized table ``other`` on symbol and ``date_col``.

    If ``other`` is small, Spark broadcasts it and drops unmatched rows without shuffling them.
    """
    join_keys = other.select(
        F.col("symbol").alias("wanted_symbol"), F.col(date_col).alias("wanted_day")
    )
    condition = (F.col("symbol") == F.col("wanted_symbol")) & (
        utc_date_expr(df) == F.col("wanted_day")
    )
    return filter_to_date_range_of(df, other, date_col).join(
        join_keys, condition, "left_semi"
    )


def anti_join_on_symbol_date(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the daily rows whose symbol and date have no match in ``other``."""
    return df.join(
        _collect_dates_by_symbol(other), _symbol_date_join_condition(), "left_anti"
    )


def with_symbol_date_match(
    df: DataFrame, other: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag for whether each daily row's symbol and date have a match in ``other``."""
    joined = df.join(
        _collect_dates_by_symbol(other), _symbol_date_join_condition(), "left"
    )
    return joined.select(
        *df.columns, F.col("listed_symbol").isNotNull().alias(output_col)
    )


def _collect_dates_by_symbol(df: DataFrame) -> DataFrame:
    """Collect dates into one row per symbol, to join a bucketed table without shuffling it.

    The size of each array is bounded by the number of calendar days.
    """
    date_aggs = F.collect_set("date").alias("listed_days"), F.min("date").alias(
        "first_listed"
    )
    # Joining on the grouping column would shuffle the bucketed table to match this partitioning.
    join_key = F.first("symbol").alias("listed_symbol")
    return df.groupBy("symbol").agg(join_key, *date_aggs).drop("symbol")


def _symbol_date_join_condition() -> Column:
    day = F.col("date")
    date_matches = (day >= F.col("first_listed")) & F.array_contains("listed_days", day)
    return (F.col("symbol") == F.col("listed_symbol")) & date_matches


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null in any of ``columns``, which defaults to all columns."""
    return df.dropna(subset=None if columns is None else list(columns))


def sort_panel(panel: DataFrame) -> DataFrame:
    """Order by symbol, then date."""
    return panel.orderBy(*KEY_COLUMNS)


def melt(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per key and ``indicator``, with the value in ``reading``. Keeps nulls."""
    return panel.unpivot(list(KEY_COLUMNS), list(columns), "indicator", "reading")


def union_with_tag(
    tables: Mapping[str, DataFrame], tag_col: str = "origin"
) -> DataFrame:
    """Union tables by column name, with the source name in ``tag_col``. Missing columns are null."""
    tagged = [
        table.select(F.lit(name).alias(tag_col), "*") for name, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``order_by`` and ``extra_cols`` values of each key's greatest row by ``order_by``.

    Nulls sort lowest, and ``extra_cols`` breaks remaining ties. This uses an aggregate rather than
    a window, so skewed keys are partially aggregated before the shuffle.
    """
    max_row = F.max(F.struct(*order_by, *extra_cols)).alias("winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "winner.*")
