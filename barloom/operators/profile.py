"""Descriptive statistics per column and per symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.columns import long_values, per_column
from barloom.operators.quantiles import QUARTILES, exact_quantiles, sketch_quantiles
from barloom.operators.ranking import with_global_row_number
from barloom.schemas import DOUBLE, STRING, build_schema
from barloom.sources.tables import create_local_table

QUARTILE_NAMES = ("q25", "q50", "q75")
WHISKER_IQR_MULTIPLIER = 1.5

_QUARTILES_SCHEMA = build_schema(
    column_name=STRING, **dict.fromkeys(QUARTILE_NAMES, DOUBLE)
)


def _build_summary_aggs(column: str) -> list[Column]:
    return [
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def compute_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles per ``column_name``, eagerly so downstream tables can reuse them."""
    quantiles = exact_quantiles(df, columns)
    null_quartiles = [None] * len(QUARTILES)
    quartile_rows = [
        (name, *(quantiles[name].values if name in quantiles else null_quartiles))
        for name in columns
    ]
    return create_local_table(df.sparkSession, quartile_rows, _QUARTILES_SCHEMA)


def join_summary_stats(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Join moments and quartiles into the output format of ``describe_numeric``."""
    summary = quartiles.join(moments, "column_name", "left").fillna(0, "n")
    return summary.select(
        "column_name", "n", "mean", "std", "min", *QUARTILE_NAMES, "max"
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    ``df`` is scanned several times, so it should be materialized.
    """
    return join_summary_stats(
        per_column(df, columns, *_build_summary_aggs("value")),
        compute_quartiles(df, columns),
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and quartiles (0.1% rank error) per column in one pass."""
    summary = per_column(
        df,
        columns,
        *_build_summary_aggs("value"),
        sketch_quantiles(QUARTILES).alias("q")
    )
    quartiles = [
        F.col("q")[index].alias(name) for index, name in enumerate(QUARTILE_NAMES)
    ]
    return summary.select("column_name", "n", "mean", "min", *quartiles, "max")


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers (furthest values within 1.5 IQR) and outliers per column.

    Unless ``quartiles`` from ``compute_quartiles`` is given, ``df`` is scanned several times and
    should be materialized.
    """
    quartiles = compute_quartiles(df, columns) if quartiles is None else quartiles
    column_index = (
        F.array_position(F.lit(list(columns)), F.col("column_name")).cast("int") - 1
    )
    quartiles = quartiles.withColumn("slot", column_index).filter(F.col("slot") >= 0)
    value = F.col("value")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    is_inlier = value.between(
        F.col("q25") - max_whisker_length, F.col("q75") + max_whisker_length
    )
    # The quartiles table has only one row per column, so it is safe to broadcast.
    whiskers = (
        long_values(df, columns)
        .join(F.broadcast(quartiles), "slot")
        .groupBy("slot")
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )
    box_stats = quartiles.join(whiskers, "slot", "left").fillna(0, ["n", "outliers"])
    indicator = F.col("column_name").alias("indicator")
    return box_stats.select(
        indicator, "n", *QUARTILE_NAMES, "whisker_low", "whisker_high", "outliers"
    )


def compute_symbol_stats(panel: DataFrame, column: str = "close") -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of ``column`` per symbol."""
    return panel.groupBy("symbol").agg(*_build_summary_aggs(column))


def compute_volatility_ranking(
    panel: DataFrame, column: str = "volatility_20"
) -> DataFrame:
    """Rank all symbols by ascending mean volatility, with nulls last.

    Means are compared to nine decimals so that floating-point summation order cannot affect ranks.
    """
    mean_volatility = panel.groupBy("symbol").agg(
        F.count(column).alias("n"), F.avg(column).alias("mean_volatility")
    )
    return with_volatility_rank(mean_volatility)


def with_volatility_rank(df: DataFrame) -> DataFrame:
    """Add each symbol's ``mean_volatility`` rank as ``place``; see ``compute_volatility_ranking``."""
    return with_global_row_number(
        df, [F.round("mean_volatility", 9).asc_nulls_last(), "symbol"]
    )
