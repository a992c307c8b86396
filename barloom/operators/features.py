"""Imputation, labelling and feature engineering for the indicator panel."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.dates import calendar_features
from barloom.functions.scalar import clip, log_transform, trend_direction
from barloom.operators.selection import drop_null_rows
from barloom.schemas import KEY_COLUMNS, PANEL_NUMERIC_COLUMNS

TEST_START = dt.date(2021, 1, 1)
RETURN_LIMIT = 0.3
FLAT_SLOPE_TOLERANCE = 1e-9

# Panel columns required by ``with_derived_features``.
DERIVED_FEATURE_INPUTS = (
    "close",
    "volume",
    "rsi_14",
    "obv",
    "daily_return",
    "volatility_20",
    "macd_hist_slope",
)


def forward_fill(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls with the symbol's last non-null value. Leading nulls remain."""
    window = rolling.series_window()
    return panel.withColumns(
        {name: rolling.last_non_null(name, window) for name in columns}
    )


def with_next_value_target(panel: DataFrame, column: str = "close") -> DataFrame:
    """Add ``next_<column>`` and drop rows where it is null, such as each symbol's last row."""
    target_column = f"next_{column}"
    labelled = panel.withColumn(
        target_column, F.lead(column).over(rolling.series_window())
    )
    return labelled.filter(F.col(target_column).isNotNull())


def with_train_test_split(
    panel: DataFrame, test_start: dt.date = TEST_START
) -> DataFrame:
    """Add ``split``: 'train' for dates before ``test_start`` and 'test' on or after it."""
    date = F.col("date")
    split = F.when(date < test_start, "train").otherwise("test")
    return panel.filter(date.isNotNull()).withColumn("split", split)


def fill_and_label(panel: DataFrame, test_start: dt.date = TEST_START) -> DataFrame:
    """Forward-fill nulls, drop warm-up rows, and add ``next_close`` and ``split``."""
    filled = drop_null_rows(
        forward_fill(panel, PANEL_NUMERIC_COLUMNS), PANEL_NUMERIC_COLUMNS
    )
    return with_train_test_split(with_next_value_target(filled), test_start)


def column_mean(df: DataFrame, column: str) -> float | None:
    """Return the mean of a column, or None if it has no non-null values."""
    return df.agg(F.avg(column)).first()[0]


def impute(df: DataFrame, column: str, value: float | None = None) -> DataFrame:
    """Fill a column's nulls with ``value``, which defaults to the column mean."""
    fill_value = column_mean(df, column) if value is None else value
    return df.withColumn(column, F.coalesce(column, F.lit(fill_value)))


def clipped_return() -> Column:
    """Clip the daily return to +/- ``RETURN_LIMIT``, the plausible range for one trading day."""
    return clip("daily_return", -RETURN_LIMIT, RETURN_LIMIT)


def with_volatility_ratio(panel: DataFrame, price_column: str) -> DataFrame:
    """Add ``volatility_ratio``: volatility divided by ``price_column``, or null if that is 0."""
    return panel.withColumn(
        "volatility_ratio", F.try_divide("volatility_20", price_column)
    )


def with_momentum_and_calendar(
    panel: DataFrame, slope_tolerance: float = 0.0
) -> DataFrame:
    """Add the RSI change, the MACD histogram's trend direction and calendar features."""
    return panel.withColumns(
        {
            "rsi_14_change": rolling.first_difference(
                "rsi_14", rolling.series_window(), fill=0.0
            ),
            "trend_direction": trend_direction("macd_hist_slope", slope_tolerance),
            **calendar_features("date"),
        }
    )


def with_derived_features(panel: DataFrame) -> DataFrame:
    """Derive log, clipped, change, ratio, trend and calendar features from the unscaled panel.

    Null volatility ratios are mean-imputed, so ``panel`` is scanned twice and should be
    materialized.
    """
    with_ratio = impute(with_volatility_ratio(panel, "close"), "volatility_ratio")
    return with_momentum_and_calendar(with_ratio, FLAT_SLOPE_TOLERANCE).select(
        *KEY_COLUMNS,
        log_transform("volume").alias("log_volume"),
        log_transform("obv", absolute=True).alias("log_obv"),
        clipped_return().alias("return_clipped"),
        "rsi_14_change",
        "volatility_ratio",
        "trend_direction",
        *calendar_features("date"),
    )
