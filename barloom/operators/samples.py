"""Build samples, train/test splits and walk-forward folds.

A sample is a row with ``look_back`` preceding rows for its symbol. The split functions only label
rows: windows are 60 times the input size, so they are built last or inside the training task.
"""

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.scalar import double_array, floor_fraction
from barloom.operators.features import TEST_START
from barloom.operators.scaling import scaled_by_extremes, symbol_extremes
from barloom.operators.selection import distinct_symbols, drop_null_rows, filter_period
from barloom.schemas import (
    OHLCV_COLUMNS,
    INT,
    KEY_COLUMNS,
    MODEL_FEATURES,
    STRING,
    build_schema,
)
from barloom.sources.tables import create_local_table

TRAIN_START = dt.date(2001, 1, 1)
RETRAIN_STEP = 200
TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.1

INPUT_NAMES_SCHEMA = build_schema(position=INT, feature=STRING, field=STRING, lag=INT)


@dataclass(frozen=True)
class WindowLayout:
    """Model input layout: ``look_back`` rows of ``features`` predict the next row's ``target``."""

    features: tuple[str, ...] = OHLCV_COLUMNS
    target: str = "close"
    look_back: int = 60

    def __post_init__(self) -> None:
        if self.target not in self.features:
            raise ValueError(f"The target {self.target!r} must be one of the features")
        if self.look_back < 1:
            raise ValueError(f"look_back must be at least 1, got {self.look_back}")

    @property
    def target_index(self) -> int:
        return self.features.index(self.target)


BAR_WINDOW_LAYOUT = WindowLayout(OHLCV_COLUMNS)
PANEL_WINDOW_LAYOUT = WindowLayout(MODEL_FEATURES)


def select_complete_rows(
    panel: DataFrame, layout: WindowLayout, start: dt.date | None = None
) -> DataFrame:
    """Select the key and feature columns from ``start`` onward, dropping rows with nulls."""
    return drop_null_rows(
        filter_period(panel, start).select(*KEY_COLUMNS, *layout.features)
    )


def split_by_sample_date(
    df: DataFrame, look_back: int, test_start: dt.date = TEST_START
) -> DataFrame:
    """Split samples by date, keeping only symbols that have both train and test samples.

    Adds ``split`` ('train', 'test', or 'lead_in' for rows with too little history to be a sample)
    and ``test_no``, the 0-based index of each test sample within its symbol.
    """
    window = rolling.series_window()
    is_before_test = F.col("date") < test_start
    with_counts = df.withColumns(
        {
            "row_no": F.row_number().over(window),
            "n_early": F.count_if(is_before_test).over(
                rolling.unbounded_window(window)
            ),
            "n_late": F.count_if(~is_before_test).over(
                rolling.unbounded_window(window)
            ),
        }
    )
    row_no = F.col("row_no")
    n_before_test = F.col("n_early")
    split = (
        F.when(row_no <= look_back, "lead_in")
        .when(is_before_test, "train")
        .otherwise("test")
    )
    test_no = F.when(~is_before_test, row_no - n_before_test - 1)
    eligible_df = with_counts.filter(
        (n_before_test > look_back) & (F.col("n_late") > 0)
    )
    return eligible_df.select(
        *df.columns, split.alias("split"), test_no.alias("test_no")
    )


def split_by_ratio(
    df: DataFrame,
    look_back: int,
    train: float = TRAIN_FRACTION,
    validation: float = 0.0,
) -> DataFrame:
    """Add a ``split`` column that divides each symbol's samples chronologically by ratio.

    The first ``train`` fraction is used for training, of which the last ``validation`` fraction is
    held out as 'validation'. The rest are 'test'. Rows that are not samples are 'lead_in'.
    """
    window = rolling.series_window()
    with_counts = df.withColumns(
        {
            "sample_no": F.row_number().over(window) - look_back,
            "n_samples": F.count("*").over(rolling.unbounded_window(window))
            - look_back,
        }
    )
    sample_no = F.col("sample_no")
    n_train_val = floor_fraction("n_samples", train)
    split = (
        F.when(sample_no <= 0, "lead_in")
        .when(
            sample_no <= floor_fraction(n_train_val, 1 - Decimal(str(validation))),
            "train",
        )
        .when(sample_no <= n_train_val, "validation")
        .otherwise("test")
    )
    return with_counts.select(*df.columns, split.alias("split"))


def is_training_row() -> Column:
    """Return a predicate matching rows that are an input or the target of a training sample."""
    return F.col("split").isin("lead_in", "train")


def fold_index_expr(retrain_step: int | Column | None) -> Column:
    """Return the fold index of test rows, or null for other rows. With no step, the fold is 0."""
    test_no = F.col("test_no")
    return (
        test_no * 0 if retrain_step is None else F.floor(test_no / retrain_step)
    ).cast("int")


def walk_forward_folds(
    split_df: DataFrame, retrain_step: int = RETRAIN_STEP
) -> DataFrame:
    """Return the size and date range of the test and expanding train sets per symbol and fold."""
    samples = split_df.filter(F.col("split") != "lead_in")
    fold_stats = samples.groupBy(
        "symbol", fold_index_expr(retrain_step).alias("fold")
    ).agg(
        F.count("*").alias("n_test"),
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
    )
    # The initial training samples form their own group, with a null fold that sorts first.
    preceding_folds = rolling.preceding_window(rolling.series_window(time="fold"))
    folds = fold_stats.select(
        "symbol",
        "fold",
        F.sum("n_test").over(preceding_folds).alias("n_train"),
        F.min("test_start").over(preceding_folds).alias("train_start"),
        F.max("test_end").over(preceding_folds).alias("train_end"),
        "n_test",
        "test_start",
        "test_end",
    )
    return folds.filter(F.col("fold").isNotNull())


def check_symbol_eligibility(
    universe: DataFrame,
    complete_df: DataFrame,
    look_back: int,
    test_start: dt.date = TEST_START,
) -> DataFrame:
    """Count each universe symbol's samples in ``complete_df``, with a ``reason`` if ineligible."""
    n_rows = F.count("*")
    n_before_test = F.count_if(F.col("date") < test_start)
    counts = complete_df.groupBy("symbol").agg(
        n_rows.alias("complete_rows"),
        F.greatest(n_before_test - look_back, F.lit(0)).alias("n_train"),
        F.greatest(F.least(n_rows - n_before_test, n_rows - look_back), F.lit(0)).alias(
            "n_test"
        ),
    )
    reason = (
        F.when(F.col("complete_rows") == 0, "no_complete_rows")
        .when(F.col("n_test") == 0, "no_test_samples")
        .when(F.col("n_train") == 0, "no_train_samples")
    )
    with_counts = distinct_symbols(universe).join(counts, "symbol", "left").fillna(0)
    return with_counts.withColumns({"eligible": reason.isNull(), "reason": reason})


def make_sequences(
    df: DataFrame, layout: WindowLayout = BAR_WINDOW_LAYOUT, horizon: int = 1
) -> DataFrame:
    """Build one row per sample with input window ``x`` (oldest first) and ``horizon`` targets ``y``.

    Each sample is dated by its last target. ``df`` must not contain null features.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    window = rolling.series_window()
    input_window = window.rowsBetween(-layout.look_back, -1)
    target_window = window.rowsBetween(0, horizon - 1)
    sequences = df.select(
        "symbol",
        F.lead("date", horizon - 1).over(window).alias("date"),
        F.lag("date", layout.look_back).over(window).alias("window_start"),
        F.lag("date").over(window).alias("window_end"),
        F.collect_list(double_array(layout.features)).over(input_window).alias("x"),
        F.collect_list(F.col(layout.target).cast("double"))
        .over(target_window)
        .alias("y"),
    )
    return drop_null_rows(sequences, ("date", "window_start"))


def build_flat_samples(
    split_df: DataFrame,
    layout: WindowLayout = BAR_WINDOW_LAYOUT,
    tests_only: bool = False,
) -> DataFrame:
    """Build one row per sample with its scaled window flattened into ``inputs``, oldest first.

    Each symbol is min-max scaled using its training rows. ``target`` is scaled; ``actual`` is not.
    With ``tests_only``, rows before the test samples' lookback are dropped before windowing.
    """
    window = rolling.series_window()
    scaled = min_max_scale_by_symbol(
        split_df.withColumn("actual", F.col(layout.target)), layout
    )
    is_selected = (
        F.col("split") == "test" if tests_only else F.col("split") != "lead_in"
    )
    if tests_only:
        is_needed = F.lead(is_selected, layout.look_back, True).over(window)
        scaled = scaled.withColumn("needed", is_needed).filter("needed")
    input_sequence = F.collect_list(double_array(layout.features)).over(
        window.rowsBetween(-layout.look_back, -1)
    )
    samples = scaled.select(
        *KEY_COLUMNS,
        "split",
        F.flatten(input_sequence).alias("inputs"),
        F.col(layout.target).alias("target"),
        "actual",
    )
    return samples.filter(is_selected)


def min_max_scale_by_symbol(split_df: DataFrame, layout: WindowLayout) -> DataFrame:
    """Min-max scale each symbol's features using its training rows. A window avoids a join."""
    symbol_window = rolling.unbounded_window(rolling.series_window())
    min_max_aggs = symbol_extremes(layout.features, where=is_training_row())
    return (
        split_df.withColumns(
            {name: agg.over(symbol_window) for name, agg in min_max_aggs.items()}
        )
        .withColumns(scaled_by_extremes(layout.features))
        .select(split_df.columns)
    )


def build_input_names(
    spark: SparkSession, layout: WindowLayout = BAR_WINDOW_LAYOUT
) -> DataFrame:
    """Map each ``position`` in a flattened window to ``<field>_t-<lag>``. Lag 0 is the latest."""
    field_lags = [
        (field, lag)
        for lag in reversed(range(layout.look_back))
        for field in layout.features
    ]
    name_rows = [
        (index, f"{field}_t-{lag}", field, lag)
        for index, (field, lag) in enumerate(field_lags)
    ]
    return create_local_table(spark, name_rows, INPUT_NAMES_SCHEMA)
