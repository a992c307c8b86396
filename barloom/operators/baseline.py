"""The baseline forecaster: a least-squares line from yesterday's close to today's, in pure SQL."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.operators.features import TEST_START
from barloom.operators.metrics import METRICS, regression_metrics
from barloom.operators.samples import (
    RETRAIN_STEP,
    TRAIN_START,
    WindowLayout,
    select_complete_rows,
    fold_index_expr,
    split_by_sample_date,
)
from barloom.schemas import (
    DATE,
    DOUBLE,
    KEY_COLUMNS,
    LONG,
    SYMBOLS_SCHEMA,
    build_schema,
)

LINEAR_MODEL_SCHEMA = build_schema(
    SYMBOLS_SCHEMA,
    n_train=LONG,
    trained_through=DATE,
    close_min=DOUBLE,
    close_max=DOUBLE,
    slope=DOUBLE,
    intercept=DOUBLE,
)


def build_lag_samples(
    bars: DataFrame, start: dt.date | None = TRAIN_START
) -> DataFrame:
    """Every close as ``actual``, with the symbol's ``previous`` one. Null closes are skipped."""
    closes = select_complete_rows(bars, WindowLayout(("close",), look_back=1), start)
    previous = F.lag("close").over(rolling.series_window()).alias("previous")
    samples = closes.select(*KEY_COLUMNS, previous, F.col("close").alias("actual"))
    return samples.filter(F.col("previous").isNotNull())


def _linear_fit_columns(
    evaluate: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    """Count, slope and intercept. Inputs that are all equal give a flat line at the mean."""
    varies = evaluate(F.min("previous")) < evaluate(F.max("previous"))
    slope = F.when(varies, evaluate(F.regr_slope("actual", "previous"))).otherwise(0.0)
    intercept = evaluate(F.avg("actual")) - slope * evaluate(F.avg("previous"))
    n_train = evaluate(F.count("*"))
    return [
        n_train.alias("n_train"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    ]


def _prediction_column() -> Column:
    return (F.col("slope") * F.col("previous") + F.col("intercept")).alias("predicted")


def _checksum_aggregate() -> Column:
    return F.bit_xor(F.xxhash64("date", "previous", "actual")).alias("checksum")


def fit_linear_models(samples: DataFrame) -> DataFrame:
    """One line per symbol, with the price range, last date and ``checksum`` of its samples."""
    fitted = samples.groupBy("symbol").agg(
        *_linear_fit_columns(),
        F.max("date").alias("trained_through"),
        F.min(F.least("previous", "actual")).alias("close_min"),
        F.max(F.greatest("previous", "actual")).alias("close_max"),
        _checksum_aggregate(),
    )
    return fitted.select(*LINEAR_MODEL_SCHEMA.names, "checksum")


def refit_stale_models(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Fresh lines for just those symbols whose samples are not the ones their model has seen."""
    current = samples.groupBy("symbol").agg(
        F.count("*").alias("n_train"),
        F.max("date").alias("trained_through"),
        _checksum_aggregate(),
    )
    stale = current.join(models, current.columns, "left_anti")
    return fit_linear_models(samples.join(stale, "symbol", "left_semi"))


def _fit_expanding_models(samples: DataFrame, test_start: dt.date) -> DataFrame:
    """Each test with the line through all samples before it, from one running aggregate."""
    earlier = rolling.preceding_window(rolling.series_window())
    numbered = split_by_sample_date(samples, 0, test_start)
    running = numbered.select(
        "*", *_linear_fit_columns(lambda aggregate: aggregate.over(earlier))
    )
    return running.filter(F.col("split") == "test")


def _freeze_models_per_fold(tests: DataFrame, *fold_keys: str) -> DataFrame:
    fold = rolling.cumulative_window(
        Window.partitionBy("symbol", *fold_keys).orderBy("date")
    )
    fitted = ("n_train", "slope", "intercept")
    return tests.withColumns({name: F.first(name).over(fold) for name in fitted})


def evaluate_linear_holdout(
    samples: DataFrame, test_start: dt.date = TEST_START
) -> DataFrame:
    """Per symbol, the line through its samples before ``test_start`` and its errors afterwards."""
    tests = _freeze_models_per_fold(_fit_expanding_models(samples, test_start))
    line = ("symbol", "n_train", "slope", "intercept")
    metrics = regression_metrics(tests.select("*", _prediction_column()), by=line)
    return metrics.select("symbol", "n_train", "n_test", "slope", "intercept", *METRICS)


def backtest_linear_models(
    samples: DataFrame,
    retrain_steps: Sequence[int] = (RETRAIN_STEP,),
    test_start: dt.date = TEST_START,
) -> DataFrame:
    """One prediction per ``retrain_step`` and test, from the line fitted when its fold began.

    History is read once, however many folds and steps there are.
    """
    tests = (
        _fit_expanding_models(samples, test_start)
        .withColumn("retrain_step", F.explode(F.lit(list(retrain_steps))))
        .withColumn("fold", fold_index_expr(F.col("retrain_step")))
    )
    held = _freeze_models_per_fold(tests, "retrain_step", "fold")
    return held.select(
        "retrain_step", *KEY_COLUMNS, "fold", "n_train", "actual", _prediction_column()
    )
