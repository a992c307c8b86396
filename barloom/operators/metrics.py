"""Evaluate predictions and compare tuning runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.scalar import is_finite
from barloom.operators.ranking import with_global_row_number
from barloom.operators.selection import max_row_per_key

METRICS = ("mse", "rmse", "mae", "r2")
PREDICTION_KEYS = ("run_id", "symbol", "target_date")
EXACT_RMSE_TOLERANCE = 1e-9


def error_aggregates() -> list[Column]:
    """Build MSE, RMSE, MAE and R2 aggregates of ``predicted`` vs. ``actual``, without rescaling.

    If all actuals are equal, R2 is 1 for an exact forecast and 0 otherwise.
    """
    error = F.col("predicted") - F.col("actual")
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    metric_exprs = (
        mse,
        F.sqrt(mse),
        F.avg(F.abs(error)),
        r2.otherwise((F.sqrt(mse) < EXACT_RMSE_TOLERANCE).cast("double")),
    )
    return [expr.alias(name) for name, expr in zip(METRICS, metric_exprs, strict=True)]


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = ("symbol",), count: str = "n_test"
) -> DataFrame:
    """Compute the prediction count, MSE, RMSE, MAE and R2 per group."""
    return predictions.groupBy(*by).agg(F.count("*").alias(count), *error_aggregates())


def backtest_metrics(
    predictions: DataFrame, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``regression_metrics`` for walk-forward predictions, plus fold count ``n_fits``."""
    count_aggs = (F.count("*").alias("n_test"), (F.max("fold") + 1).alias("n_fits"))
    return predictions.groupBy(*by).agg(*count_aggs, *error_aggregates())


def summarize_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Macro-average each metric over symbols. RMSE is the mean per-symbol RMSE, not pooled."""
    fit_count_aggs = (
        [F.sum("n_fits").alias("n_fits")] if "n_fits" in metrics.columns else []
    )
    mean_aggs = [F.avg(name).alias(name) for name in METRICS]
    return metrics.groupBy(*by).agg(
        F.count("*").alias("n_symbols"), *fit_count_aggs, *mean_aggs
    )


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest finite prediction per run, symbol and day, taking the largest on ties."""
    finite_predictions = prediction_log.filter(is_finite("predicted"))
    return max_row_per_key(
        finite_predictions, PREDICTION_KEYS, ("logged_at", "predicted")
    )


def with_actuals(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Join the close on ``target_date`` as ``actual``, dropping predictions without one.

    Also adds the ``naive`` baseline, the previous non-null close in ``bars``. Spark prunes this
    column if it is unused.
    """
    closes = bars.filter(F.col("close").isNotNull()).select(
        "symbol",
        F.col("date").alias("target_date"),
        F.col("close").alias("actual"),
        F.lag("close").over(rolling.series_window()).alias("naive"),
    )
    return predictions.join(closes, ["symbol", "target_date"])


def model_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run with its mean metrics and RMSE rank (``place``). Unscored runs rank last."""
    summary = summarize_metrics(metrics, by=["run_id"])
    leaderboard = (
        runs.drop("features").join(summary, "run_id", "left").fillna(0, "n_symbols")
    )
    ranked = with_global_row_number(leaderboard, [F.asc_nulls_last("rmse"), "run_id"])
    return ranked.withColumn("place", F.col("place").cast("int"))


def best_run_per_symbol(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each symbol's lowest-RMSE run, along with the RMSE of the previous-close baseline.

    RMSE is compared to nine decimals, and ties are broken by the smallest ``run_id``.
    """

    def rmse(forecast_col: str) -> Column:
        return F.sqrt(F.avg((F.col(forecast_col) - F.col("actual")) ** 2))

    run_metrics = (
        predictions.filter(F.col("naive").isNotNull())
        .groupBy("symbol", "run_id")
        .agg(
            F.count("*").alias("n"),
            rmse("predicted").alias("rmse"),
            rmse("naive").alias("naive_rmse"),
        )
    )
    metric_cols = ("n", "rmse", "naive_rmse")
    best = F.min_by(
        F.struct("run_id", *metric_cols), F.struct(F.round("rmse", 9), "run_id")
    )
    best_runs = (
        run_metrics.groupBy("symbol").agg(best.alias("best")).select("symbol", "best.*")
    )
    with_model_type = best_runs.join(
        runs.select("run_id", "model_type"), "run_id", "left"
    )
    return with_model_type.select("symbol", "run_id", "model_type", *metric_cols)
