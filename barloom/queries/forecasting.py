"""Queries for sample generation, backtesting and model training."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import NoDataError
from barloom.forecasters.linear import MiniBatchLinear, Ridge
from barloom.operators import baseline, samples, symbol_models
from barloom.operators.backtest import BacktestConfig, backtest
from barloom.operators.features import TEST_START
from barloom.operators.metrics import METRICS, backtest_metrics, summarize_metrics
from barloom.operators.samples import (
    BAR_WINDOW_LAYOUT,
    VALIDATION_FRACTION,
    WindowLayout,
)
from barloom.operators.smoothing import MACD_COLUMNS
from barloom.plans import backtests, pooled, training
from barloom.plans.failures import write_with_failures
from barloom.queries import inputs, sql
from barloom.schemas import (
    OHLCV_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    KEY_COLUMNS,
    MODEL_FEATURES,
    SYMBOLS_SCHEMA,
    build_schema,
)
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import create_local_table, materialize, write_table

RETRAIN_STEPS = (200, 100, 50, 25)

# MACD is non-null wherever the moving average is, so the complete-row check can skip its columns.
_NULLABLE_FEATURES = tuple(name for name in MODEL_FEATURES if name not in MACD_COLUMNS)
_PLANNING = BacktestConfig(WindowLayout(_NULLABLE_FEATURES))

_BAR_BACKTEST = BacktestConfig(layout=BAR_WINDOW_LAYOUT)
_PREDICTIONS = build_schema(SYMBOLS_SCHEMA, date=DATE, actual=DOUBLE, predicted=DOUBLE)


def make_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding 60-day input windows with next-day targets for each symbol."""
    return samples.make_sequences(
        samples.select_complete_rows(
            inputs.load_bars(spark, data_dir), BAR_WINDOW_LAYOUT
        )
    )


_PREDECESSORS = (
    "(PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)"
)

MAKE_SEQUENCES_SQL = f"""
{sql.WITH_BARS}
SELECT symbol, date, min(date) OVER w AS window_start, max(date) OVER w AS window_end,
    list([{sql.BAR_COLUMNS}::DOUBLE]) OVER w AS x, [close] AS y
FROM bars WHERE COLUMNS(*) IS NOT NULL WINDOW w AS {_PREDECESSORS} QUALIFY len(x) = 60
"""


def flat_split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 300-element input vectors with a chronological train/validation/test split."""
    store_path = inputs.path(data_dir, "bar_store")
    split_df = materialize(training.split_bars(spark, store_path, VALIDATION_FRACTION))
    pooled.save_window_scalers(split_df, new_temp_path(spark, "window-scalers"))
    return samples.build_flat_samples(split_df, BAR_WINDOW_LAYOUT).drop("actual")


_FITTED = "{0}) FILTER (i <= 60 + t) OVER (PARTITION BY symbol)"
_SCALED = (
    f"({{0}} - min({_FITTED}) / coalesce(nullif(max({_FITTED} - min({_FITTED}, 0), 1)"
)

FLAT_SPLIT_SAMPLES_SQL = f"""
{sql.WITH_BARS},
counted AS (
    SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} AS i,
        (count(*) OVER (PARTITION BY symbol) - 60) * 8 // 10 AS m, m * 9 // 10 AS t
    FROM bars WHERE COLUMNS(*) IS NOT NULL
),
scaled AS (SELECT *, [{sql.format_each(_SCALED, OHLCV_COLUMNS)}] AS bar FROM counted)
SELECT symbol, date,
    CASE WHEN i <= 60 + t THEN 'train' WHEN i <= 60 + m THEN 'validation' ELSE 'test' END AS split,
    flatten(list(bar) OVER {_PREDECESSORS}) AS inputs, bar[4] AS target
FROM scaled QUALIFY i > 60
"""


def eligible_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored symbol's backtest eligibility, with the reason if it is ineligible."""
    store_df = inputs.load_table(spark, data_dir, "bar_store")
    return _PLANNING.eligibility(
        store_df, inputs.load_panel(spark, data_dir, _NULLABLE_FEATURES)
    )


ELIGIBLE_SYMBOLS_SQL = f"""
{sql.WITH_PANEL_SAMPLES}
SELECT symbol, count(date) AS complete_rows, count(*) FILTER (is_train) AS n_train,
    count(*) FILTER (is_test) AS n_test, n_train > 0 AND n_test > 0 AS eligible,
    CASE WHEN complete_rows = 0 THEN 'no_complete_rows' WHEN n_test = 0 THEN 'no_test_samples'
        WHEN n_train = 0 THEN 'no_train_samples' END AS reason
FROM (SELECT DISTINCT symbol FROM store) LEFT JOIN complete USING (symbol) GROUP BY symbol
"""


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's expanding training windows and 200-day test folds."""
    panel = inputs.load_panel(spark, data_dir, _NULLABLE_FEATURES)
    return samples.walk_forward_folds(_PLANNING.split_rows(panel))


WALK_FORWARD_FOLDS_SQL = f"""
{sql.WITH_PANEL_SAMPLES},
folds AS (
    SELECT symbol, fold, count(*) AS n_test, min(date) AS test_start, max(date) AS test_end
    FROM (
        SELECT *, ((row_number() OVER {sql.SYMBOL_WINDOW} - 1) // 200)::INT AS fold
        FROM complete WHERE is_test
    ) GROUP BY ALL
)
SELECT symbol, fold, count(*) AS n_train, min(date) AS train_start, max(date) AS train_end,
    n_test, test_start, test_end
FROM folds JOIN complete USING (symbol) WHERE is_sample AND date < test_start
GROUP BY ALL HAVING bool_or(is_train)
"""


def holdout_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's lag-1 linear baseline on data through 2020 and score it on later data."""
    return baseline.evaluate_linear_holdout(
        baseline.build_lag_samples(inputs.load_bars(spark, data_dir))
    )


_WITH_LAG_SAMPLES = f"""{sql.WITH_BARS},
samples AS MATERIALIZED (
    SELECT symbol, date, lag(close) OVER {sql.SYMBOL_WINDOW} AS previous, close AS actual
    FROM bars WHERE date >= '2001-01-01' AND close IS NOT NULL QUALIFY previous IS NOT NULL
)"""
_LINE = """if(min(previous) = max(previous), 0, regr_slope(actual, previous)) AS slope,
    avg(actual) - slope * avg(previous) AS intercept"""

HOLDOUT_LAG1_SQL = f"""
{_WITH_LAG_SAMPLES},
lines AS (
    SELECT symbol, count(*) AS n_train, {_LINE} FROM samples WHERE date < '2021-01-01'
    GROUP BY symbol
)
SELECT symbol, n_train, count(*) AS n_test, slope, intercept, {sql.ERROR_METRIC_EXPRS}
FROM (SELECT *, slope * previous + intercept AS predicted FROM samples JOIN lines USING (symbol))
WHERE date >= '2021-01-01' GROUP BY symbol, n_train, slope, intercept
"""


def walk_forward_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions from an expanding window, refitting every 200 test samples."""
    lag_samples = baseline.build_lag_samples(inputs.load_bars(spark, data_dir))
    return baseline.backtest_linear_models(lag_samples).drop("retrain_step")


_WITH_LINE_BACKTESTS = f"""{_WITH_LAG_SAMPLES},
retrain_steps AS (SELECT unnest({list(RETRAIN_STEPS)}) AS retrain_step),
tests AS (
    SELECT *, (test_no // retrain_step)::INT AS fold FROM retrain_steps, (
        SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} - 1 AS test_no FROM samples
        WHERE date >= '2021-01-01'
            AND symbol IN (SELECT symbol FROM samples WHERE date < '2021-01-01')
    )
),
lines AS (
    SELECT symbol, retrain_step, fold, count(*) AS n_train, {_LINE}
    FROM (SELECT symbol, retrain_step, fold, min(date) AS first_test FROM tests GROUP BY ALL)
    JOIN samples USING (symbol) WHERE date < first_test GROUP BY symbol, retrain_step, fold
),
backtests AS (
    SELECT *, slope * previous + intercept AS predicted
    FROM tests JOIN lines USING (symbol, retrain_step, fold)
)"""

WALK_FORWARD_LAG1_SQL = f"""
{_WITH_LINE_BACKTESTS}
SELECT symbol, date, fold, n_train, actual, predicted FROM backtests WHERE retrain_step = 200
"""


def retrain_step_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's error metrics by retraining interval, averaged over symbols."""
    lag_samples = baseline.build_lag_samples(inputs.load_bars(spark, data_dir))
    predictions = baseline.backtest_linear_models(lag_samples, RETRAIN_STEPS)
    metrics = write_table(
        backtest_metrics(predictions, by=["retrain_step", "symbol"]),
        new_temp_path(spark, "steps"),
    )
    steps_df = create_local_table(
        spark, zip(RETRAIN_STEPS), build_schema(retrain_step=INT)
    )
    summary = steps_df.join(
        summarize_metrics(metrics, by=["retrain_step"]), "retrain_step", "left"
    )
    return summary.fillna(0, ["n_symbols", "n_fits"])


RETRAIN_STEP_SWEEP_SQL = f"""
{_WITH_LINE_BACKTESTS}
SELECT retrain_step, count(symbol) AS n_symbols, coalesce(sum(folds), 0)::BIGINT AS n_fits,
    {sql.MEAN_ERROR_METRIC_EXPRS}
FROM retrain_steps LEFT JOIN (
    SELECT retrain_step, symbol, count(DISTINCT fold) AS folds, {sql.ERROR_METRIC_EXPRS}
    FROM backtests GROUP BY retrain_step, symbol
) USING (retrain_step)
GROUP BY retrain_step
"""


def refresh_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store of baseline models fitted through 2020, then refit symbols with newer data."""
    store_path = inputs.path(data_dir, "bar_store")
    models_path = new_temp_path(spark, "line-models")
    training.refresh_model_store(
        spark, store_path, models_path, fit_round=1, before=TEST_START
    )
    models = training.refresh_model_store(spark, store_path, models_path, fit_round=2)
    return models.select("symbol", "fit_round", *baseline.LINEAR_MODEL_SCHEMA.names[1:])


REFRESH_MODEL_STORE_SQL = f"""
{_WITH_LAG_SAMPLES}
SELECT symbol, if(max(date) < '2021-01-01', 1, 2) AS fit_round, count(*) AS n_train,
    max(date) AS trained_through, min(least(previous, actual)) AS close_min,
    max(greatest(previous, actual)) AS close_max, {_LINE}
FROM samples GROUP BY symbol
"""


def walk_forward_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ridge regression on 60-day windows per symbol, refitting every 200 test samples."""
    fits = backtest(
        inputs.load_bars(spark, data_dir), Ridge(penalty=1.0), _BAR_BACKTEST
    )
    fits = write_with_failures(fits, new_temp_path(spark, "ridge-fits"))
    return symbol_models.explode_predictions(fits, "fold", "n_train")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch loss of a small linear model for each symbol and walk-forward fold."""
    config = replace(
        _BAR_BACKTEST, layout=WindowLayout(("close",)), rescale_each_fold=True
    )
    fits = backtest(inputs.load_bars(spark, data_dir), MiniBatchLinear(), config)
    output_dir = new_temp_path(spark, "training-history")
    fits = write_with_failures(fits, f"{output_dir}/fits")
    return write_table(
        symbol_models.training_history(fits, "symbol", "fold"), f"{output_dir}/losses"
    )


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's per-epoch training and validation loss over 50 epochs."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "validation-history")
    return training.validation_history(spark, store_path, output_dir)["losses"]


def multi_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's next five closes, retraining every 200 test samples."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    output_dir = new_temp_path(spark, "multi-day")
    return backtests.multi_day_forecast(spark, panel_path, output_dir)["predictions"]


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the indicator panel, retraining each symbol's model every 200 test samples."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    output_dir = new_temp_path(spark, "walk-forward")
    return backtests.walk_forward_forecast(spark, panel_path, output_dir)["predictions"]


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the indicator panel with one model per symbol, fitted on data through 2020."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    output_dir = new_temp_path(spark, "holdout")
    return backtests.holdout_forecast(spark, panel_path, output_dir)[
        "predictions"
    ].drop("fold")


def walk_forward_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's attention weights per feature and time step with its backtest metrics."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    output_dir = new_temp_path(spark, "attention")
    tables = backtests.walk_forward_attention(spark, panel_path, output_dir)
    metrics = tables["metrics"].select("symbol", "n_test", "n_fits", *METRICS)
    return tables["attention"].join(metrics, "symbol")


def hyperparameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparable per-symbol backtest metrics for five hyperparameter sets."""
    panel_path = inputs.write_temp_panel(spark, data_dir)
    output_dir = new_temp_path(spark, "sweep")
    results = backtests.hyperparameter_sweep(spark, panel_path, output_dir)["results"]
    return results.select(
        "hyperparam_set", "symbol", "retrain_step", "n_test", "n_fits", *METRICS
    )


def train_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload per-symbol models, then return validation and test predictions."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "symbol-models")
    training.train_symbol_models(spark, store_path, output_dir)
    return training.evaluate_symbol_models(spark, store_path, output_dir)["predictions"]


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from one saved random forest per symbol."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "forests")
    return training.forest_forecast(spark, store_path, output_dir)["predictions"].drop(
        "split"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 300 lagged OHLCV features by their importance in the per-symbol random forests."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "forests")
    return training.train_forests(spark, store_path, output_dir)["importance"]


def pooled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a single random forest trained on the windows of all symbols."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "pooled-forest")
    try:
        predictions = pooled.pooled_forest_forecast(spark, store_path, output_dir)[
            "predictions"
        ]
    except NoDataError as error:
        logging.getLogger(__name__).error("No forest was trained: %s", error)
        return create_local_table(spark, [], _PREDICTIONS)
    return predictions.select(*KEY_COLUMNS, "actual", "predicted")


def pooled_linear_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one linear model on all symbols for 50 epochs; return training and validation loss."""
    store_path = inputs.path(data_dir, "bar_store")
    output_dir = new_temp_path(spark, "pooled-linear")
    return pooled.pooled_linear_training(spark, store_path, output_dir).drop("weights")
