"""Walk-forward backtests for direct multi-step forecasting, with one model per horizon step."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from barloom.forecasters.base import Forecaster
from barloom.forecasters.scaled import ScaledModel, Scaler, sliding_windows
from barloom.operators.backtest import BacktestConfig
from barloom.operators.partitioning import repartition_by_keys
from barloom.operators.samples import select_complete_rows
from barloom.operators.series import to_float_matrix
from barloom.operators.symbol_models import run_with_error_capture, predict_unscaled
from barloom.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    SYMBOLS_SCHEMA,
    build_schema,
)

_FORECAST_SCHEMA = build_schema(
    origin=DATE,
    days_ahead=INT,
    date=DATE,
    fold=INT,
    n_train=LONG,
    actual=DOUBLE,
    predicted=DOUBLE,
)
HORIZON_RESULT_SCHEMA = build_schema(
    SYMBOLS_SCHEMA,
    **{field.name: ArrayType(field.dataType) for field in _FORECAST_SCHEMA},
    reason=STRING,
    error=STRING,
)


@dataclass(frozen=True)
class HorizonConfig(BacktestConfig):
    """Configuration for a backtest in which each window predicts the next ``horizon`` targets.

    A sample belongs to the test set if its last target falls in the test period. All of a symbol's
    folds run in a single task, so ``folds_per_task`` must be None.
    """

    horizon: int = 5

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.horizon < 1 or self.folds_per_task is not None:
            raise ValueError("horizon must be at least 1, and folds_per_task None")


def run_horizon_backtest(
    panel: DataFrame, forecaster: Forecaster, config: HorizonConfig
) -> DataFrame:
    """Backtest each symbol with complete rows, returning forecasts, a skip ``reason`` or ``error``.

    To avoid look-ahead bias, a fold's models and scaler use no rows after its first forecast
    origin, so the last training window ends a full horizon before that origin.
    """
    arrow_schema = to_arrow_schema(HORIZON_RESULT_SCHEMA)

    def backtest_symbol(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        row = run_with_error_capture(
            lambda: _backtest_series(series.sort_by("date"), forecaster, config),
            symbol=key[0].as_py(),
        )
        return pa.Table.from_pylist([row], arrow_schema)

    complete_rows = repartition_by_keys(
        select_complete_rows(panel, config.layout, config.train_start), "symbol"
    )
    return complete_rows.groupBy("symbol").applyInArrow(
        backtest_symbol, HORIZON_RESULT_SCHEMA
    )


def explode_forecasts(results: DataFrame) -> DataFrame:
    """Explode the forecast arrays into one row per symbol, ``origin`` and ``days_ahead``."""
    return results.select("symbol", F.inline(F.arrays_zip(*_FORECAST_SCHEMA.names)))


def _backtest_series(
    series: pa.Table, forecaster: Forecaster, config: HorizonConfig
) -> dict:
    layout, horizon = config.layout, config.horizon
    dates = series["date"].to_numpy()
    values = to_float_matrix(series, layout.features)
    test_start_idx = dates.searchsorted(np.datetime64(config.test_start))
    origins = np.arange(
        max(layout.look_back - 1, test_start_idx - horizon), len(dates) - horizon
    )
    if not len(origins):
        return {"reason": "no_test_samples"}
    fold_size = config.retrain_step or len(origins)
    folds = np.arange(len(origins)) // fold_size
    n_train = origins[::fold_size] - horizon - layout.look_back + 2
    if n_train[0] < 1:
        return {"reason": "no_train_samples"}

    predicted = np.empty((len(origins), horizon))
    for fold, first_origin in enumerate(origins[::fold_size]):
        scaler = Scaler.fitted_on(
            values[: 1 + (first_origin if config.rescale_each_fold else origins[0])]
        )
        scaled = scaler.scale(values)
        windows = sliding_windows(scaled, layout.look_back)
        test_windows = windows[origins[folds == fold] - layout.look_back + 1]
        for horizon_idx in range(horizon):
            targets = scaled[layout.look_back + horizon_idx :, layout.target_index]
            fit_result = forecaster.fit(
                windows[: n_train[fold]], targets[: n_train[fold]]
            )
            model = ScaledModel(scaler, fit_result)
            predicted[folds == fold, horizon_idx] = predict_unscaled(
                forecaster, model, test_windows, layout
            )

    sample_idx, horizon_idx = np.divmod(np.arange(predicted.size), horizon)
    target_rows = origins[sample_idx] + horizon_idx + 1
    return {
        "origin": dates[origins[sample_idx]].astype(np.int32),
        "days_ahead": (horizon_idx + 1).astype(np.int32),
        "date": dates[target_rows].astype(np.int32),
        "fold": folds[sample_idx].astype(np.int32),
        "n_train": n_train[folds[sample_idx]],
        "actual": values[target_rows, layout.target_index],
        "predicted": predicted.ravel(),
    }
