"""Train and evaluate one model per symbol.

Input rows are shuffled once, by symbol; sliding windows are only created as views inside each task.
A symbol that fails gets a row with the cause in ``error`` and does not affect other symbols.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from barloom.forecasters.base import Ensemble, Forecaster, Predictor, mean_squared_error
from barloom.forecasters.scaled import ScaledModel, Scaler, sliding_windows
from barloom.functions import rolling
from barloom.functions.scalar import name_at
from barloom.operators.attribution import aggregate_tensor_cells
from barloom.operators.partitioning import repartition_by_keys
from barloom.operators.samples import WindowLayout, is_training_row
from barloom.operators.series import format_error, to_float_matrix
from barloom.schemas import (
    DATE,
    DOUBLE,
    KEY_COLUMNS,
    LONG,
    MATRIX,
    STRING,
    SYMBOLS_SCHEMA,
    VECTOR,
    build_schema,
)

MODEL_STATE = build_schema(
    n_train=LONG,
    scale_min=VECTOR,
    scale_max=VECTOR,
    weights=MapType(STRING, VECTOR),
    losses=VECTOR,
    payload=BinaryType(),
)

# ``scope`` is 'all' for the mean over all test windows and 'last' for the latest window only.
_TENSOR = build_schema(kind=STRING, scope=STRING, cells=MATRIX)
OUTCOMES = build_schema(
    date=ArrayType(DATE),
    split=ArrayType(STRING),
    actual=VECTOR,
    predicted=VECTOR,
    tensors=ArrayType(_TENSOR),
)

MODELS = build_schema(SYMBOLS_SCHEMA, MODEL_STATE, error=STRING)
VALIDATED_MODELS = build_schema(
    MODELS, n_validation=LONG, train_loss=VECTOR, validation_loss=VECTOR
)
EVALUATIONS = build_schema(SYMBOLS_SCHEMA, OUTCOMES, error=STRING)
_NEXT_VALUES = build_schema(SYMBOLS_SCHEMA, predicted=DOUBLE, error=STRING)

# Ensemble training is split into ceil(training rows / ROWS_PER_PART) parts per symbol.
ROWS_PER_PART = 500


def run_with_error_capture(func: Callable[[], dict], **keys) -> dict:
    """Return ``keys`` merged with the result of ``func``, or with an ``error`` field if it raises."""
    try:
        return keys | func()
    except Exception as error:
        return keys | {"error": format_error(error)}


def train(
    forecaster: Forecaster, scaler: Scaler, rows: np.ndarray, layout: WindowLayout
) -> ScaledModel:
    """Fit a model on all sliding-window samples built from consecutive rows."""
    return ScaledModel(
        scaler, forecaster.fit(*_build_samples(scaler.scale(rows), layout))
    )


def _build_samples(
    scaled_rows: np.ndarray, layout: WindowLayout
) -> tuple[np.ndarray, np.ndarray]:
    windows = sliding_windows(scaled_rows[:-1], layout.look_back)
    return windows, scaled_rows[layout.look_back :, layout.target_index]


def predict_unscaled(
    predictor: Predictor, model: ScaledModel, windows: np.ndarray, layout: WindowLayout
) -> np.ndarray:
    """Predict from scaled windows and inverse-transform to the target's original units."""
    predicted = model.scaler.restore(
        predictor.predict(model.fit, windows), layout.target_index
    )
    if predicted.shape != (len(windows),) or not np.isfinite(predicted).all():
        raise ValueError("the model must give one finite prediction per window")
    return predicted


def evaluate_samples(
    predictor: Predictor,
    model: ScaledModel,
    rows: pa.Table,
    layout: WindowLayout,
    scopes: tuple[str, ...],
) -> dict:
    """Return the ``OUTCOMES`` fields for all samples built from consecutive rows.

    Each prediction is one step ahead and uses the actual preceding values.
    """
    values = to_float_matrix(rows, layout.features)
    samples = rows.slice(layout.look_back)
    windows = sliding_windows(model.scaler.scale(values[:-1]), layout.look_back)
    splits = samples["split"].to_pylist()
    windows_by_scope = {"all": windows[splits.index("test") :], "last": windows[-1:]}
    return {
        "date": samples["date"].cast(pa.int32()).to_numpy(),
        "split": splits,
        "actual": values[layout.look_back :, layout.target_index],
        "predicted": predict_unscaled(predictor, model, windows, layout),
        "tensors": [
            {"kind": kind, "scope": scope, "cells": list(np.asarray(cells, np.float64))}
            for scope in scopes
            for kind, cells in predictor.explain(
                model.fit, windows_by_scope[scope]
            ).items()
        ],
    }


def fit_models(
    split_df: DataFrame, forecaster: Forecaster, layout: WindowLayout
) -> DataFrame:
    """Fit a model for each symbol with training samples, returning ``VALIDATED_MODELS`` rows.

    The model and scaler are fitted on the training samples only. After each epoch, the mean squared
    error in scaled units is recorded for the training samples and any validation samples. Ensembles
    have no epochs and are trained in parts instead.
    """
    if isinstance(forecaster, Ensemble):
        return _fit_ensembles(split_df.where(is_training_row()), forecaster, layout)
    schema = to_arrow_schema(VALIDATED_MODELS)

    def fit_symbol(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        rows = to_float_matrix(series.sort_by("date"), layout.features)
        if not (n_train := series["split"].to_pylist().count("train")):
            return schema.empty_table()
        row = run_with_error_capture(
            lambda: _train_with_validation(forecaster, rows, n_train, layout),
            symbol=key[0].as_py(),
            n_train=n_train,
        )
        return pa.Table.from_pylist([row], schema)

    train_val_df = split_df.where(F.col("split") != "test").select(
        *KEY_COLUMNS, "split", *layout.features
    )
    return train_val_df.groupBy("symbol").applyInArrow(fit_symbol, VALIDATED_MODELS)


def _train_with_validation(
    forecaster: Forecaster, rows: np.ndarray, n_train: int, layout: WindowLayout
) -> dict:
    scaler = Scaler.fitted_on(rows[: layout.look_back + n_train])
    windows, targets = _build_samples(scaler.scale(rows), layout)
    splits = {"train_loss": slice(n_train), "validation_loss": slice(n_train, None)}
    history = {name: [] for name in splits}
    for fit in forecaster.fit_epochs(windows[:n_train], targets[:n_train]):
        for name, split in splits.items():
            if len(targets[split]):
                errors = forecaster.predict(fit, windows[split]) - targets[split]
                history[name].append(mean_squared_error(errors))
    if not np.isfinite(history["train_loss"]).all():
        raise ValueError("the training loss is not finite")
    return (
        ScaledModel(scaler, fit).as_row()
        | history
        | {"n_validation": len(targets) - n_train}
    )


def _fit_ensembles(
    train_df: DataFrame, ensemble: Ensemble, layout: WindowLayout
) -> DataFrame:
    """Distribute each symbol's ensemble members across tasks, using more for longer histories."""
    part_schema = build_schema(MODELS, part=LONG)

    def fit_part(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        symbol, part, n_parts = (value.as_py() for value in key)
        rows = to_float_matrix(series.sort_by("date"), layout.features)

        def fit_members() -> dict:
            scaler = Scaler.fitted_on(rows)
            fit = ensemble.fit_part(
                *_build_samples(scaler.scale(rows), layout), part, n_parts
            )
            return ScaledModel(scaler, fit).as_row()

        row = run_with_error_capture(
            fit_members, symbol=symbol, n_train=len(rows) - layout.look_back, part=part
        )
        return pa.Table.from_pylist([row], to_arrow_schema(part_schema))

    def combine_parts(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by([("error", "ascending"), ("part", "ascending")])
        row = parts.select(["symbol", "n_train", "error"]).to_pylist()[0]
        if row["error"] is None:
            models = [
                ScaledModel.from_row(parts[index:]) for index in range(len(parts))
            ]
            fit = ensemble.combine([model.fit for model in models])
            row |= ScaledModel(models[0].scaler, fit).as_row()
        return pa.Table.from_pylist([row], to_arrow_schema(VALIDATED_MODELS))

    n_rows = F.count("*").over(rolling.unbounded_window(rolling.series_window()))
    replicated_df = (
        train_df.select(*KEY_COLUMNS, *layout.features, n_rows.alias("n_rows"))
        .where(F.col("n_rows") > layout.look_back)
        .withColumn("n_parts", F.ceil(F.col("n_rows") / ROWS_PER_PART))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
    )
    grouped = repartition_by_keys(
        replicated_df, "symbol", "part", tasks_per_core=8
    ).groupBy("symbol", "part", "n_parts")
    parts_df = grouped.applyInArrow(fit_part, part_schema)
    return parts_df.groupBy("symbol").applyInArrow(combine_parts, VALIDATED_MODELS)


def _apply_models(
    rows: DataFrame,
    models_df: DataFrame,
    func: Callable[[ScaledModel, pa.Table], dict],
    result: StructType,
) -> DataFrame:
    """Apply ``func`` to each symbol's model and rows.

    Cogrouping sends each model to its task once instead of duplicating it on every row.
    """
    schema = to_arrow_schema(result)

    def apply_model(
        key: tuple[pa.Scalar, ...], series: pa.Table, model: pa.Table
    ) -> pa.Table:
        if series.num_rows == 0 or model.num_rows == 0:
            return schema.empty_table()
        row = run_with_error_capture(
            lambda: func(ScaledModel.from_row(model), series.sort_by("date")),
            symbol=key[0].as_py(),
        )
        return pa.Table.from_pylist([row], schema)

    valid_models = models_df.where(F.col("error").isNull()).groupBy("symbol")
    return (
        rows.groupBy("symbol").cogroup(valid_models).applyInArrow(apply_model, result)
    )


def evaluate_models(
    split_df: DataFrame,
    models_df: DataFrame,
    predictor: Predictor,
    layout: WindowLayout,
    scopes: tuple[str, ...] = ("all",),
) -> DataFrame:
    """Return one ``EVALUATIONS`` row per symbol with a model and test samples, without refitting."""
    symbol_window = rolling.series_window()
    next_window_is_held_out = F.lead(~is_training_row(), layout.look_back, True).over(
        symbol_window
    )
    has_test_samples = F.max(F.col("split") == "test").over(
        rolling.unbounded_window(symbol_window)
    )
    flagged_df = split_df.withColumn(
        "needed", has_test_samples & next_window_is_held_out
    )
    return _apply_models(
        flagged_df.where("needed").select(*KEY_COLUMNS, "split", *layout.features),
        models_df,
        lambda model, rows: evaluate_samples(predictor, model, rows, layout, scopes),
        EVALUATIONS,
    )


def predict_next(
    latest_df: DataFrame,
    models_df: DataFrame,
    predictor: Predictor,
    layout: WindowLayout,
) -> DataFrame:
    """Return each symbol's next target value as ``predicted``, given exactly ``look_back`` rows."""

    def predict_symbol(model: ScaledModel, rows: pa.Table) -> dict:
        window = model.scaler.scale(to_float_matrix(rows, layout.features))[np.newaxis]
        return {"predicted": predict_unscaled(predictor, model, window, layout)[0]}

    return _apply_models(
        latest_df.select(*KEY_COLUMNS, *layout.features),
        models_df,
        predict_symbol,
        _NEXT_VALUES,
    )


def explode_predictions(outcomes_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the ``OUTCOMES`` arrays into one row per predicted date, keeping ``passthrough_cols``."""
    exploded = F.inline(F.arrays_zip("date", "split", "actual", "predicted"))
    parent_cols = [name for name in passthrough_cols if name != "split"]
    return outcomes_df.select("symbol", *parent_cols, exploded).select(
        *KEY_COLUMNS, *passthrough_cols, "actual", "predicted"
    )


def extract_tensors(outcomes_df: DataFrame, scope: str) -> DataFrame:
    """Return the ``kind`` and ``cells`` of each symbol's tensors for the given scope."""
    return outcomes_df.select("symbol", F.inline("tensors")).where(
        F.col("scope") == scope
    )


def compute_saliency_by_feature(
    outcomes_df: DataFrame, layout: WindowLayout, scope: str
) -> DataFrame:
    """Compute the mean absolute gradient per symbol and ``feature``."""
    gradients_df = extract_tensors(outcomes_df, scope).where(
        F.col("kind") == "gradient"
    )
    saliency_df = aggregate_tensor_cells(
        gradients_df, ["symbol", "channel"], "saliency"
    )
    feature = name_at(layout.features, "channel").alias("feature")
    return saliency_df.select("symbol", feature, "saliency")


def compute_saliency_by_step(outcomes_df: DataFrame, scope: str) -> DataFrame:
    """Compute the mean absolute gradient per symbol and ``step``, where step 0 is the oldest."""
    gradients_df = extract_tensors(outcomes_df, scope).where(
        F.col("kind") == "gradient"
    )
    return aggregate_tensor_cells(gradients_df, ["symbol", "step"], "saliency").drop(
        "n_cells"
    )


def training_history(models_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the ``loss`` after each 1-based ``epoch``. A model solved in one step has one epoch."""
    losses_df = models_df.select(
        *key_cols, "n_train", F.posexplode("losses").alias("index", "loss")
    )
    return losses_df.select(
        *key_cols, (F.col("index") + 1).alias("epoch"), "n_train", "loss"
    )


def validation_history(models_df: DataFrame) -> DataFrame:
    """Return ``train_loss`` and ``validation_loss`` per 1-based ``epoch`` from ``VALIDATED_MODELS``."""
    exploded_losses = F.posexplode(F.arrays_zip("train_loss", "validation_loss")).alias(
        "index", "both"
    )
    epochs_df = models_df.select("symbol", "n_train", "n_validation", exploded_losses)
    epoch = (F.col("index") + 1).alias("epoch")
    return epochs_df.select("symbol", epoch, "n_train", "n_validation", "both.*")


def extract_failures(results_df: DataFrame) -> DataFrame:
    """Return one row per failed symbol, with its ``error`` formatted as an exclusion ``reason``."""
    failures_by_symbol = results_df.where(F.col("error").isNotNull()).groupBy("symbol")
    return failures_by_symbol.agg(
        F.concat(F.lit("failed: "), F.min("error")).alias("reason")
    )
