"""Validate and run inference with externally trained recurrent networks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.forecasters.recurrent import RecurrentNetwork
from barloom.functions import rolling
from barloom.functions.scalar import is_finite, name_at
from barloom.operators import symbol_models
from barloom.operators.attribution import aggregate_tensor_cells
from barloom.operators.partitioning import repartition_by_keys
from barloom.operators.samples import (
    BAR_WINDOW_LAYOUT,
    select_complete_rows,
    split_by_ratio,
)
from barloom.schemas import OHLCV_COLUMNS, VECTOR

SCOPES = ("all", "last")


def _is_finite_vector(values: Column, length: Column | int) -> Column:
    return (F.size(values) == length) & F.forall(values, is_finite)


def _is_valid_network() -> Column:
    n_units = F.size("bias")
    n_inputs = len(OHLCV_COLUMNS)

    def is_finite_matrix(name: str, width: Column | int) -> Column:
        return (F.size(name) == n_units) & F.forall(
            name, lambda row: _is_finite_vector(row, width)
        )

    conditions = [
        n_units >= 1,
        _is_finite_vector(F.col("scale_min"), n_inputs),
        _is_finite_vector(F.col("scale_max"), n_inputs),
        is_finite_matrix("w_input", n_inputs),
        is_finite_matrix("w_state", n_units),
        _is_finite_vector(F.col("bias"), n_units),
        _is_finite_vector(F.col("w_out"), n_units),
        is_finite("intercept"),
    ]
    return F.coalesce(reduce(and_, conditions), F.lit(False))


def to_model_table(networks: DataFrame) -> DataFrame:
    """Convert saved networks to a model table. Bad shapes or null/non-finite values set ``error``."""
    weights = {
        "w_input": F.flatten("w_input"),
        "w_state": F.flatten("w_state"),
        "bias": F.col("bias"),
        "w_out": F.col("w_out"),
        "intercept": F.array("intercept"),
    }
    return networks.select(
        "symbol",
        "scale_min",
        "scale_max",
        F.map_from_arrays(F.lit(list(weights)), F.array(*weights.values())).alias(
            "weights"
        ),
        F.lit(None).cast(VECTOR).alias("losses"),
        F.lit(None).cast("binary").alias("payload"),
        F.when(~_is_valid_network(), "bad_model").alias("error"),
    )


def evaluate_networks(bars: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute each valid network's predictions and tensors on its symbol's last 20% of samples."""
    complete_bars = repartition_by_keys(
        select_complete_rows(bars, BAR_WINDOW_LAYOUT), "symbol"
    )
    return symbol_models.evaluate_models(
        split_by_ratio(complete_bars, BAR_WINDOW_LAYOUT.look_back),
        to_model_table(networks),
        RecurrentNetwork(),
        BAR_WINDOW_LAYOUT,
        SCOPES,
    )


def compute_network_saliency(evaluations: DataFrame) -> DataFrame:
    """Compute mean absolute gradient per symbol and feature, for all test samples and the last."""
    gradients = evaluations.select("symbol", F.inline("tensors")).filter(
        F.col("kind") == "gradient"
    )
    feature = name_at(OHLCV_COLUMNS, "channel").alias("feature")
    by_scope = aggregate_tensor_cells(
        gradients, ["symbol", "scope", feature], "saliency"
    )
    return by_scope.groupBy("symbol", "feature").agg(
        *(
            F.max(F.when(F.col("scope") == scope, F.col("saliency"))).alias(
                f"saliency_{scope}"
            )
            for scope in SCOPES
        )
    )


def compute_mean_network_saliency(saliency: DataFrame) -> DataFrame:
    """Macro-average the output of ``compute_network_saliency`` over symbols, per feature."""
    mean_aggs = [
        F.avg(f"saliency_{scope}").alias(f"saliency_{scope}") for scope in SCOPES
    ]
    return saliency.groupBy("feature").agg(F.count("*").alias("n_symbols"), *mean_aggs)


def compute_mean_hidden_activations(evaluations: DataFrame) -> DataFrame:
    """Compute each hidden unit's signed mean test activation, over all steps and at the last."""
    activations = symbol_models.extract_tensors(evaluations, "all").filter(
        F.col("kind") == "activation"
    )
    by_step = aggregate_tensor_cells(
        activations, ["symbol", F.col("channel").alias("unit"), "step"], "activation"
    )
    return by_step.groupBy("symbol", "unit").agg(
        F.avg("activation").alias("mean_activation"),
        F.max_by("activation", "step").alias("mean_final"),
    )


def check_forecast_readiness(
    bars: DataFrame, networks: DataFrame, min_rows: int
) -> DataFrame:
    """Return each symbol's latest complete bar and a ``status``: 'ok' or the first failed check."""
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in OHLCV_COLUMNS))
    complete_bar_date = F.when(is_complete, F.col("date"))
    history_stats = bars.groupBy("symbol").agg(
        F.count(complete_bar_date).alias("n_rows"),
        F.max(complete_bar_date).alias("last_date"),
        F.max_by("close", complete_bar_date).alias("last_close"),
    )
    status = (
        F.when(F.col("usable").isNull(), "no_model")
        .when(~F.col("usable"), "bad_model")
        .when(F.col("n_rows") < min_rows, "short_history")
        .otherwise("ok")
    )
    network_validity = networks.select("symbol", _is_valid_network().alias("usable"))
    joined = history_stats.join(network_validity, "symbol", "left")
    return joined.select("symbol", status.alias("status"), "last_date", "last_close")


def forecast_next_close(bars: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each symbol's forecast readiness and, if it is 'ok', the ``predicted`` next close."""
    look_back = BAR_WINDOW_LAYOUT.look_back
    window = rolling.series_window()
    n_rows = F.count("*").over(rolling.unbounded_window(window))
    in_last_window = F.lead("date", look_back).over(window).isNull() & (
        n_rows >= look_back
    )
    latest_bars = (
        select_complete_rows(bars, BAR_WINDOW_LAYOUT)
        .withColumn("needed", in_last_window)
        .filter("needed")
    )
    predictions = symbol_models.predict_next(
        latest_bars, to_model_table(networks), RecurrentNetwork(), BAR_WINDOW_LAYOUT
    )
    status = F.when(F.col("error").isNotNull(), "bad_model").otherwise(F.col("status"))
    forecasts = check_forecast_readiness(bars, networks, look_back).join(
        predictions, "symbol", "left"
    )
    return forecasts.withColumn("status", status).drop("error")
