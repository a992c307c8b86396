"""Queries that evaluate saved networks and the predictions logged by tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import metrics, saved_networks
from barloom.plans import scoring
from barloom.plans.failures import write_with_failures
from barloom.queries import inputs, sql
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import write_table


def _materialize_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    networks = inputs.load_table(spark, data_dir, "saved_models")
    evaluations = saved_networks.evaluate_networks(
        inputs.load_bars(spark, data_dir), networks
    )
    return write_with_failures(evaluations, new_temp_path(spark, "network-evaluations"))


def _build_hidden_states_sql(window_end_filter: str) -> str:
    """Build each network's ``states`` and ``outputs`` CTEs for windows ending at matching rows."""
    return f"""{sql.WITH_BARS},
usable AS MATERIALIZED (
    SELECT *, len(bias) AS units,
        [coalesce(nullif(scale_max[f] - scale_min[f], 0), 1) FOR f IN range(1, 6)] AS ranges
    FROM saved_models
    WHERE units >= 1 AND len(scale_min) = 5 AND len(scale_max) = 5 AND len(w_out) = units
        AND [len(w) FOR w IN w_input] = [5 FOR b IN bias]
        AND [len(w) FOR w IN w_state] = [units FOR b IN bias]
        AND list_bool_and([coalesce(isfinite(v), false) FOR v IN flatten(
            [scale_min, scale_max, bias, w_out, [intercept]] || w_input || w_state)])
),
complete AS MATERIALIZED (
    SELECT *, row_number() OVER {sql.SYMBOL_WINDOW} AS i, count(*) OVER (PARTITION BY symbol) AS n
    FROM bars WHERE COLUMNS(*) IS NOT NULL
),
states(symbol, window_end, step, h) AS (
    SELECT symbol, i, 0, [0::DOUBLE FOR b IN bias] FROM complete JOIN usable USING (symbol)
    WHERE i >= 60 AND {window_end_filter}
    UNION ALL
    SELECT symbol, window_end, step + 1,
        [tanh(list_dot_product(w_input[j], x) + list_dot_product(w_state[j], h) + bias[j])
            FOR j IN range(1, units + 1)]
    FROM (
        SELECT s.*, w_input, w_state, bias, units,
            [([{sql.BAR_COLUMNS}][f] - scale_min[f]) / ranges[f] FOR f IN range(1, 6)] AS x
        FROM states s JOIN usable USING (symbol)
        JOIN complete c ON c.symbol = s.symbol AND c.i = window_end - 59 + step
        WHERE step < 60
    )
),
outputs AS (
    SELECT symbol, window_end,
        (list_dot_product(w_out, h) + intercept) * ranges[4] + scale_min[4] AS predicted
    FROM states JOIN usable USING (symbol) WHERE step = 60
)"""


_WITH_TEST_STATES = _build_hidden_states_sql("i < n AND i - 60 >= (n - 60) * 8 // 10")


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each symbol's saved network on the latest 20% of its samples."""
    store_path, networks_path = inputs.get_table_paths(
        data_dir, "bar_store", "saved_models"
    )
    output_dir = new_temp_path(spark, "network-scores")
    return scoring.score_saved_networks(spark, store_path, networks_path, output_dir)[
        "metrics"
    ]


SCORE_SAVED_MODELS_SQL = f"""
{_WITH_TEST_STATES}
SELECT symbol, count(*) AS n_test, {sql.ERROR_METRIC_EXPRS}
FROM outputs JOIN (SELECT symbol, i - 1 AS window_end, close AS actual FROM complete)
USING (symbol, window_end) GROUP BY symbol
"""


def saved_model_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saliency of each OHLCV feature for each saved network's predictions."""
    output_dir = new_temp_path(spark, "network-saliency")
    saliency = saved_networks.compute_network_saliency(
        _materialize_evaluations(spark, data_dir)
    )
    stored_saliency = write_table(saliency, f"{output_dir}/saliency")
    write_table(
        saved_networks.compute_mean_network_saliency(stored_saliency),
        f"{output_dir}/mean_saliency",
    )
    return stored_saliency


def hidden_activation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean activation per hidden unit of each saved network on its test windows."""
    activations = saved_networks.compute_mean_hidden_activations(
        _materialize_evaluations(spark, data_dir)
    )
    return write_table(activations, new_temp_path(spark, "activations"))


HIDDEN_ACTIVATION_PROFILE_SQL = f"""
{_WITH_TEST_STATES}
SELECT symbol, unit, avg(value) AS mean_activation, avg(value) FILTER (step = 60) AS mean_final
FROM (SELECT symbol, step, unnest(h) AS value, unnest(range(len(h)))::INT AS unit FROM states)
WHERE step > 0 GROUP BY ALL
"""


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stored symbol's next close with its saved network, or report why it cannot."""
    store_path, networks_path = inputs.get_table_paths(
        data_dir, "bar_store", "saved_models"
    )
    return scoring.forecast_next_close(
        spark, store_path, networks_path, new_temp_path(spark, "forecasts")
    )


FORECAST_NEXT_CLOSE_SQL = f"""
{_build_hidden_states_sql("i = n")}
SELECT symbol,
    CASE WHEN symbol NOT IN (SELECT symbol FROM saved_models) THEN 'no_model'
        WHEN symbol NOT IN (SELECT symbol FROM usable) THEN 'bad_model'
        WHEN predicted IS NULL THEN 'short_history' ELSE 'ok' END AS status,
    date AS last_date, close AS last_close, predicted
FROM (SELECT DISTINCT symbol FROM bars)
LEFT JOIN (FROM complete WHERE i = n) USING (symbol) LEFT JOIN outputs USING (symbol)
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged predictions against actual closes, per tuning run and symbol."""
    log_path, store_path = inputs.get_table_paths(data_dir, "forecast_log", "bar_store")
    return scoring.score_forecast_log(
        spark, log_path, store_path, new_temp_path(spark, "run-metrics")
    )


_RUN_METRICS = f"""
SELECT run_id, symbol, count(*) AS n, {sql.ERROR_METRIC_EXPRS} FROM scored GROUP BY run_id, symbol"""

REGRESSION_METRICS_SQL = f"{sql.WITH_SCORED} {_RUN_METRICS}"


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model types and configurations by mean RMSE across symbols."""
    paths = inputs.get_table_paths(data_dir, "run_configs", "forecast_log", "bar_store")
    tables = scoring.publish_leaderboard(
        spark, *paths, new_temp_path(spark, "leaderboard")
    )
    return tables["leaderboard"]


MODEL_LEADERBOARD_SQL = f"""
{sql.WITH_SCORED}
SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, run_id)::INT AS place FROM (
    SELECT run_configs.* EXCLUDE (features), count(symbol) AS n_symbols, {sql.MEAN_ERROR_METRIC_EXPRS}
    FROM run_configs LEFT JOIN ({_RUN_METRICS}) USING (run_id) GROUP BY ALL
)
"""


def best_run_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best tuning run, compared with a naive previous-close baseline."""
    forecast_log, run_configs = inputs.tables(
        spark, data_dir, "forecast_log", "run_configs"
    )
    scored = metrics.with_actuals(
        metrics.get_latest_predictions(forecast_log), inputs.load_bars(spark, data_dir)
    )
    return metrics.best_run_per_symbol(scored, run_configs)


BEST_RUN_PER_SYMBOL_SQL = f"""
{sql.WITH_SCORED}
SELECT symbol, run_id, model_type, count(*) AS n, sqrt(avg((predicted - actual) ** 2)) AS rmse,
    sqrt(avg((naive - actual) ** 2)) AS naive_rmse
FROM scored LEFT JOIN run_configs USING (run_id) WHERE naive IS NOT NULL
GROUP BY symbol, run_id, model_type
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(rmse, 9), run_id) = 1
"""
