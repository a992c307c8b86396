"""Scoring jobs for external training artifacts: saved networks, forecast logs, saliency files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import attribution, metrics, saved_networks, symbol_models
from barloom.operators.bars import clean_bars
from barloom.operators.samples import BAR_WINDOW_LAYOUT
from barloom.operators.selection import filter_to_date_range_of
from barloom.schemas import (
    BAR_STORE_SCHEMA,
    FORECAST_LOG_SCHEMA,
    RUN_CONFIGS_SCHEMA,
    SAVED_NETWORKS_SCHEMA,
)
from barloom.sources.saliency_files import read_feature_saliency, read_time_saliency
from barloom.sources.tables import (
    Tables,
    materialize,
    read_table,
    write_table,
    write_tables,
)


def score_saved_networks(
    spark: SparkSession, store: str, networks: str, output: str
) -> Tables:
    """Evaluate each symbol's saved network on the latest 20% of its samples, without retraining.

    Writes the ``metrics``, feature ``saliency``, ``mean_saliency`` and hidden ``activations``
    tables, plus a ``skipped`` table with the reason each skipped symbol was not scored.
    """
    networks_df = read_table(spark, networks, SAVED_NETWORKS_SCHEMA)
    bars = clean_bars(read_table(spark, store, BAR_STORE_SCHEMA))
    evaluations = materialize(saved_networks.evaluate_networks(bars, networks_df))

    saliency = saved_networks.compute_network_saliency(evaluations)
    statuses = saved_networks.check_forecast_readiness(
        bars, networks_df, min_rows=BAR_WINDOW_LAYOUT.look_back + 1
    )
    skipped_symbols = statuses.select("symbol", F.col("status").alias("reason")).filter(
        "reason != 'ok'"
    )
    tables = {
        "skipped": skipped_symbols.union(symbol_models.extract_failures(evaluations)),
        "metrics": metrics.regression_metrics(
            symbol_models.explode_predictions(evaluations)
        ),
        "saliency": saliency,
        "mean_saliency": saved_networks.compute_mean_network_saliency(saliency),
        "activations": saved_networks.compute_mean_hidden_activations(evaluations),
    }
    return write_tables(spark, output, tables)


def forecast_next_close(
    spark: SparkSession, store: str, networks: str, output: str
) -> DataFrame:
    """Write each stored symbol's predicted next close, or the reason it could not be predicted."""
    networks_df = read_table(spark, networks, SAVED_NETWORKS_SCHEMA)
    bars = clean_bars(read_table(spark, store, BAR_STORE_SCHEMA))
    return write_table(saved_networks.forecast_next_close(bars, networks_df), output)


def score_forecast_log(
    spark: SparkSession, log: str, store: str, output: str
) -> DataFrame:
    """Score logged predictions against actual closes and write the metrics partitioned by run."""
    forecast_log = read_table(spark, log, FORECAST_LOG_SCHEMA)
    bars = clean_bars(
        filter_to_date_range_of(
            read_table(spark, store, BAR_STORE_SCHEMA), forecast_log, "target_date"
        )
    )
    predictions = metrics.with_actuals(
        metrics.get_latest_predictions(forecast_log), bars
    )
    run_metrics = metrics.regression_metrics(
        predictions, by=["run_id", "symbol"], count="n"
    )
    return write_table(run_metrics, output, partition_by=["run_id"])


def publish_leaderboard(
    spark: SparkSession, runs: str, log: str, store: str, output: str
) -> Tables:
    """Write the ``metrics`` of all tuning runs, and rank the runs in ``leaderboard.csv``."""
    configs = read_table(spark, runs, RUN_CONFIGS_SCHEMA)
    run_metrics = score_forecast_log(spark, log, store, f"{output}/metrics")
    leaderboard = metrics.model_leaderboard(configs, run_metrics).orderBy("place")
    return {
        "metrics": run_metrics,
        "leaderboard": write_table(leaderboard, f"{output}/leaderboard.csv"),
    }


def combine_feature_saliency(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Average each run folder's per-symbol saliency files into one value per feature."""
    file_saliency = read_feature_saliency(spark, folder)
    mean_saliency = attribution.average_saliency(
        file_saliency, ["folder", "feature"], "n_files"
    )
    return write_table(mean_saliency, output)


def combine_time_saliency(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Average each run folder's per-symbol temporal saliency files into one value per step."""
    file_saliency = read_time_saliency(spark, folder)
    mean_saliency = attribution.average_saliency(
        file_saliency, ["folder", "step"], "n_files"
    )
    return write_table(mean_saliency, output)


def compare_saliency(spark: SparkSession, folder: str, output: str) -> Tables:
    """Compare mean feature importance across model types, using the saliency files of all runs.

    ``summary.csv`` has one row per model type and hyperparameter set and one column per feature.
    ``side_by_side.csv`` has one row per feature and one column per model type.
    """
    run_saliency = materialize(
        attribution.saliency_by_run(read_feature_saliency(spark, folder))
    )
    comparison = attribution.compare_saliency(run_saliency)
    run_keys = ("model_type", "hyperparam_set", "folder")
    feature_keys = ("feature_rank", "feature", "overall")
    tables = {
        "summary.csv": lambda: attribution.pivot_by_label(
            run_saliency, run_keys, "feature", "saliency"
        ),
        "comparison": comparison,
        "side_by_side.csv": lambda: attribution.pivot_by_label(
            comparison, feature_keys, "model_type", "importance"
        ).orderBy("feature_rank"),
    }
    return write_tables(spark, output, tables)
