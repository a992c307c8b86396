"""Aggregate gradients, attention weights and saliency files per feature or time step."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName, is_finite
from barloom.operators.ranking import with_global_row_number

_RUN_SYMBOL_KEYS = ["run_id", "symbol"]
_RUN_FOLDER_PATTERN = r"(?s)^(.+)_set_([0-9]+)\z"


def aggregate_tensor_cells(
    tensors: DataFrame,
    group_by: Sequence[ColumnOrName],
    output_column: str,
    absolute: bool = False,
) -> DataFrame:
    """Average the finite values of the [step][channel] ``cells`` arrays per group.

    Returns the mean as ``output_column`` and the count as ``n_cells``. ``group_by`` may reference
    the zero-based ``step`` and ``channel`` indices. Missing values do not shift these indices.
    """
    steps = tensors.select("*", F.posexplode("cells").alias("step", "channels"))
    cells = steps.select("*", F.posexplode("channels").alias("channel", "cell"))
    value = F.col("cell").cast("double")
    mean = F.avg(F.abs(value) if absolute else value)
    finite_cells = cells.filter(is_finite(value))
    return finite_cells.groupBy(*group_by).agg(
        F.count("*").alias("n_cells"), mean.alias(output_column)
    )


def average_saliency(
    saliency: DataFrame, group_by: Sequence[str], count_column: str
) -> DataFrame:
    """Compute the unweighted mean ``saliency`` per group, with its count as ``count_column``."""
    aggregates = (
        F.count("saliency").alias(count_column),
        F.avg("saliency").alias("saliency"),
    )
    return saliency.groupBy(*group_by).agg(*aggregates)


def _filter_gradients(tensors: DataFrame) -> DataFrame:
    return tensors.filter(F.col("kind") == "gradient")


def feature_saliency(tensors: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean absolute gradient per run, symbol and feature.

    ``saliency_all`` covers all input windows and ``saliency_last`` only the latest one.
    """
    gradients = _filter_gradients(tensors)
    last_window = gradients.groupBy(_RUN_SYMBOL_KEYS).agg(
        F.max_by("cells", F.struct("target_date", "tensor_id")).alias("cells")
    )
    group_by = [*_RUN_SYMBOL_KEYS, F.col("channel").alias("feature_index")]
    overall = aggregate_tensor_cells(gradients, group_by, "saliency_all", absolute=True)
    latest = aggregate_tensor_cells(
        last_window, group_by, "saliency_last", absolute=True
    )
    feature_names = runs.select(
        "run_id", F.posexplode("features").alias("feature_index", "feature")
    )
    return (
        overall.join(latest, [*_RUN_SYMBOL_KEYS, "feature_index"], "left")
        .join(feature_names, ["run_id", "feature_index"], "left")
        .select(
            *_RUN_SYMBOL_KEYS,
            "feature_index",
            "feature",
            "saliency_all",
            "saliency_last"
        )
    )


def temporal_saliency(tensors: DataFrame) -> DataFrame:
    """Compute the mean absolute gradient per run, symbol and time step of the input window."""
    group_by = [*_RUN_SYMBOL_KEYS, "step"]
    return aggregate_tensor_cells(
        _filter_gradients(tensors), group_by, "saliency", absolute=True
    ).drop("n_cells")


def attention_profile(
    tensors: DataFrame, group_by: Sequence[str] = tuple(_RUN_SYMBOL_KEYS)
) -> DataFrame:
    """Compute the mean attention ``weight`` per ``kind`` and ``position`` (feature or step)."""
    kind = F.col("kind")
    position = F.when(kind == "feature_attention", F.col("channel")).otherwise(
        F.col("step")
    )
    attention = tensors.filter(kind.isin("feature_attention", "time_attention"))
    return aggregate_tensor_cells(
        attention, [*group_by, kind, position.alias("position")], "weight"
    )


def saliency_by_run(file_saliency: DataFrame) -> DataFrame:
    """Average each feature's saliency over the files in each ``<model_type>_set_<n>`` folder."""
    run_files = file_saliency.filter(F.col("folder").rlike(_RUN_FOLDER_PATTERN))
    return average_saliency(run_files, ["folder", "feature"], "n_files").withColumns(
        {
            "model_type": F.regexp_extract("folder", _RUN_FOLDER_PATTERN, 1),
            "hyperparam_set": F.regexp_extract(
                "folder", _RUN_FOLDER_PATTERN, 2
            ).try_cast("int"),
        }
    )


def compare_saliency(run_saliency: DataFrame) -> DataFrame:
    """Compute feature ``importance`` per model type and rank features by the ``overall`` mean."""
    by_model_type = run_saliency.groupBy("feature", "model_type").agg(
        F.avg("saliency").alias("importance")
    )
    overall_importance = by_model_type.groupBy("feature").agg(
        F.avg("importance").alias("overall")
    )
    ranked = with_global_row_number(
        overall_importance, [F.desc("overall"), "feature"], "feature_rank"
    )
    comparison = by_model_type.join(ranked, "feature")
    return comparison.withColumn("feature_rank", F.col("feature_rank").cast("int"))


def pivot_by_label(
    df: DataFrame, group_by: Sequence[str], label_column: str, value_column: str
) -> DataFrame:
    """Pivot ``value_column`` on a low-cardinality ``label_column``, returning one row per group.

    Columns are named after their labels. Invalid characters are replaced with ``_``, and ``_`` is
    appended on name collisions. Spark fails if there are more labels than
    ``spark.sql.pivotMaxValues``.
    """
    pivoted = df.groupBy(*group_by).pivot(label_column).agg(F.max(value_column))
    sanitized_names: dict[str, str] = {}
    for column in pivoted.columns:
        name = re.sub(r"\W", "_", column) or "_"
        while name.lower() in sanitized_names:
            name += "_"
        sanitized_names[name.lower()] = name
    return pivoted.toDF(*sanitized_names.values())


def importance_by_symbol(models: DataFrame, feature_names: DataFrame) -> DataFrame:
    """Return the ``importance`` of each named feature for every model that stores importances."""
    importances = F.posexplode(F.col("weights")["importance"]).alias(
        "position", "importance"
    )
    exploded = models.select("symbol", importances)
    return exploded.join(feature_names, "position").select(
        "symbol", "feature", "importance"
    )


def feature_importance(
    symbol_importance: DataFrame, feature_names: DataFrame
) -> DataFrame:
    """Average each feature's ``importance`` over symbols (0 if none), with its rank as ``place``."""
    means = symbol_importance.groupBy("feature").agg(
        F.avg("importance").alias("importance")
    )
    all_features = (
        feature_names.join(means, "feature", "left")
        .fillna(0.0, "importance")
        .drop("position")
    )
    ranked = with_global_row_number(all_features, [F.desc("importance"), "feature"])
    return ranked.withColumn("place", F.col("place").cast("int"))
