"""Feature attribution queries over the tensors and saliency files exported by tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import attribution
from barloom.operators.ranking import top_k_features
from barloom.plans import scoring
from barloom.queries import inputs, sql
from barloom.sources.storage import new_temp_path
from barloom.sources.tables import write_table

_WITH_TENSOR_CELLS = """
WITH tensors AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, symbol, kind ORDER BY target_date DESC, tensor_id DESC) = 1 AS is_last
    FROM model_tensors
),
steps AS (
    SELECT * EXCLUDE (cells), unnest(cells) AS channels, unnest(range(len(cells)))::INT AS step
    FROM tensors
),
cells AS (
    FROM (
        SELECT * EXCLUDE (channels), unnest(channels)::DOUBLE AS value,
            unnest(range(len(channels)))::INT AS channel
        FROM steps
    ) WHERE isfinite(value)
)"""

_IS_NUMBER = f"regexp_full_match(cell, {sql.DECIMAL_PATTERN}) AND isfinite(try_cast(cell AS DOUBLE))"

_WITH_FILE_LINES = r"""
WITH lines AS (
    SELECT file_path, split_part(file_path, '/', 1) AS folder, lines[1] AS header,
        starts_with(split_part(file_path, '/', 2), 'saliency_time_') AS is_temporal,
        unnest(lines[2:]) AS line, unnest(range(len(lines) - 1))::INT AS step
    FROM (SELECT file_path, string_split_regex(body, '\r?\n') AS lines FROM saliency_files)
    WHERE regexp_full_match(file_path, '[^/]+/saliency_[^/]*\.csv')
)"""

_WITH_FOLDER_SALIENCY = f"""{_WITH_FILE_LINES},
by_file AS (
    SELECT folder, file_path, feature, avg(try_cast(cell AS DOUBLE)) AS saliency
    FROM (
        SELECT *, unnest(string_split(header, ',')) AS feature,
            unnest(string_split(line, ',')) AS cell
        FROM lines
        WHERE NOT is_temporal AND len(string_split(header, ',')) = len(string_split(line, ','))
    )
    WHERE feature <> 'ticker' AND {_IS_NUMBER} GROUP BY ALL
),
by_folder AS (
    SELECT folder, feature, count(*) AS n_files, avg(saliency) AS saliency FROM by_file GROUP BY ALL
)"""


def feature_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exported input gradients into saliency per run, symbol and feature."""
    tensors, runs = inputs.tables(spark, data_dir, "model_tensors", "run_configs")
    return attribution.feature_saliency(tensors, runs)


FEATURE_SALIENCY_SQL = f"""
{_WITH_TENSOR_CELLS}
SELECT run_id, symbol, channel AS feature_index, features[channel + 1] AS feature,
    avg(abs(value)) AS saliency_all, avg(abs(value)) FILTER (is_last) AS saliency_last
FROM cells LEFT JOIN run_configs USING (run_id) WHERE kind = 'gradient' GROUP BY ALL
"""


def combined_feature_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average saliency per run and feature, weighting all symbols equally."""
    symbol_saliency = feature_saliency(spark, data_dir).withColumnRenamed(
        "saliency_all", "saliency"
    )
    group_keys = ["run_id", "feature_index", "feature"]
    return attribution.average_saliency(symbol_saliency, group_keys, "n_symbols")


COMBINED_FEATURE_SALIENCY_SQL = f"""
SELECT run_id, feature_index, feature, count(*) AS n_symbols, avg(saliency_all) AS saliency
FROM ({FEATURE_SALIENCY_SQL}) GROUP BY ALL
"""


def temporal_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average saliency across symbols for each run and time step of the input window."""
    symbol_saliency = attribution.temporal_saliency(
        inputs.load_table(spark, data_dir, "model_tensors")
    )
    saved_saliency = write_table(
        symbol_saliency, new_temp_path(spark, "temporal-saliency")
    )
    return attribution.average_saliency(saved_saliency, ["run_id", "step"], "n_symbols")


TEMPORAL_SALIENCY_SQL = f"""
{_WITH_TENSOR_CELLS}
SELECT run_id, step, count(*) AS n_symbols, avg(by_symbol) AS saliency FROM (
    SELECT run_id, symbol, step, avg(abs(value)) AS by_symbol
    FROM cells WHERE kind = 'gradient' GROUP BY ALL
) GROUP BY ALL
"""


def attention_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average exported attention weights per feature and per time step for each run and symbol."""
    return attribution.attention_profile(
        inputs.load_table(spark, data_dir, "model_tensors")
    )


ATTENTION_PROFILE_SQL = f"""
{_WITH_TENSOR_CELLS}
SELECT run_id, symbol, kind, if(kind = 'feature_attention', channel, step) AS position,
    count(*) AS n_cells, avg(value) AS weight
FROM cells WHERE kind IN ('feature_attention', 'time_attention') GROUP BY ALL
"""


def top_salient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 features by mean saliency across its per-symbol files."""
    saliency_dir = inputs.unpack_archive(spark, data_dir, "saliency_files")
    mean_saliency = scoring.combine_feature_saliency(
        spark, saliency_dir, new_temp_path(spark, "saliency")
    )
    return top_k_features(mean_saliency, "saliency", by=["folder"])


TOP_SALIENT_FEATURES_SQL = f"""
{_WITH_FOLDER_SALIENCY}
SELECT *, row_number() OVER (PARTITION BY folder ORDER BY saliency DESC, feature)::INT AS place
FROM by_folder QUALIFY place <= 20
"""


def combine_time_saliency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's saliency per time step across its per-symbol files."""
    saliency_dir = inputs.unpack_archive(spark, data_dir, "saliency_files")
    return scoring.combine_time_saliency(
        spark, saliency_dir, new_temp_path(spark, "time-saliency")
    )


COMBINE_TIME_SALIENCY_FILES_SQL = f"""
{_WITH_FILE_LINES}
SELECT folder, step, count(*) AS n_files, avg(try_cast(cell AS DOUBLE)) AS saliency
FROM (SELECT *, line AS cell FROM lines) WHERE is_temporal AND {_IS_NUMBER} GROUP BY ALL
"""


def compare_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean feature importance per model type from the saliency files of all tuning runs."""
    saliency_dir = inputs.unpack_archive(spark, data_dir, "saliency_files")
    return scoring.compare_saliency(
        spark, saliency_dir, new_temp_path(spark, "comparison")
    )["comparison"]


COMPARE_SALIENCY_SQL = f"""
{_WITH_FOLDER_SALIENCY}
SELECT *, dense_rank() OVER (ORDER BY overall DESC, feature)::INT AS feature_rank FROM (
    SELECT *, avg(importance) OVER (PARTITION BY feature) AS overall FROM (
        SELECT feature, regexp_extract(folder, '^(.+)_set_[0-9]+$', 1) AS model_type,
            avg(saliency) AS importance
        FROM by_folder WHERE model_type <> '' GROUP BY ALL
    )
)
"""
