"""Readers for the per-symbol saliency files written by tuning runs, one directory per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.scalar import parse_decimal
from barloom.sources.text_files import read_lines

_FEATURE_FILE_PATTERN = r"^[^/]+/saliency_(?!time_)[^/]*\.csv\z"
_TIME_FILE_PATTERN = r"^[^/]+/saliency_time_[^/]*\.csv\z"


def read_feature_saliency(spark: SparkSession, root: str) -> DataFrame:
    """Return the mean ``saliency`` per ``folder``, ``file_path`` and ``feature``.

    Reads ``<folder>/saliency_<symbol>.csv``, whose header lists the features and a ``ticker``.
    Lines with the wrong number of fields and values that are not finite numbers are ignored.
    """
    lines_df = _read_run_lines(
        spark, root, "saliency_*.csv", _FEATURE_FILE_PATTERN
    ).withColumns({"feature": F.split("header", ","), "cell": F.split("line", ",")})
    return (
        lines_df.filter(F.size("feature") == F.size("cell"))
        .select("folder", "file_path", F.inline(F.arrays_zip("feature", "cell")))
        .filter(F.col("feature") != "ticker")
        .groupBy("folder", "file_path", "feature")
        .agg(F.avg(parse_decimal("cell")).alias("saliency"))
        .filter(F.col("saliency").isNotNull())
    )


def read_time_saliency(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``saliency`` per ``folder``, ``file_path`` and ``step``.

    Reads ``<folder>/saliency_time_<symbol>.csv``, which has one line per step, oldest first. An
    unparseable line is dropped but still counts toward the step index.
    """
    steps_df = _read_run_lines(
        spark, root, "saliency_time_*.csv", _TIME_FILE_PATTERN
    ).select(
        "folder",
        "file_path",
        (F.col("line_no") - 1).cast("int").alias("step"),
        parse_decimal("line").alias("saliency"),
    )
    return steps_df.filter(F.col("saliency").isNotNull())


def _read_run_lines(
    spark: SparkSession, root: str, name_glob: str, path_regex: str
) -> DataFrame:
    lines_df = read_lines(spark, root, name_glob).filter(
        F.col("file_path").rlike(path_regex)
    )
    return lines_df.withColumn("folder", F.substring_index("file_path", "/", 1))
