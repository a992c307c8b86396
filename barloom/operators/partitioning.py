"""Explicit partitioning for cases where Spark's defaults are a poor fit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName
from barloom.sources.storage import checkpoint_table

_LEAST_BYTES_PER_TASK = 4 << 20
_MOST_BUCKETS = 100_000


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_partition_count(rows: DataFrame, tasks_per_core: int = 1) -> int:
    """Return the shuffle partition count, reduced for small tables but enough to use all cores."""
    spark = rows.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_count = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_based_count = min(
        configured_count, _estimate_size_bytes(rows) // _LEAST_BYTES_PER_TASK
    )
    return max(size_based_count, tasks_per_core * spark.sparkContext.defaultParallelism)


def estimate_bucket_count(
    table: DataFrame, bytes_per_bucket: int = _LEAST_BYTES_PER_TASK
) -> int:
    """Estimate a bucket count for a stored table that keeps buckets small and uses all cores."""
    size_based_count = min(
        _estimate_size_bytes(table) // bytes_per_bucket, _MOST_BUCKETS
    )
    return max(size_based_count, table.sparkSession.sparkContext.defaultParallelism)


def repartition_by_keys(
    rows: DataFrame, *keys: str, tasks_per_core: int = 1, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` for work that is compute-heavy relative to its input size.

    An explicit partition count prevents adaptive query execution from coalescing the partitions.
    """
    return rows.repartition(
        tasks or estimate_partition_count(rows, tasks_per_core), *keys
    )


def range_partition_sorted(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition into sorted partitions of similar size, with the partition ID in ``block``.

    Range boundaries are sampled, so the result is checkpointed to ensure that a retried task
    sees the same rows in its partition.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_table(sorted_df.withColumn("block", F.spark_partition_id()))
