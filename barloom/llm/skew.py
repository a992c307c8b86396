"""Skew-resistant per-key aggregations and joins, for data with hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *id_cols: ColumnOrName) -> DataFrame:
    """Add a deterministic ``salt`` column that spreads a key's rows across shuffle partitions."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*id_cols), get_shuffle_partitions(df.sparkSession))
    )


def salted_min_or_max(
    df: DataFrame,
    key_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate a column with ``F.min`` or ``F.max``, returning one row per observed key and salt.

    ``of_salt`` and any ``extra_aggs`` are computed per key and salt, and ``of_key`` over all rows
    of the key. Joining the result back on key and salt spreads a hot key across all tasks without
    replicating rare keys.
    """
    partial_df = df.groupBy(key_col, "salt").agg(
        agg_func(value_col).alias("of_salt"), *extra_aggs
    )
    return partial_df.withColumn(
        "of_key", agg_func("of_salt").over(Window.partitionBy(key_col))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left join keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def with_cumulative_offset(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add ``offset``, the cumulative size of the preceding rows in the same group.

    ``bucket`` numbers consecutive ranges of the sort order. Each bucket is summed independently
    and shifted by the totals of the preceding buckets, so no window partition holds more than one
    bucket of a group's rows. Keys must not be null.
    """
    keys = [*group_by, "stretch"]
    sized_df = df.withColumns({"stretch": bucket, "own": size})

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    totals_df = sized_df.groupBy(*keys).agg(F.sum("own").alias("total"))
    shifts_df = totals_df.select(
        *keys, sum_preceding("total", group_by, ["stretch"]).alias("shift")
    )
    joined_df = sized_df.withColumn(
        "within", sum_preceding("own", keys, order_by)
    ).join(shifts_df, keys)
    return joined_df.select(
        *df.columns, (F.col("shift") + F.col("within")).alias("offset")
    )
