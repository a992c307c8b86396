"""Rank tables of any size without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName
from barloom.operators.partitioning import range_partition_sorted
from barloom.schemas import INT, LONG, build_schema
from barloom.sources.storage import checkpoint_table
from barloom.sources.tables import create_local_table


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based global row number in the given order, as a long.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    Only one row per partition is collected and broadcast.
    """
    # Checkpoint first, or sampling the range boundaries would compute the input a second time.
    partitioned = range_partition_sorted(checkpoint_table(df), order_by)
    partitioned = partitioned.withColumn("row_id", F.monotonically_increasing_id())
    partition_stats = sorted(
        partitioned.groupBy("block").agg(F.count("*"), F.min("row_id")).collect()
    )
    start_positions = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = create_local_table(
        df.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, _, first_id), start in zip(
                partition_stats, start_positions
            )
        ],
        build_schema(block=INT, shift=LONG),
    )
    row_number = (F.col("row_id") + F.col("shift")).alias(output_col)
    return partitioned.join(F.broadcast(offsets), "block").select(
        *df.columns, row_number
    )


def top_k_per_group(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Tasks shuffle only their top k."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_k_features(
    scores: DataFrame, score_col: str, k: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring features per group, breaking ties by feature name."""
    return top_k_per_group(scores, [F.desc(score_col), "feature"], k, by)
