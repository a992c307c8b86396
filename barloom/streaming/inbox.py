"""Helpers for reading incoming files as a stream and replaying a stored table through a stream."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barloom.sources import storage


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's Parquet files, oldest first. By default one batch reads all of them."""
    storage.require_exists(spark, inbox)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def start_available_now(
    writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that processes all data available since its checkpoint and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_stream(
    df: DataFrame,
    inbox: str,
    arrival: Column,
    run: Callable[[], DataFrame],
    num_chunks: int = 3,
) -> DataFrame:
    """Backfill a stream's output from historical data, and return the result of the last ``run``.

    The table is appended to the inbox in chunks of similar size, calling ``run`` after each.
    ``arrival`` is a non-null integer column that orders the rows; ties go in the same chunk.
    """
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries or ())), None]):
        chunk_df = df if lower is None else df.filter(arrival > lower)
        chunk_df = chunk_df if upper is None else chunk_df.filter(arrival <= upper)
        chunk_df.write.parquet(inbox, mode="append")
        result_df = run()
    return result_df
