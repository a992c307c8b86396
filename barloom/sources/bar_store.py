"""The append-only Parquet store of raw daily bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import InputError
from barloom.schemas import BAR_STORE_LINEAGE_SCHEMA
from barloom.sources import storage
from barloom.sources.tables import is_csv, create_local_table, read_table


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with ``fetched_at`` and ``run_date``; return no rows if it does not exist."""
    if is_csv(path):
        raise InputError(
            f"Cannot append to {path}: import it into a Parquet store first"
        )
    if not storage.exists(spark, path):
        return create_local_table(spark, [], BAR_STORE_LINEAGE_SCHEMA)
    return read_table(spark, path, BAR_STORE_LINEAGE_SCHEMA)


def append_bars(bars: DataFrame, path: str, run_date: dt.date | None = None) -> None:
    """Append bars to the store, creating it if needed. Existing files are never modified.

    ``bars`` must be unique on symbol and date. All of a symbol's bars are written to one file, so
    a partial write cannot advance the symbol's latest date past dates that are still missing.
    """
    (
        bars.withColumn("run_date", F.lit(run_date).cast("date"))
        .select(BAR_STORE_LINEAGE_SCHEMA.names)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .write.option("maxRecordsPerFile", 0)
        .parquet(path, mode="append")
    )
