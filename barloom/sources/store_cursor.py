"""Track which bar store files have already been processed into a derived table."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.schemas import BAR_STORE_SCHEMA, LONG, STRING, TIMESTAMP, build_schema
from barloom.sources import storage
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import read_table

_FILE_LISTING_SCHEMA = build_schema(
    name=STRING, path=STRING, length=LONG, modified=TIMESTAMP, settings=STRING
)


class IncrementalBatch(NamedTuple):
    """Rows from new files, and whether the store has been append-only since the last run."""

    rows: DataFrame
    only_added: bool


@contextmanager
def unseen_rows(
    spark: SparkSession, store: str, table: str, settings: str
) -> Iterator[IncrementalBatch | None]:
    """Yield the rows of store files not yet processed into ``table``, or None if there are none.

    A rewritten file counts as new, as does every file when ``settings`` differs from the last run.
    Files are marked as processed only when the ``with`` block succeeds, so a failed job retries
    them. Do any full read of the store inside the block, so it includes every file listed here.
    """
    storage.require_exists(spark, store)
    listing_df = spark.read.load(store, "binaryFile").select(
        "_metadata.file_name", "path", "length", "modificationTime", F.lit(settings)
    )
    listing_df = listing_df.toDF(*_FILE_LISTING_SCHEMA.names)
    processed_files = KeyedTable(
        spark, f"{table}/_store_files", _FILE_LISTING_SCHEMA, ("path",)
    )
    store_df = read_table(spark, store, BAR_STORE_SCHEMA)
    if not processed_files.exists():
        yield IncrementalBatch(store_df, only_added=False)
    else:
        added, removed = _diff_file_listings(listing_df, processed_files.read())
        if not added:
            yield None
            return
        yield IncrementalBatch(
            store_df.filter(F.col("_metadata.file_name").isin(added)),
            only_added=not removed,
        )
    processed_files.replace(listing_df)


def _diff_file_listings(
    current_df: DataFrame, previous_df: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the names of added and removed files. A modified file appears in both lists."""
    union_df = current_df.withColumn("change", F.lit(1)).union(
        previous_df.withColumn("change", F.lit(-1))
    )
    changes_df = union_df.groupBy(_FILE_LISTING_SCHEMA.names).agg(
        F.sum("change").alias("change")
    )
    changed_files = (
        changes_df.filter(F.col("change") != 0).select("name", "change").collect()
    )
    added = [name for name, change in changed_files if change > 0]
    return added, [name for name, change in changed_files if change < 0]
