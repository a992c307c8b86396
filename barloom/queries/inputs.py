"""Loaders for the tables in a data directory and the derived inputs shared by most queries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.operators.bars import clean_bars
from barloom.operators.indicators import build_indicator_panel, prepare_panel_bars
from barloom.plans.panel import write_panel
from barloom.sources.storage import create_scratch_dir
from barloom.sources.tables import read_table, write_table
from barloom.sources.text_files import unpack_files

# Snapshot date of the data directory. The trading session for this date is still open.
RUN_DATE = dt.date(2022, 3, 17)

TABLE_SCHEMAS = {
    "bar_feed": schemas.BAR_FEED_SCHEMA,
    "bar_files": schemas.FILE_ARCHIVE_SCHEMA,
    "bar_store": schemas.BAR_STORE_SCHEMA,
    "constituents": schemas.CONSTITUENTS_SCHEMA,
    "exchange_calendar": schemas.EXCHANGE_CALENDAR_SCHEMA,
    "forecast_log": schemas.FORECAST_LOG_SCHEMA,
    "model_tensors": schemas.MODEL_TENSORS_SCHEMA,
    "run_configs": schemas.RUN_CONFIGS_SCHEMA,
    "saliency_files": schemas.FILE_ARCHIVE_SCHEMA,
    "saved_models": schemas.SAVED_NETWORKS_SCHEMA,
    "top_list": schemas.TOP_LIST_SCHEMA,
    "trades": schemas.TRADES_SCHEMA,
    "wide_downloads": schemas.WIDE_DOWNLOADS_SCHEMA,
}


def path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def get_table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the Parquet paths of the named tables."""
    return [path(data_dir, name) for name in names]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return read_table(spark, path(data_dir, name), TABLE_SCHEMAS[name])


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables with their declared schemas."""
    return [load_table(spark, data_dir, name) for name in names]


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar store, cleaned and deduplicated to one bar per symbol and date."""
    return clean_bars(load_table(spark, data_dir, "bar_store"))


def load_panel(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = schemas.PANEL_NUMERIC_COLUMNS,
) -> DataFrame:
    """Build the indicator panel with the key columns and the requested ``columns``."""
    return build_indicator_panel(
        prepare_panel_bars(load_table(spark, data_dir, "bar_store")), columns
    )


def write_temp_panel(spark: SparkSession, data_dir: str) -> str:
    """Write a new panel to a temporary path and return it, for jobs that read a stored panel."""
    panel_path = f"{create_scratch_dir(spark)}/panel"
    write_panel(load_table(spark, data_dir, "bar_store"), panel_path)
    return panel_path


def copy_bar_store(spark: SparkSession, data_dir: str) -> str:
    """Copy the bar store to a temporary path and return it, for jobs that append to the store."""
    store_path = f"{create_scratch_dir(spark)}/store"
    write_table(load_table(spark, data_dir, "bar_store"), store_path)
    return store_path


def unpack_archive(spark: SparkSession, data_dir: str, name: str) -> str:
    """Extract the files in an archive table to a temporary directory and return its path."""
    output_dir = create_scratch_dir(spark)
    unpack_files(load_table(spark, data_dir, name), output_dir)
    return output_dir
