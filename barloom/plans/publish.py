"""Jobs that publish bars for downstream tools and audit published tables."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barloom.operators import quality
from barloom.operators.bars import clean_bars
from barloom.operators.selection import filter_universe, nullify_non_finite
from barloom.schemas import BAR_STORE_SCHEMA, LONG, SYMBOLS_SCHEMA, build_schema
from barloom.sources.bar_files import read_by_symbol, write_by_symbol
from barloom.sources.panel import read_panel
from barloom.sources.tables import (
    Tables,
    create_local_table,
    read_validated_table,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

_ROW_COUNTS_SCHEMA = build_schema(rows_before=LONG, rows_after=LONG)


def filter_top_symbols(
    spark: SparkSession, store: str, symbol_list: str, output: str
) -> Tables:
    """Write the stored bars for the listed symbols to ``bars.csv`` and report the row counts."""
    store_df = read_table(spark, store, BAR_STORE_SCHEMA)
    filtered_df = filter_universe(
        store_df, read_validated_table(spark, symbol_list, SYMBOLS_SCHEMA)
    )
    observation = Observation()
    observed_df = nullify_non_finite(filtered_df).observe(
        observation, F.count("*").alias("rows")
    )
    bars_df = write_table(observed_df, f"{output}/bars.csv")

    row_counts = (store_df.count(), observation.get["rows"])
    log.info("Filtered %d stored rows down to %d", *row_counts)
    report_df = write_table(
        create_local_table(spark, [row_counts], _ROW_COUNTS_SCHEMA),
        f"{output}/report.csv",
    )
    return {"bars": bars_df, "report": report_df}


def export_by_symbol(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite the output folder with one date-ordered CSV file of cleaned bars per symbol."""
    write_by_symbol(clean_bars(read_table(spark, store, BAR_STORE_SCHEMA)), output)
    return read_by_symbol(spark, output)


def audit_coverage(
    spark: SparkSession,
    table: str,
    output: str,
    kind: Literal["store", "panel"] = "store",
) -> DataFrame:
    """Write each symbol's date range and missing weekdays for a bar store or an indicator panel."""
    df = (
        read_panel(spark, table)
        if kind == "panel"
        else read_table(spark, table, BAR_STORE_SCHEMA)
    )
    return write_table(quality.coverage_report(df), output)


def audit_store(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write a per-symbol report of missing values, duplicate rows and dates with conflicting bars."""
    return write_table(
        quality.store_quality_audit(read_table(spark, store, BAR_STORE_SCHEMA)), output
    )


def reconcile_tables(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    left_name: str = "left_count",
    right_name: str = "right_count",
) -> DataFrame:
    """Write a comparison of per-symbol row counts for any two tables with a symbol column."""
    tables = (
        read_validated_table(spark, path, SYMBOLS_SCHEMA) for path in (left, right)
    )
    return write_table(
        quality.reconcile_counts(*tables, (left_name, right_name)), output
    )
