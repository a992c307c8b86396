"""The nightly job: ingest, indicators, coverage audit and next-day forecasts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.plans.ingest import ingest_daily_bars
from barloom.plans.panel import refresh_panel
from barloom.plans.publish import audit_coverage
from barloom.plans.scoring import forecast_next_close
from barloom.schemas import (
    BAR_FEED_SCHEMA,
    BAR_STORE_SCHEMA,
    SAVED_NETWORKS_SCHEMA,
    SYMBOLS_SCHEMA,
)
from barloom.sources import storage
from barloom.sources.ledger import StageLedger
from barloom.sources.panel import read_panel
from barloom.sources.tables import read_validated_table, write_table

STATUS_INDICATORS = ("close", "sma_20", "rsi_14", "macd")
STATUS_COLUMNS = (
    "symbol",
    "rows_added",
    "end_date",
    "missing_days",
    *STATUS_INDICATORS,
    "status",
    "predicted",
)


def nightly_run(
    spark: SparkSession,
    constituents: str,
    feed: str,
    networks: str,
    store: str,
    output: str,
    run_date: dt.date,
) -> DataFrame:
    """Run all nightly stages and return one status row per stored symbol.

    ``<output>/panel`` is updated incrementally across runs. All other tables are written to
    ``<output>/<run date>/``. Each completed stage is recorded there in ``stages`` with its row
    count, and a restart for the same date skips completed stages.
    """
    read_validated_table(spark, constituents, SYMBOLS_SCHEMA)
    read_validated_table(spark, feed, BAR_FEED_SCHEMA)
    read_validated_table(spark, networks, SAVED_NETWORKS_SCHEMA)
    if storage.exists(spark, store):
        read_validated_table(spark, store, BAR_STORE_SCHEMA)

    run_dir = f"{output}/{run_date.isoformat()}"
    panel_path = f"{output}/panel"

    def run_ingest() -> DataFrame:
        tables = ingest_daily_bars(
            spark, constituents, feed, store, f"{run_dir}/ingest", run_date
        )
        return tables["store"].filter("is_new")

    ledger = StageLedger(spark, f"{run_dir}/stages")
    ledger.run_once("ingest", run_ingest)
    ledger.run_each_once(
        {
            "panel": lambda: refresh_panel(spark, store, panel_path),
            "coverage": lambda: audit_coverage(spark, store, f"{run_dir}/coverage"),
            "forecasts": lambda: forecast_next_close(
                spark, store, networks, f"{run_dir}/forecasts"
            ),
        }
    )
    status_path = f"{run_dir}/status"
    ledger.run_once(
        "status",
        lambda: write_table(
            _build_status_report(spark, run_dir, panel_path), status_path
        ),
    )
    return spark.read.parquet(status_path)


def _build_status_report(
    spark: SparkSession, run_dir: str, panel_path: str
) -> DataFrame:
    ingest_report_df, coverage_df, forecasts_df = (
        spark.read.parquet(f"{run_dir}/{stage}")
        for stage in ("ingest", "coverage", "forecasts")
    )
    latest_exprs = [F.max_by(name, "date").alias(name) for name in STATUS_INDICATORS]
    latest_df = read_panel(spark, panel_path).groupBy("symbol").agg(*latest_exprs)
    return (
        coverage_df.join(ingest_report_df, "symbol", "left")
        .join(latest_df, "symbol", "left")
        .join(forecasts_df, "symbol", "left")
        .fillna(0, "rows_added")
        .select(*STATUS_COLUMNS)
    )
