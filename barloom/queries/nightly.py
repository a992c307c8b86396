"""Query that runs the nightly job against a copy of the bar store."""

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import nightly
from barloom.queries import inputs
from barloom.queries.indicators import INDICATOR_PANEL_SQL
from barloom.queries.ingest import INGEST_DAILY_BARS_SQL
from barloom.queries.profiling import COVERAGE_REPORT_SQL
from barloom.queries.scoring import FORECAST_NEXT_CLOSE_SQL
from barloom.sources.storage import new_temp_path


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, indicators, coverage audit and next-day forecasts; return a status per symbol."""
    return nightly.nightly_run(
        spark,
        constituents=inputs.path(data_dir, "constituents"),
        feed=inputs.path(data_dir, "bar_feed"),
        networks=inputs.path(data_dir, "saved_models"),
        store=inputs.copy_bar_store(spark, data_dir),
        output=new_temp_path(spark, "nightly"),
        run_date=inputs.RUN_DATE,
    )


NIGHTLY_RUN_SQL = f"""
WITH extended AS MATERIALIZED ({INGEST_DAILY_BARS_SQL})
FROM (
    WITH bar_store AS (FROM extended)
    SELECT symbol, rows_added, end_date, missing_days, close, sma_20, rsi_14, macd,
        status, predicted
    FROM (SELECT symbol, count(*) FILTER (is_new) AS rows_added FROM extended GROUP BY symbol)
    JOIN ({COVERAGE_REPORT_SQL}) USING (symbol)
    JOIN ({FORECAST_NEXT_CLOSE_SQL}) USING (symbol)
    LEFT JOIN (
        FROM ({INDICATOR_PANEL_SQL}) QUALIFY date = max(date) OVER (PARTITION BY symbol)
    ) USING (symbol)
)
"""
