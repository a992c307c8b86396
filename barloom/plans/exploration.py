"""Exploratory data analysis report: a panel summary and the data for each chart."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barloom.concurrency import run_concurrently
from barloom.operators import correlation, histograms, profile, quality
from barloom.operators.indicators import rolling_statistics_from_panel
from barloom.operators.selection import select_features
from barloom.schemas import PANEL_NUMERIC_COLUMNS
from barloom.sources.panel import read_bucketed_panel
from barloom.sources.tables import (
    Tables,
    collect_to_local_table,
    materialize,
    write_tables,
)

KEY_INDICATORS = ("rsi_14", "macd", "atr_14")
PRICE_BAND_SERIES = ("close", "sma_20", "bb_upper", "bb_lower")
MACD_SERIES = ("close", "macd", "macd_signal", "macd_hist")


def explore_panel(spark: SparkSession, panel: str, output: str) -> Tables:
    """Profile a stored panel. Each run overwrites all report tables."""
    panel_df = read_bucketed_panel(spark, panel)
    direct_tables = {
        "rsi_histograms": lambda: histograms.histogram_by_symbol(panel_df, "rsi_14"),
        "rolling_series": lambda: rolling_statistics_from_panel(panel_df),
        "price_band_series": lambda: select_features(panel_df, PRICE_BAND_SERIES),
        "macd_series": lambda: select_features(panel_df, MACD_SERIES),
    }
    write_jobs = {
        "derived": lambda: _write_statistics(panel_df, output),
        "direct": lambda: write_tables(spark, output, direct_tables, compact=True),
    }
    results = run_concurrently(spark, write_jobs)
    return results["derived"] | results["direct"]


def _write_statistics(panel_df: DataFrame, output: str) -> Tables:
    """Write the tables derived from one quartile computation and one pass for the moments.

    The moments pass reads every column, so it also collects the totals for the summary.
    """
    spark = panel_df.sparkSession
    columns = PANEL_NUMERIC_COLUMNS
    observation = Observation()
    observed_df = quality.summarizing(panel_df, observation)
    stats_jobs = {
        "quartiles": lambda: profile.compute_quartiles(panel_df, columns),
        "by_symbol": lambda: materialize(
            correlation.symbol_moments(observed_df, columns)
        ),
    }
    quartiles, symbol_moments_df = run_concurrently(spark, stats_jobs).values()
    pair_moments_df = collect_to_local_table(
        correlation.pair_moments(panel_df, columns, symbol_moments_df)
    )
    corr_matrix_df = correlation.correlation_matrix(panel_df, columns, pair_moments_df)
    symbol_stats_df = correlation.column_moments(symbol_moments_df, columns, "symbol")
    overall_stats_df = correlation.column_moments(pair_moments_df, columns)

    def get_column_stats(stats_df: DataFrame, column: str) -> DataFrame:
        return stats_df.filter(F.col("column_name") == column).drop("column_name")

    return_range = (
        get_column_stats(overall_stats_df, "daily_return").select("min", "max").first()
    )
    mean_volatility = F.col("mean").alias("mean_volatility")
    volatility_df = get_column_stats(symbol_stats_df, "volatility_20").select(
        "symbol", "n", mean_volatility
    )
    tables = {
        "summary": lambda: quality.dataset_summary(panel_df, observation),
        "volatility_ranking": lambda: profile.with_volatility_rank(volatility_df),
        "return_histogram": lambda: histograms.histogram(
            panel_df, "daily_return", extremes=return_range
        ),
        "numeric_statistics": profile.join_summary_stats(overall_stats_df, quartiles),
        "box_statistics": profile.compute_box_stats(
            panel_df, KEY_INDICATORS, quartiles
        ),
        "correlations": corr_matrix_df,
        "top_correlations": correlation.top_correlations(corr_matrix_df, columns),
        "correlations_by_symbol": correlation.correlation_by_symbol(
            panel_df, columns, symbol_moments_df
        ),
        "close_by_symbol": get_column_stats(symbol_stats_df, "close"),
    }
    return write_tables(spark, output, tables)
