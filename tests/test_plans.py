"""Physical plan tests that guard against scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from barloom.operators.bars import deduplicate_valid_trades
from barloom.operators.partitioning import range_partition_sorted
from barloom.operators.samples import build_flat_samples
from barloom.queries import inputs
from barloom.queries.catalog import QUERIES

NEVER = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("union_bar_sources", 0),
        ("clean_bars", 1),
        ("flatten_downloads", 1),
        ("missing_business_days", 1),
        ("approx_trade_profile", 1),
        ("attention_profile", 1),
        ("bollinger_bands", 2),
        ("rolling_statistics", 2),
        ("macd_lines", 2),
        ("wilder_indicators", 2),
        ("map_series_isolated", 2),
        ("rsi_histogram_by_symbol", 3),
        ("make_sequences", 2),
        ("walk_forward_folds", 2),
        ("holdout_lag1", 2),
        ("walk_forward_lag1", 2),
        ("correlation_by_symbol", 3),
        ("approx_describe", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_forbidden_nodes(
    spark, small_dir, plan, name, shuffles
):
    plan_text = plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"- Exchange ", plan_text)) == shuffles
    assert not [node for node in NEVER if node in plan_text]


def test_panel_pushes_down_start_date_and_aggregates_before_first_shuffle(
    spark, small_dir, plan
):
    plan_text = plan(inputs.load_panel(spark, small_dir))
    assert "GreaterThanOrEqual(date" in plan_text
    assert plan_text.rindex("partial_max") > plan_text.rindex("Exchange")
    assert (plan_text.count("- Window "), plan_text.count("FlatMapGroupsInArrow")) == (
        2,
        1,
    )


def test_panel_without_macd_uses_no_arrow_udfs(spark, small_dir, plan):
    assert "Arrow" not in plan(inputs.load_panel(spark, small_dir, ["rsi_14", "obv"]))


def test_missing_business_days_reads_only_key_columns(spark, small_dir, plan):
    plan_text = plan(QUERIES["missing_business_days"](spark, small_dir))
    assert "ReadSchema: struct<date:timestamp,symbol:string>" in plan_text


def test_range_partitioning_balances_trades_with_same_symbol_and_timestamp(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(40_000).select(
        F.col("id").alias("trade_id"),
        F.lit("HOT").alias("symbol"),
        F.timestamp_seconds(F.lit(0)).alias("traded_at"),
        F.lit(1.0).alias("price"),
        F.lit(1).alias("shares"),
    )
    partitioned_df = range_partition_sorted(
        deduplicate_valid_trades(skewed_df), ("symbol", "traded_at", "trade_id")
    )
    assert (
        partitioned_df.groupBy("block").count().agg(F.max("count")).first()[0] < 8_000
    )
