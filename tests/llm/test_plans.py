"""Tests for the corpus operators' physical plans and their handling of skewed keys."""

import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.skew import salted_min_or_max, with_cumulative_offset, with_salt
from tests.builders import collect_sorted_tuples

NEVER = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


@pytest.mark.parametrize("query", [queries.token_counts, queries.piece_round_trip])
def test_text_queries_use_one_arrow_udf_node_and_no_shuffle(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_vector_search_applies_partial_top_k_before_shuffle(spark, small_dir, capsys):
    queries.top_integer_products(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "5, Partial" in plan and not [
        operator for operator in NEVER if operator in plan
    ]


def test_salting_spreads_hot_key_without_replicating_rare_key(spark):
    df = spark.range(8001).withColumn(
        "key", F.when(F.col("id") > 0, "hot").otherwise("rare")
    )
    salted_df = with_salt(df, "id")
    assert (
        salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 1200
    )
    max_df = salted_min_or_max(salted_df, "key", "id", F.max)
    assert collect_sorted_tuples(max_df, "key", "of_key") == [("hot", 8000)] * 8 + [
        ("rare", 0)
    ]


def test_cumulative_offset_continues_across_buckets(spark):
    df = spark.range(100).withColumn("group", F.lit(1))
    offsets_df = with_cumulative_offset(
        df, ["group"], F.floor(F.col("id") / 7), ["id"], F.col("id")
    )
    assert collect_sorted_tuples(offsets_df, "id", "offset") == [
        (n, n * (n - 1) // 2) for n in range(100)
    ]
