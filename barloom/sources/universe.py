"""The symbol universe: index constituents and a manually curated list of the top ones by weight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.scalar import parse_percentage
from barloom.schemas import LONG, STRING, SYMBOLS_SCHEMA, build_schema
from barloom.sources.tables import read_csv

_RANKED_WEIGHTS_SCHEMA = build_schema(
    SYMBOLS_SCHEMA, list_rank=LONG, index_weight=STRING
)


def read_universe(
    spark: SparkSession, constituents_path: str, top_list_path: str
) -> DataFrame:
    """Return one row per symbol found in either CSV file. Symbols are not normalized.

    ``listings`` is the symbol's number of constituent rows. ``top_rank`` is its best rank in the
    top list and ``index_weight`` is the weight at that rank, as a fraction.
    """
    constituents_df = (
        read_csv(spark, constituents_path, SYMBOLS_SCHEMA, multi_line=True)
        .groupBy("symbol")
        .agg(F.count("*").alias("listings"))
    )
    ranked_df = (
        read_csv(spark, top_list_path, _RANKED_WEIGHTS_SCHEMA, multi_line=True)
        .groupBy("symbol")
        .agg(
            F.min("list_rank").alias("top_rank"),
            F.min_by(parse_percentage("index_weight"), "list_rank").alias(
                "index_weight"
            ),
        )
    )
    return (
        constituents_df.join(ranked_df, "symbol", "full")
        .filter(F.col("symbol") != "")
        .fillna(0, "listings")
    )
