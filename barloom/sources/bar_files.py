"""CSV I/O for daily bars: read exports from other tools and write one file per symbol."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.dates import parse_utc_date
from barloom.functions.scalar import is_decimal, parse_decimal, parse_long
from barloom.schemas import DAILY_BARS_SCHEMA, PRICE_COLUMNS
from barloom.sources import storage
from barloom.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from barloom.sources.text_files import read_lines

# Lowercase tokens that represent a missing numeric value in CSV exports.
NUMERIC_NULL_TOKENS = ("", "nan", "inf", "-inf")


def read_bar_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse a directory's ``.csv`` files into one row per data line, matching columns by header.

    Each row has ``file_path``, ``line_no`` and the typed bar columns. Malformed lines have a
    rejection ``reason`` and their raw text in ``line``; both are null for valid lines.
    """
    lines = read_lines(spark, input_dir, "*.csv").filter(
        F.col("line") != F.col("header")
    )
    split_lines = lines.withColumns(
        {
            "names": F.split(F.trim(F.lower("header")), " *, *"),
            "fields": F.split("line", ","),
        }
    )
    raw_bars = split_lines.withColumns(
        {f"{name}_text": _get_csv_field(name) for name in DAILY_BARS_SCHEMA.names}
    )
    parsed_bars = raw_bars.withColumns(
        {
            "symbol": F.col("symbol_text"),
            "date": parse_utc_date("date_text"),
            **{name: parse_decimal(f"{name}_text") for name in PRICE_COLUMNS},
            "volume": parse_long("volume_text"),
        }
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return parsed_bars.withColumn("reason", _rejection_reason_expr()).select(
        "file_path",
        F.col("line_no").cast("long"),
        *DAILY_BARS_SCHEMA.names,
        "reason",
        rejected_line,
    )


def _get_csv_field(name: str) -> Column:
    field_index = F.array_position("names", name).cast("int") - 1
    return F.coalesce(F.trim(F.get("fields", field_index)), F.lit(""))


def _rejection_reason_expr() -> Column:
    def has_value(name: str) -> Column:
        return ~F.lower(f"{name}_text").isin(*NUMERIC_NULL_TOKENS)

    reason = (
        F.when(F.size("fields") != F.size("names"), "wrong_field_count")
        .when(F.col("symbol") == "", "empty_symbol")
        .when(F.col("date").isNull(), "unreadable_date")
    )
    for name in PRICE_COLUMNS:
        reason = reason.when(
            ~is_decimal(f"{name}_text") & has_value(name), f"unreadable_{name}"
        )
    return reason.when(
        F.col("volume").isNull() & has_value("volume"), "unreadable_volume"
    )


def write_by_symbol(df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one date-sorted CSV file, with header, per symbol partition.

    Symbols are URL-encoded so that ``symbol=<symbol>`` is always a valid directory name.
    """
    storage.require_safe_to_overwrite(df.sparkSession, output_dir)
    (
        df.withColumn("symbol", F.url_encode("symbol"))
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .write.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=0, partitionOverwriteMode="static"
        )
        .partitionBy("symbol")
        .csv(output_dir, mode="overwrite")
    )


def read_by_symbol(
    spark: SparkSession, input_dir: str, schema: StructType = DAILY_BARS_SCHEMA
) -> DataFrame:
    """Read the output of ``write_by_symbol``, adding each row's 1-based ``line_no`` in its file."""
    storage.require_exists(spark, input_dir)
    # Files read with multiLine are never split, so the generated IDs increase in line order.
    df = spark.read.options(**CSV_READ_OPTIONS, multiLine=True).csv(input_dir, schema)
    indexed_df = df.withColumns(
        {
            "symbol": F.coalesce(F.url_decode("symbol"), F.lit("")),
            "id": F.monotonically_increasing_id(),
        }
    )
    line_no = F.row_number().over(Window.partitionBy("symbol").orderBy("id"))
    return indexed_df.select(*schema.names, line_no.cast("long").alias("line_no"))
