"""Read and write Parquet tables and CSV tables with headers. Reads use an explicit schema.

A path that ends in ``.csv`` is a CSV file or a directory of part files. Any other path is Parquet.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from csv import reader as csv_rows
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from barloom.concurrency import run_concurrently
from barloom.errors import SchemaError
from barloom.functions.dates import to_utc_date
from barloom.functions.scalar import parse_long
from barloom.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP
from barloom.sources import storage

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
# An empty field always reads as null. A custom nullValue preserves a quoted "" as an empty string.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0", "timeZone": "UTC"}
_NON_FINITE_CSV_OPTIONS = {
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_CSV_PARSE_TYPES = {DATE: TIMESTAMP, TIMESTAMP: TIMESTAMP, DOUBLE: DOUBLE}

Tables = dict[str, DataFrame]


def is_csv(path: str) -> bool:
    """Return whether the path refers to a CSV table."""
    return path.rstrip("/").lower().endswith(".csv")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, matching them by name regardless of order and case."""
    storage.require_exists(spark, path)
    if is_csv(path):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read a CSV table, failing on missing columns, malformed values or mismatched headers.

    Integers may be written as '500.0' and dates as timestamps. ``multi_line`` allows line
    breaks inside quoted fields, but prevents files from being split across tasks.
    """
    storage.require_exists(spark, path)
    options = {**CSV_READ_OPTIONS, **_NON_FINITE_CSV_OPTIONS, "multiLine": multi_line}
    files = spark.read.text(path).inputFiles()
    header = _read_header_columns(spark, files)
    if missing_columns := [name for name in schema.names if name not in header]:
        raise SchemaError(f"{path} has no column named {', '.join(missing_columns)}")

    parse_types = {
        field.name: _CSV_PARSE_TYPES.get(field.dataType, STRING) for field in schema
    }
    file_schema = StructType(
        [StructField(name, parse_types.get(name, STRING)) for name in header]
    )
    # The schema is applied by position, so with multiple files Spark must validate each header.
    options["enforceSchema"] = len(files) == 1
    raw_df = spark.read.options(**options).csv(path, file_schema, mode="FAILFAST")
    return raw_df.select(
        [_cast_to_declared_type(field, path).alias(field.name) for field in schema]
    )


def _read_header_columns(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Read the first header, lowercased, without a job. Blank and duplicate names become _c<i>."""
    line = next(
        filter(None, (storage.read_first_line(spark, file) for file in sorted(files))),
        "",
    )
    names = next(csv_rows([line.lower()]))
    return [
        name if name and names.count(name) == 1 else f"_c{i}"
        for i, name in enumerate(names)
    ]


def _cast_to_declared_type(field: StructField, path: str) -> Column:
    column = F.col(field.name)
    if field.dataType == DATE:
        return to_utc_date(column)
    if field.dataType in (STRING, TIMESTAMP, DOUBLE):
        return column
    cast_attempts = [column.try_cast(field.dataType)]
    if field.dataType in (INT, LONG):
        cast_attempts.append(parse_long(column).try_cast(field.dataType))
    parse_error = F.raise_error(
        F.concat(F.lit(f"{path}: unreadable {field.name}: "), column)
    )
    return F.when(column.isNotNull(), F.coalesce(*cast_attempts, parse_error))


def read_validated_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_table``, but also validate a Parquet footer against the declared schema."""
    df = read_table(spark, path, schema)
    if not is_csv(path):
        actual_types = {
            name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes
        }
        if mismatches := [
            f"{name} {dtype}"
            for name, dtype in df.dtypes
            if actual_types.get(name) != dtype
        ]:
            raise SchemaError(f"{path} has no column {', '.join(mismatches)}")
    return df


def get_parquet_options(schema: StructType, compact: bool = False) -> dict:
    """Return Parquet writer options. ``compact`` uses slower zstd compression, for large tables."""
    options = {"compression": "zstd"} if compact else {}
    # Prices and volumes have high cardinality, so dictionary encoding is wasted work.
    for field in schema:
        if field.dataType in (DOUBLE, LONG):
            options[f"parquet.enable.dictionary#{field.name}"] = False
        elif field.dataType == BinaryType():
            # A serialized model can be megabytes, so 100 rows would exceed the row group size.
            options["parquet.page.size.row.check.min"] = 1
    return options


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    storage.require_safe_to_overwrite(table.sparkSession, path)
    reader = table.sparkSession.read.schema(table.schema)
    writer = (table.coalesce(1) if table.isLocal() else table).write.partitionBy(
        *partition_by
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if is_csv(path):
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
        return (
            reader.options(**CSV_READ_OPTIONS, multiLine=True)
            .csv(path)
            .select(table.columns)
        )
    writer.options(**get_parquet_options(table.schema, compact)).parquet(path)
    return reader.parquet(path).select(table.columns)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    csv: bool = False,
    compact: bool = False,
) -> Tables:
    """Write independent tables as concurrent Spark jobs, each to ``output_dir/<name>``.

    Pass a table as a callable if building it triggers jobs. Returns the tables read back from
    storage, keyed by name without any ``.csv`` suffix. ``csv`` appends that suffix to every path.
    """
    if csv:
        tables = {f"{name}.csv": table for name, table in tables.items()}

    def build_and_write(name: str) -> DataFrame:
        table = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
        return write_table(table, f"{output_dir}/{name}", compact=compact)

    write_jobs = {
        name.removesuffix(".csv"): partial(build_and_write, name) for name in tables
    }
    return run_concurrently(spark, write_jobs)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to shared scratch storage so it is computed once and survives executor loss."""
    return write_table(table, f"{storage.create_scratch_dir(table.sparkSession)}/table")


@contextmanager
def kept_on_disk(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a table on executor disks for the duration of the ``with`` block."""
    try:
        yield table.persist(StorageLevel.DISK_ONLY)
    finally:
        table.unpersist()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation, e.g. of fitted parameters, that is read without any tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_table(df: DataFrame) -> DataFrame:
    """Collect a table into a local relation. Its size should not grow with the input row count."""
    return create_local_table(df.sparkSession, df.collect(), df.schema)
