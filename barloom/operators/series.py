"""Helpers for running Python on each symbol's daily series, which is small enough for one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.partitioning import repartition_by_keys
from barloom.schemas import DOUBLE, LONG, STRING, build_schema

SeriesFunction = Callable[[pd.DataFrame], Mapping[str, Any] | pd.DataFrame]


def to_float_array(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a numeric column to a float64 array, mapping nulls to NaN."""
    return table[column].to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_float_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, mapping nulls to NaN."""
    return np.column_stack([to_float_array(table, column) for column in columns])


def split_batch_by_symbol(batch: pa.RecordBatch) -> list[tuple[str, pa.RecordBatch]]:
    """Split a batch sorted by symbol into one zero-copy slice per symbol."""
    runs = pc.run_end_encode(batch["symbol"])
    slices = [
        batch[start:end] for start, end in pairwise([0, *runs.run_ends.to_pylist()])
    ]
    return list(zip(runs.values.to_pylist(), slices, strict=True))


def format_error(error: Exception) -> str:
    """Format an exception as the message for an error row."""
    return f"{type(error).__name__}: {error}"


def with_series_columns(
    panel_df: DataFrame,
    compute_fn: Callable[..., Sequence[np.ndarray]],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add double columns from per-symbol recursive calculations that window functions cannot express.

    ``compute_fn`` receives one date-ordered array per input column and returns one per output
    column. NaN represents null in both directions. A panel that is already partitioned by symbol
    is not shuffled again.
    """

    def append_columns(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        results = compute_fn(*(to_float_array(series, name) for name in input_cols))
        new_columns = [pa.array(values, from_pandas=True) for values in results]
        return pa.table(
            [*series.columns, *new_columns], names=[*series.column_names, *output_cols]
        )

    schema = build_schema(panel_df.schema, **dict.fromkeys(output_cols, DOUBLE))
    return panel_df.groupBy("symbol").applyInArrow(append_columns, schema)


def apply_per_symbol(
    panel_df: DataFrame, func: SeriesFunction, result_schema: StructType
) -> DataFrame:
    """Apply a function to each symbol's date-ordered rows, isolating failures per symbol.

    ``func`` returns a mapping (one row) or a pandas DataFrame (any number of rows) with the columns
    of ``result_schema``. The output has ``symbol``, ``row_count``, ``status`` 'ok', the result
    columns and a null ``message``. If ``func`` raises or returns an invalid result, the symbol gets
    one row with ``status`` 'error', null results and the cause in ``message``.
    """
    metadata_schema = build_schema(symbol=STRING, row_count=LONG, status=STRING)
    schema = build_schema(metadata_schema, result_schema.toNullable(), message=STRING)
    arrow_schema = to_arrow_schema(schema)

    def build_result_table(
        series: pa.Table, records: list[dict], **status_fields: str
    ) -> pa.Table:
        metadata = {
            "symbol": series["symbol"][0].as_py(),
            "row_count": series.num_rows,
            **status_fields,
        }
        rows = [record | metadata for record in records]
        columns = [
            pa.array(
                [row.get(field.name) for row in rows], field.type, from_pandas=True
            )
            for field in arrow_schema
        ]
        return pa.table(columns, schema=arrow_schema)

    def process_symbol(series: pa.Table) -> pa.Table:
        try:
            result = func(series.sort_by("date").to_pandas())
            rows = (
                result.to_dict("records")
                if isinstance(result, pd.DataFrame)
                else [result]
            )
            records = [
                {name: row[name] for name in result_schema.names} for row in rows
            ]
            return build_result_table(series, records, status="ok")
        except Exception as error:
            return build_result_table(
                series, [{}], status="error", message=format_error(error)
            )

    return (
        repartition_by_keys(panel_df, "symbol")
        .groupBy("symbol")
        .applyInArrow(process_symbol, schema)
    )
