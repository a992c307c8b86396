"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.queries.inputs import TABLE_SCHEMAS, path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def sql_frame(data_dir: str, statement: str) -> pd.DataFrame:
    """Return a SQL result in pandas, sorted by symbol and date. It is cached; do not mutate it."""
    return (
        run_sql(data_dir, statement)
        .to_pandas()
        .sort_values(["symbol", "date"], ignore_index=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, with absolute and relative tolerance for floats."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        while pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            values = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
