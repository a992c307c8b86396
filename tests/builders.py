"""Builders for small synthetic test inputs. All symbols and prices are fictional."""

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.schemas import DAILY_BARS_SCHEMA
from barloom.sources.tables import create_local_table

NAN, INF = float("nan"), float("inf")

day = dt.date.fromisoformat


def instant(text: str) -> dt.datetime:
    """Parse an ISO timestamp as UTC."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_bars(
    symbol: str, closes: Sequence, volumes: Sequence = (), start: str = "2020-01-01"
) -> list:
    """Build clean bars on consecutive weekdays, with open = close and high/low = close +/- 1."""
    dates = pd.bdate_range(start, periods=len(closes)).date
    return [
        (
            symbol,
            date,
            *((None,) * 4 if close is None else (close, close + 1, close - 1, close)),
            volume,
        )
        for date, close, volume in zip(
            dates, closes, volumes or [100] * len(closes), strict=True
        )
    ]


def make_random_walk(
    symbol: str, num_days: int, start: str = "2020-01-01", seed: int = 0
) -> list:
    """Build clean bars on consecutive weekdays, with prices following a geometric random walk."""
    rng = np.random.default_rng(seed)
    closes = (50 * np.exp(np.cumsum(rng.normal(0, 0.02, num_days)))).round(2)
    opens = (closes * rng.normal(1, 0.01, num_days)).round(2)
    highs = (np.maximum(opens, closes) + rng.random(num_days)).round(2)
    lows = (np.minimum(opens, closes) - rng.random(num_days)).round(2)
    columns = (opens, highs, lows, closes, rng.integers(1_000, 900_000, num_days))
    dates = pd.bdate_range(start, periods=num_days).date
    return [
        (symbol, *bar) for bar in zip(dates, *(values.tolist() for values in columns))
    ]


def to_store_rows(bars: Iterable[Sequence], hour: int = 5) -> list:
    """Convert clean bars to raw bar store rows."""
    time_of_day = dt.time(hour, tzinfo=dt.UTC)
    return [
        (dt.datetime.combine(date, time_of_day), symbol, *values)
        for symbol, date, *values in bars
    ]


def to_feed_rows(bars: Iterable[Sequence], fetch_id: int, fetched_at: str) -> list:
    """Convert clean bars to the feed rows of a single provider response."""
    fetch_metadata = (fetch_id, instant(fetched_at))
    return [
        (*fetch_metadata, symbol, date, *values, 0.0, 0.0)
        for date, symbol, *values in to_store_rows(bars)
    ]


def make_bars_df(spark: SparkSession, bars: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from clean bars."""
    return create_local_table(spark, bars, DAILY_BARS_SCHEMA)


def write_parquet_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def read_parquet_bytes(directory: Path | str) -> dict[Path, bytes]:
    """Return the bytes of every Parquet file under a directory, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs) -> None:
    """Raise ``SimulatedCrash``. Patch this over a step to make the job fail there."""
    raise SimulatedCrash


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by every selected column."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]
