"""Exponential moving averages (EMA) and MACD.

Recursive averages are the only indicators computed in Python rather than in the JVM.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barloom.operators.series import with_series_columns

MACD_COLUMNS = ("macd", "macd_signal", "macd_hist", "macd_hist_slope")


def span_to_alpha(span: int) -> float:
    """Convert an EMA span to its smoothing factor."""
    return 2 / (span + 1)


@dataclass(frozen=True)
class MacdSpans:
    """Spans of the fast, slow and signal EMAs."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    @property
    def weights(self) -> tuple[float, float, float]:
        return (
            span_to_alpha(self.fast),
            span_to_alpha(self.slow),
            span_to_alpha(self.signal),
        )

    @property
    def average_columns(self) -> tuple[str, str]:
        return f"ema_{self.fast}", f"ema_{self.slow}"


DEFAULT_MACD_SPANS = MacdSpans()


def compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute an EMA with smoothing factor ``alpha``, seeded with the first non-NaN value.

    Across NaN values the average is carried forward while its weight continues to decay.
    """
    return (
        pd.Series(values, copy=False).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    )


def compute_seeded_ema(
    values: np.ndarray, alpha: float, seed_index: int, seed_value: float
) -> np.ndarray:
    """Compute an EMA that starts from ``seed_value`` at ``seed_index`` and is NaN before it."""
    seeded = np.concatenate(
        [np.full(seed_index, np.nan), [seed_value], values[seed_index + 1 :]]
    )
    return compute_ema(seeded, alpha)


def compute_sma_seeded_ema(
    values: np.ndarray, alpha: float, period: int, seed_index: int
) -> np.ndarray:
    """Compute an EMA seeded with the mean of the ``period`` values ending at ``seed_index``."""
    if seed_index >= len(values):
        return np.full(len(values), np.nan)
    return compute_seeded_ema(
        values,
        alpha,
        seed_index,
        values[seed_index + 1 - period : seed_index + 1].mean(),
    )


def with_ema(panel_df: DataFrame, column: str, span: int) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of a column."""

    def compute_columns(values: np.ndarray) -> list[np.ndarray]:
        return [compute_ema(values, span_to_alpha(span))]

    return with_series_columns(panel_df, compute_columns, [column], [f"ema_{span}"])


def with_macd(
    panel_df: DataFrame,
    column: str = "close",
    spans: MacdSpans = DEFAULT_MACD_SPANS,
    resume_from: tuple[str, ...] = (),
) -> DataFrame:
    """Add the fast and slow EMAs and the MACD line, signal, histogram and histogram slope.

    ``resume_from`` names three columns holding the fast, slow and signal EMAs of a previous run.
    A symbol with previous EMAs resumes from the last row that has both those EMAs and a non-null
    input value. The results are only valid after that row.
    """

    def compute_columns(values: np.ndarray, *prev_emas: np.ndarray) -> list[np.ndarray]:
        seed_indices = (
            np.flatnonzero(~np.isnan(values + prev_emas[0])) if prev_emas else ()
        )

        def smooth(ema_index: int, series: np.ndarray) -> np.ndarray:
            if len(seed_indices) == 0:
                return compute_ema(series, spans.weights[ema_index])
            return compute_seeded_ema(
                series,
                spans.weights[ema_index],
                seed_indices[-1],
                prev_emas[ema_index][seed_indices[-1]],
            )

        fast, slow = smooth(0, values), smooth(1, values)
        macd_line = fast - slow
        signal = smooth(2, macd_line)
        histogram = macd_line - signal
        return [
            fast,
            slow,
            macd_line,
            signal,
            histogram,
            np.diff(histogram, prepend=np.nan),
        ]

    output_cols = [*spans.average_columns, *MACD_COLUMNS]
    return with_series_columns(
        panel_df, compute_columns, [column, *resume_from], output_cols
    )
