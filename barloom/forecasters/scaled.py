"""A fitted model bundled with its symbol's scaler, and its serialization to a table row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barloom.forecasters.base import FitResult


def sliding_windows(rows: np.ndarray, look_back: int) -> np.ndarray:
    """Return a zero-copy view of all ``look_back``-row windows as [sample][step][feature]."""
    return sliding_window_view(rows, look_back, axis=0).transpose(0, 2, 1)


@dataclass(frozen=True)
class Scaler:
    """Per-feature min-max scaler. A zero range is replaced by 1 to avoid division by zero."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fitted_on(cls, rows: np.ndarray) -> Scaler:
        return cls(rows.min(axis=0), rows.max(axis=0))

    @property
    def ranges(self) -> np.ndarray:
        return np.where(self.high == self.low, 1.0, self.high - self.low)

    def scale(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.low) / self.ranges

    def restore(self, values: np.ndarray, feature_index: int) -> np.ndarray:
        return (
            np.asarray(values, np.float64) * self.ranges[feature_index]
            + self.low[feature_index]
        )


@dataclass(frozen=True)
class ScaledModel:
    """A model and its scaler, stored in one table row so that they are always saved together."""

    scaler: Scaler
    fit: FitResult

    @classmethod
    def from_row(cls, table: pa.Table) -> ScaledModel:
        def to_numpy(cell: pa.ListScalar) -> np.ndarray:
            return cell.values.to_numpy(zero_copy_only=False)

        scaler = Scaler(
            to_numpy(table["scale_min"][0]), to_numpy(table["scale_max"][0])
        )
        weights = {
            entry[0].as_py(): to_numpy(entry[1]) for entry in table["weights"][0].values
        }
        return cls(
            scaler,
            FitResult(weights, table["losses"][0].as_py(), table["payload"][0].as_py()),
        )

    def as_row(self) -> dict:
        return {
            "scale_min": self.scaler.low,
            "scale_max": self.scaler.high,
            "weights": [
                (name, np.ravel(values).astype(np.float64))
                for name, values in self.fit.weights.items()
            ],
            "losses": [float(loss) for loss in self.fit.losses],
            "payload": self.fit.payload,
        }
