"""Forecaster interfaces and an adapter for third-party estimators."""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark import cloudpickle

Tensors = dict[str, np.ndarray]

_FINITE_DIFFERENCE_STEP = 1e-4


@dataclass(frozen=True)
class FitResult:
    """The output of training a model.

    ``weights`` are flat arrays, saved as a map column that Spark can query. ``losses`` has the
    training loss after each epoch. ``payload`` holds models that need their own serialization.
    """

    weights: Mapping[str, np.ndarray] = field(default_factory=dict)
    losses: Sequence[float] = ()
    payload: bytes | None = None


class Predictor(ABC):
    """Runs inference with a fitted model. Stateless, so one instance serves all symbols and folds.

    ``windows`` is a read-only array [sample][step][feature] of scaled values, oldest step first.
    """

    @abstractmethod
    def predict(self, fit: FitResult, windows: np.ndarray) -> np.ndarray:
        """Return one scaled prediction per window."""

    def explain(self, fit: FitResult, windows: np.ndarray) -> Tensors:
        """Return named [step][channel] attribution arrays, each averaged over the windows.

        'gradient' is the absolute derivative of the prediction with respect to each input. The
        default implementation uses central differences, so it works for any model.
        """
        return _estimate_gradients(partial(self.predict, fit), windows)


def _estimate_gradients(
    predict: Callable[[np.ndarray], np.ndarray], windows: np.ndarray
) -> Tensors:
    shape = windows.shape[1:]
    deltas = _FINITE_DIFFERENCE_STEP * np.eye(np.prod(shape)).reshape(-1, *shape)
    total = sum(
        np.abs(predict(window + deltas) - predict(window - deltas))
        for window in windows
    )
    return {
        "gradient": total.reshape(shape) / (2 * _FINITE_DIFFERENCE_STEP * len(windows))
    }


class Forecaster(Predictor):
    """A predictor that can also be trained."""

    @abstractmethod
    def fit(self, windows: np.ndarray, targets: np.ndarray) -> FitResult:
        """Train a new model on samples in date order."""

    def fit_epochs(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> Iterator[FitResult]:
        """Yield the fitted model after each epoch. Non-iterative models yield once."""
        yield self.fit(windows, targets)


class IterativeForecaster(Forecaster):
    """A forecaster that is trained in epochs and can be validated after each one."""

    @abstractmethod
    def fit_epochs(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> Iterator[FitResult]: ...

    def fit(self, windows: np.ndarray, targets: np.ndarray) -> FitResult:
        *_, final_fit = self.fit_epochs(windows, targets)
        return final_fit


class Ensemble(Forecaster):
    """A forecaster whose independent members can be trained in parallel across tasks."""

    @abstractmethod
    def fit_part(
        self, windows: np.ndarray, targets: np.ndarray, part: int, n_parts: int
    ) -> FitResult:
        """Train one of ``n_parts`` subsets of the ensemble members."""

    @abstractmethod
    def combine(self, fits: Sequence[FitResult]) -> FitResult:
        """Merge partial fits into one model, preserving their order."""

    def fit(self, windows: np.ndarray, targets: np.ndarray) -> FitResult:
        return self.fit_part(windows, targets, 0, 1)


def flatten_windows(windows: np.ndarray) -> np.ndarray:
    """Flatten each window into one vector, oldest step first."""
    return windows.reshape(len(windows), -1)


def mean_squared_error(errors: np.ndarray) -> float:
    """Return the mean squared error, the loss that all forecasters report."""
    return float(np.mean(np.square(errors)))


@dataclass(frozen=True)
class EstimatorForecaster(Forecaster):
    """Adapts any picklable estimator with ``fit(X, y)`` and ``predict(X)``.

    ``build`` creates a new estimator for each fit. Tabular estimators get flattened windows; pass
    ``flatten=False`` for sequence models. Models are saved as pickles, so load them only from
    trusted directories.
    """

    build: Callable[[], Any]
    flatten: bool = True

    def fit(self, windows: np.ndarray, targets: np.ndarray) -> FitResult:
        estimator = self.build()
        inputs = self._inputs(windows)
        estimator.fit(inputs, targets)
        loss = mean_squared_error(np.ravel(estimator.predict(inputs)) - targets)
        return FitResult(losses=[loss], payload=cloudpickle.dumps(estimator))

    def predict(self, fit: FitResult, windows: np.ndarray) -> np.ndarray:
        return np.ravel(pickle.loads(fit.payload).predict(self._inputs(windows)))

    def explain(self, fit: FitResult, windows: np.ndarray) -> Tensors:
        estimator = pickle.loads(fit.payload)
        return _estimate_gradients(
            lambda perturbed: np.ravel(estimator.predict(self._inputs(perturbed))),
            windows,
        )

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        return np.array(flatten_windows(windows) if self.flatten else windows)
