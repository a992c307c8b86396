"""Inference for vanilla recurrent neural networks that are trained externally."""

import numpy as np

from barloom.forecasters.base import FitResult, Predictor, Tensors


class RecurrentNetwork(Predictor):
    """``h = tanh(w_input x + w_state h + bias)`` from h = 0, then ``w_out h + intercept``."""

    def predict(self, fit: FitResult, windows: np.ndarray) -> np.ndarray:
        return (
            _compute_hidden_states(fit, windows)[-1] @ fit.weights["w_out"]
            + fit.weights["intercept"]
        )

    def explain(self, fit: FitResult, windows: np.ndarray) -> Tensors:
        """Return the exact 'gradient' and the signed 'activation' of each hidden unit per step."""
        w_input, w_state = _get_weight_matrices(fit)
        states = _compute_hidden_states(fit, windows)
        preactivation_grads = 1 - states * states
        state_grad = fit.weights["w_out"]
        for step_grad in preactivation_grads[::-1]:
            step_grad *= state_grad
            state_grad = step_grad @ w_state
        gradient = np.abs(preactivation_grads @ w_input).mean(axis=1)
        return {"gradient": gradient, "activation": states.mean(axis=1)}


def _get_weight_matrices(fit: FitResult) -> tuple[np.ndarray, np.ndarray]:
    n_units = len(fit.weights["bias"])
    return fit.weights["w_input"].reshape(n_units, -1), fit.weights["w_state"].reshape(
        n_units, n_units
    )


def _compute_hidden_states(fit: FitResult, windows: np.ndarray) -> np.ndarray:
    """Return the hidden state after each step, as [step][sample][unit]."""
    w_input, w_state = _get_weight_matrices(fit)
    states = windows.transpose(1, 0, 2) @ w_input.T + fit.weights["bias"]
    prev_state = np.zeros_like(states[0])
    for state in states:
        prev_state = np.tanh(state + prev_state @ w_state.T, out=state)
    return states
