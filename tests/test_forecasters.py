"""The in-task models, on windows with a planted signal."""

import numpy as np
import pytest
from barloom.forecasters.base import FitResult, Predictor
from barloom.forecasters.recurrent import RecurrentNetwork

STEPS, FEATURES, PLANTED = 6, 3, 1


@pytest.fixture(scope="module")
def samples():
    """Noise, in which the target follows one feature at the newest step."""
    random = np.random.default_rng(0)
    windows = random.random((600, STEPS, FEATURES))
    return windows, windows[:, -1, PLANTED] + random.normal(0, 0.01, 600)


def test_recurrent_gradient_equals_central_differences(samples):
    random = np.random.default_rng(1)
    network = RecurrentNetwork()
    sizes = {
        "w_input": 4 * FEATURES,
        "w_state": 16,
        "bias": 4,
        "w_out": 4,
        "intercept": 1,
    }
    fit = FitResult({name: random.normal(0, 0.6, size) for name, size in sizes.items()})
    exact = network.explain(fit, samples[0][:4])
    numeric = Predictor.explain(network, fit, samples[0][:4])
    np.testing.assert_allclose(exact["gradient"], numeric["gradient"], atol=1e-7)
