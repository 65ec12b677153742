"""Tests that per-task partial sums add up to the full gradient."""

from dataclasses import replace

import numpy as np
import pytest
from fareloom.models.network import Network

N_ROWS = 90

parametrize_layers = pytest.mark.parametrize("layers", [(5,), (6, 4), (5, 4, 3)])
parametrize_dropout = pytest.mark.parametrize("probability", [0, 0.3, 0.5])


def make_perturbed_network(layers: tuple[int, ...]) -> Network:
    rng = np.random.default_rng(1)
    network = Network.untrained(
        {"a": list("vwxyz"), "b": list("pq")}, ["x", "y"], layers, seed=1
    )
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in network.weights.items()
    }
    return replace(network, weights=weights)


def test_fare_network_parameter_count_and_layer_validation():
    levels = {
        "hour": list(map(str, range(24))),
        "am_or_pm": ["am", "pm"],
        "day_of_week": list("1234567"),
    }
    assert (
        Network.untrained(levels, list("abcdef"), (200, 100), seed=1).n_parameters
        == 25_931
    )
    with pytest.raises(ValueError, match="hidden layer"):
        Network.untrained(levels, ["a"], (), seed=1)
