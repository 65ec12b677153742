"""Architecture, serialisation and inference for the fare prediction network.

The input is one learned embedding per categorical feature, followed by the normalised numeric features. Each
hidden layer applies a linear transform, ReLU and batch normalisation. A linear output layer gives the prediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fareloom.functions.numeric import VARIANCE_EPSILON
from fareloom.schema import FARE_ROLES, ColumnRoles

MAX_EMBEDDING_WIDTH = 50

# Inference runs in tiles of exactly this many rows. A tile fits in a core's cache, and the fixed shape keeps
# the BLAS summation order the same for every row, regardless of batch size.
TILE_ROWS = 384

Weights = dict[str, np.ndarray]


class NormalizationStats(NamedTuple):
    """The mean and variance of a normalisation layer's input."""

    mean: np.ndarray
    variance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(self.variance + VARIANCE_EPSILON)


def embedding_width(n_levels: int) -> int:
    """Return the embedding dimension: half the number of levels, rounded up and capped at 50."""
    return min(MAX_EMBEDDING_WIDTH, (n_levels + 1) // 2)


@dataclass(frozen=True)
class Network:
    levels: dict[str, list[str]]
    """The known levels of each categorical feature, ordered by category code."""

    numerics: tuple[str, ...]

    weights: Weights
    """Trainable parameters: ``vectors_<feature>`` embeddings; ``dense<n>`` and ``bias<n>`` for layer 1 through
    the output layer; ``scale<n>`` and ``shift<n>`` for the numeric features (0) and each hidden layer."""

    statistics: tuple[NormalizationStats, ...]
    """Normalisation statistics for the numeric features, followed by those for each hidden layer."""

    @property
    def depth(self) -> int:
        """The number of hidden layers."""
        return len(self.statistics) - 1

    @property
    def layers(self) -> tuple[int, ...]:
        """The number of units in each hidden layer."""
        return tuple(len(statistics.mean) for statistics in self.statistics[1:])

    @property
    def roles(self) -> ColumnRoles:
        """The trip column roles to use when continuing to train this network."""
        return ColumnRoles(tuple(self.levels), self.numerics)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input column names, in the order they appear in the packed feature matrix."""
        return (*self.levels, *self.numerics)

    @property
    def embedded_width(self) -> int:
        return sum(
            self.weights[f"vectors_{feature}"].shape[1] for feature in self.levels
        )

    @property
    def n_parameters(self) -> int:
        return sum(values.size for values in self.weights.values())

    @classmethod
    def untrained(
        cls,
        levels: Mapping[str, list[str]],
        numerics: Sequence[str],
        hidden_sizes: Sequence[int],
        seed: int,
        mean_label: float = 0.0,
    ) -> Network:
        """Initialise a network with standard normal embeddings and dense layers uniform in +/- 1 / sqrt(fan_in).

        The output bias is offset by ``mean_label``, which a few hundred small gradient steps could not reach from zero.
        """
        if not hidden_sizes or min(hidden_sizes) < 1:
            raise ValueError(
                "a network needs at least one hidden layer, and each layer a unit"
            )
        rng = np.random.default_rng(seed)
        weights = {
            f"vectors_{feature}": rng.standard_normal(
                (len(feature_levels), embedding_width(len(feature_levels)))
            )
            for feature, feature_levels in levels.items()
        }
        widths = [
            sum(embeddings.shape[1] for embeddings in weights.values()) + len(numerics),
            *hidden_sizes,
            1,
        ]
        for layer, (fan_in, fan_out) in enumerate(zip(widths, widths[1:]), start=1):
            bound = fan_in**-0.5
            weights[f"dense{layer}"] = rng.uniform(-bound, bound, (fan_in, fan_out))
            weights[f"bias{layer}"] = rng.uniform(-bound, bound, fan_out)
        weights[f"bias{len(hidden_sizes) + 1}"] += mean_label
        norm_widths = [len(numerics), *hidden_sizes]
        for layer, width in enumerate(norm_widths):
            weights[f"scale{layer}"], weights[f"shift{layer}"] = np.ones(
                width
            ), np.zeros(width)
        statistics = tuple(
            NormalizationStats(np.zeros(width), np.ones(width)) for width in norm_widths
        )
        return cls(dict(levels), tuple(numerics), weights, statistics)

    @classmethod
    def from_record(cls, record: Mapping) -> Network:
        """Deserialise a network from a row of the ``saved_models`` table."""
        embeddings = _group_entries(record["embeddings"], "feature")
        if set(embeddings) == set(FARE_ROLES.categorical):
            embeddings = {
                feature: embeddings[feature] for feature in FARE_ROLES.categorical
            }
        layers = [
            units
            for _, units in sorted(_group_entries(record["units"], "layer").items())
        ]
        weights = {
            f"vectors_{feature}": _field_to_array(entries, "vector")
            for feature, entries in embeddings.items()
        }
        for layer, units in enumerate(layers, start=1):
            weights[f"dense{layer}"] = np.ascontiguousarray(
                _field_to_array(units, "weights").T
            )
            weights[f"bias{layer}"] = _field_to_array(units, "bias")
        weights[f"dense{len(layers) + 1}"] = np.array(record["out_weights"], float)[
            :, None
        ]
        weights[f"bias{len(layers) + 1}"] = np.array([record["out_bias"]], float)
        statistics = []
        for layer, entries in enumerate([record["numerics"], *layers]):
            weights[f"scale{layer}"], weights[f"shift{layer}"] = _field_to_array(
                entries, "scale"
            ), _field_to_array(entries, "shift")
            statistics.append(
                NormalizationStats(
                    _field_to_array(entries, "mean"),
                    _field_to_array(entries, "variance"),
                )
            )
        levels = {
            feature: [entry["level"] for entry in entries]
            for feature, entries in embeddings.items()
        }
        numerics = tuple(entry["feature"] for entry in record["numerics"])
        return cls(levels, numerics, weights, tuple(statistics))

    def to_record(self) -> dict:
        """Serialise the network as a row of the ``saved_models`` table, without the run id."""
        weights = self.weights

        def serialize_norm_params(layer: int) -> list[dict]:
            values = np.column_stack(
                [
                    *self.statistics[layer],
                    weights[f"scale{layer}"],
                    weights[f"shift{layer}"],
                ]
            )
            return [
                dict(zip(("mean", "variance", "scale", "shift"), row))
                for row in values.tolist()
            ]

        return {
            "embeddings": [
                {"feature": feature, "level": level, "vector": vector}
                for feature, feature_levels in self.levels.items()
                for level, vector in zip(
                    feature_levels, weights[f"vectors_{feature}"].tolist()
                )
            ],
            "numerics": [
                {"feature": name, **norm_params}
                for name, norm_params in zip(self.numerics, serialize_norm_params(0))
            ],
            "units": [
                {"layer": layer, "weights": unit_weights, "bias": bias, **norm_params}
                for layer in range(1, self.depth + 1)
                for unit_weights, bias, norm_params in zip(
                    weights[f"dense{layer}"].T.tolist(),
                    weights[f"bias{layer}"].tolist(),
                    serialize_norm_params(layer),
                )
            ],
            "out_weights": weights[f"dense{self.depth + 1}"][:, 0].tolist(),
            "out_bias": weights[f"bias{self.depth + 1}"].item(),
        }

    def as_stored(self) -> Network:
        """Return a copy with all values rounded to float32 precision, matching a save/load round trip."""
        weights = {
            name: _round_to_float32(values) for name, values in self.weights.items()
        }
        statistics = tuple(
            NormalizationStats(*map(_round_to_float32, stats))
            for stats in self.statistics
        )
        return Network(self.levels, self.numerics, weights, statistics)

    def without(self, feature: str) -> Network:
        """Return a copy with ``feature`` ablated: treated as unknown if categorical, or its stored mean if numeric."""
        if feature in self.levels:
            name, keep_mask = f"vectors_{feature}", False
        else:
            name = "scale0"
            keep_mask = np.arange(len(self.numerics)) != self.numerics.index(feature)
        return replace(
            self, weights={**self.weights, name: self.weights[name] * keep_mask}
        )

    def vectors(self, feature: str) -> np.ndarray:
        """Return a feature's embedding table, indexed by code, with a final zero row for unknown levels (code -1)."""
        embeddings = self.weights[f"vectors_{feature}"]
        return np.concatenate(
            [embeddings, np.zeros((1, embeddings.shape[1]), embeddings.dtype)]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Run inference on a packed feature matrix in double precision, using stored statistics and no dropout."""
        embedding_tables = [self.vectors(feature) for feature in self.levels]
        *hidden_layers, (out_weights, out_bias) = [
            self._folded(layer) for layer in range(1, self.depth + 2)
        ]
        gain = self.weights["scale0"] / self.statistics[0].deviation
        padded = np.pad(features, ((0, -len(features) % TILE_ROWS), (0, 0)))
        predictions = np.empty(len(padded))
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(padded), TILE_ROWS):
                codes, numerics = np.hsplit(
                    padded[start : start + TILE_ROWS], [len(embedding_tables)]
                )
                embedded = [
                    table[feature_codes]
                    for table, feature_codes in zip(
                        embedding_tables, codes.T.astype(int)
                    )
                ]
                activations = np.hstack(
                    [
                        *embedded,
                        (numerics - self.statistics[0].mean) * gain
                        + self.weights["shift0"],
                    ]
                )
                for dense, bias in hidden_layers:
                    activations = activations @ dense
                    activations += bias
                    activations.clip(0, np.inf, out=activations)
                activations *= out_weights.T
                predictions[start : start + TILE_ROWS] = activations.sum(axis=1)
        return predictions[: len(features)] + out_bias

    def _folded(self, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a layer's weights and bias with the previous hidden layer's batch normalisation folded in."""
        dense = self.weights[f"dense{layer}"]
        bias = self.weights[f"bias{layer}"]
        prev_layer = layer - 1
        if prev_layer == 0:
            return dense, bias
        gain = (
            self.weights[f"scale{prev_layer}"] / self.statistics[prev_layer].deviation
        )
        offset = (
            self.weights[f"shift{prev_layer}"] - self.statistics[prev_layer].mean * gain
        )
        return gain[:, None] * dense, bias + offset @ dense


def _group_entries(entries: Sequence[Mapping], key: str) -> dict:
    groups = {}
    for entry in entries:
        groups.setdefault(entry[key], []).append(entry)
    return groups


def _field_to_array(entries: Sequence[Mapping], field_name: str) -> np.ndarray:
    return np.array([entry[field_name] for entry in entries], float)


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).astype(float)
