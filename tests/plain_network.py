"""Unit-by-unit NumPy reference implementation of the network, used to verify the library on saved model records."""

import numpy as np

from fareloom.plans.shared_sql import FEATURES, SPLIT_ASSIGNMENT, USABLE_TRIPS
from fareloom.schema import FARE_ROLES
from tests.support import run_sql, read_stored_rows


def load_trip_features(data_dir: str) -> list[dict]:
    return run_sql(data_dir, f"SELECT * FROM {FEATURES} ORDER BY trip_id")


def load_usable_trips(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir,
        f"SELECT *, {SPLIT_ASSIGNMENT} AS split FROM {USABLE_TRIPS} ORDER BY trip_id",
    )


def load_model_records(data_dir: str) -> dict[str, dict]:
    """Return the saved model records keyed by run ID, in ascending order."""
    return dict(
        sorted(
            (record["run_id"], record)
            for record in read_stored_rows(data_dir, "saved_models")
        )
    )


def column_to_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


def forward(
    record: dict, trips: list[dict], batch_stats: list | None = None
) -> np.ndarray:
    """Run a forward pass over ``trips`` and return the predictions.

    If ``batch_stats`` is given, normalize with batch statistics instead of the stored ones and append each
    (layer, mean, variance) to it.
    """

    def batch_norm(values: np.ndarray, entry: dict) -> np.ndarray:
        mean, variance = entry["mean"], entry["variance"]
        if batch_stats is not None:
            mean = values.mean()
            variance = ((values - values.mean()) ** 2).mean()
            batch_stats.append((entry.get("layer", 0), mean, variance))
        return (values - mean) / np.sqrt(variance + 1e-5) * entry["scale"] + entry[
            "shift"
        ]

    activations = []
    for feature in FARE_ROLES.categorical:
        embeddings = {
            entry["level"]: entry["vector"]
            for entry in record["embeddings"]
            if entry["feature"] == feature
        }
        zeros = [0.0] * len(next(iter(embeddings.values())))
        activations.extend(
            np.array([embeddings.get(str(trip[feature]), zeros) for trip in trips]).T
        )
    for entry in record["numerics"]:
        activations.append(
            batch_norm(
                column_to_array(trips, entry["feature"])
                .astype(np.float32)
                .astype(float),
                entry,
            )
        )
    for layer in range(1, record["units"][-1]["layer"] + 1):
        layer_inputs = np.array(activations)
        activations = []
        for unit in record["units"]:
            if unit["layer"] == layer:
                pre_activation = np.array(unit["weights"]) @ layer_inputs + unit["bias"]
                activations.append(
                    batch_norm(
                        np.where(pre_activation.real > 0, pre_activation, 0), unit
                    )
                )
    return np.array(record["out_weights"]) @ np.array(activations) + record["out_bias"]


def predictions_by_trip(record: dict, trips: list[dict]) -> dict[int, float | None]:
    """Map each trip ID to its prediction, or to None if the trip is not scorable."""
    scorable = [trip for trip in trips if trip["scorable"]]
    predictions = dict(
        zip(
            column_to_array(scorable, "trip_id").tolist(),
            forward(record, scorable).tolist(),
        )
    )
    return {trip["trip_id"]: predictions.get(trip["trip_id"]) for trip in trips}


def list_parameter_refs(record: dict) -> list[tuple[list | dict, int | str]]:
    """Return a (container, index or key) reference to each trainable parameter in a model record."""
    vectors = [entry["vector"] for entry in record["embeddings"]] + [
        unit["weights"] for unit in record["units"]
    ]
    refs = [
        (vector, index)
        for vector in (*vectors, record["out_weights"])
        for index in range(len(vector))
    ]
    refs += [
        (entry, name)
        for entry in record["numerics"] + record["units"]
        for name in ("scale", "shift")
    ]
    return refs + [(unit, "bias") for unit in record["units"]] + [(record, "out_bias")]


def rmse(labels: np.ndarray, predictions: np.ndarray) -> float:
    return np.sqrt(((labels - predictions) ** 2).mean()).item()


def r2(labels: np.ndarray, predictions: np.ndarray) -> float:
    return float(1 - ((labels - predictions) ** 2).mean() / labels.var())
