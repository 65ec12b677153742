"""Table schemas and the feature, label and key columns used by models."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_SEED = 42

TRIP_COLUMNS = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "fare_amount": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "passenger_count": "int",
}

COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

TABLE_SCHEMAS = {
    "trips": ", ".join(
        f"{name} {data_type}" for name, data_type in TRIP_COLUMNS.items()
    ),
    "trip_lines": "file_name string, line_no bigint, line string",
    "points": "point_id bigint, x double, y double",
    "predictions": "trip_id bigint, run_id string, prediction double, scored_at timestamp_ntz",
    "experiments": "experiment_id bigint, name string, last_update_time bigint",
    "runs": "run_id string, experiment_id bigint, start_time timestamp_ntz, status string",
    "run_params": "run_id string, key string, value string",
    "run_metrics": "run_id string, key string, value double, step int, seq bigint",
    "model_versions": "model_name string, version bigint, run_id string, description string",
    "alias_events": "model_name string, alias string, version bigint, seq bigint",
    "release_requests": "request_id bigint, model_name string, experiment_prefix string, description string",
    "saved_models": (
        "run_id string,"
        " embeddings array<struct<feature: string, level: string, vector: array<float>>>,"
        " numerics array<struct<feature: string, mean: float, variance: float, scale: float, shift: float>>,"
        " units array<struct<layer: int, weights: array<float>, bias: float,"
        " mean: float, variance: float, scale: float, shift: float>>,"
        " out_weights array<float>, out_bias float"
    ),
    "model_signatures": (
        "run_id string, input_columns array<string>, input_width int, output_width int, element_type string"
    ),
    "model_descriptions": "model_name string, description string, request_id bigint",
    "release_log": (
        "request_id bigint, model_name string, experiment_id bigint, run_id string, version bigint,"
        " decision string, champion_version bigint, challenger_version bigint,"
        " old_champion bigint, champion_r2 double"
    ),
    "registrations": "request_id bigint, model_name string, version bigint, experiment_id bigint, run_id string",
    "swap_log": (
        "model_name string, seq bigint, metric string, champion_r2 double, challenger_r2 double,"
        " decision string, champion_version bigint, challenger_version bigint"
    ),
    "ordered_moves": "model_name string, alias string, seq bigint, previous_version bigint",
    "model_snapshots": (
        "model_name string, version bigint, run_id string, champion_run_id string, batch bigint,"
        " n_train bigint, n_test bigint, r2_train double, champion_rmse double, challenger_rmse double"
    ),
}


@dataclass(frozen=True)
class ColumnRoles:
    """A model's categorical (embedded) and numeric (normalised) features, label and unique integer row key."""

    categorical: tuple[str, ...] = ("hour", "am_or_pm", "day_of_week")
    numeric: tuple[str, ...] = (*COORDINATES, "passenger_count", "distance")
    label: str = "fare_amount"
    key: str = "trip_id"

    def __post_init__(self) -> None:
        if self.label in self.features:
            raise ValueError(f"the label {self.label!r} must not be among the features")
        if len(set(self.features)) != len(self.features):
            raise ValueError(f"a feature is named twice in {self.features}")

    @property
    def features(self) -> tuple[str, ...]:
        """The input columns in feature vector order: categorical, then numeric."""
        return (*self.categorical, *self.numeric)


FARE_ROLES = ColumnRoles()
