"""Tests that predictions from saved networks match the reference implementation."""

import numpy as np
import pytest

from fareloom.jobs.score import score_by_alias, score_by_uri, score_trips
from fareloom.models.network import Network
from fareloom.plans import scoring as queries
from fareloom.plans.shared_sql import ALIAS_RUNS
from fareloom.sources.tables import read_table
from tests.plain_network import (
    column_to_array,
    load_trip_features,
    predictions_by_trip,
    r2,
    rmse,
    load_model_records,
)
from tests.support import collect_dicts, run_sql


def expected_predictions(data_dir: str, run_ids) -> list[dict]:
    trips = load_trip_features(data_dir)
    records = load_model_records(data_dir)
    return [
        {"trip_id": trip_id, "run_id": run_id, "prediction": prediction}
        for run_id in run_ids
        for trip_id, prediction in predictions_by_trip(records[run_id], trips).items()
    ]


def load_saved_aliases(data_dir: str, alias: str) -> dict[str, dict]:
    rows = run_sql(
        data_dir, f"SELECT * FROM {ALIAS_RUNS} SEMI JOIN saved_models USING (run_id)"
    )
    return {row["model_name"]: row for row in rows if row["alias"] == alias}


def test_embedding_dropout(spark, medium_data):
    rows = collect_dicts(queries.feature_dropout(spark, medium_data))
    embedded = column_to_array(rows, "embedded")
    dropped = column_to_array(rows, "dropped")
    assert ((dropped == 0) | (dropped == 2 * embedded)).all()
    drop_mask = dropped[(embedded != 0).all(axis=1)] == 0
    tolerance = 3 / len(drop_mask) ** 0.5
    assert np.abs(drop_mask.mean(axis=0) - 0.5).max() < tolerance
    assert (
        np.abs((drop_mask[:, 1:] == drop_mask[:, :-1]).mean(axis=0) - 0.5).max()
        < tolerance
    )


def test_prediction_is_independent_of_batch_size_and_row_position(medium_data):
    network = Network.from_record(next(iter(load_model_records(medium_data).values())))
    row = np.float32([[3, 1, -1, -73.99, 40.75, -73.95, 40.78, 2, 4.7]])
    assert set(network.predict(np.repeat(row, 1001, axis=0))) == set(
        network.predict(row)
    )
