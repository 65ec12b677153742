"""Tests that models fitted from aggregated moments match models fitted on row-level data."""

import hashlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.jobs import linear as jobs
from fareloom.models.linear import AdditiveModel, cross_validate, moments
from fareloom.plans import linear
from fareloom.schema import FARE_ROLES, ColumnRoles
from fareloom.sources.store import Store
from fareloom.sources.tables import create_local_df
from tests.plain_network import column_to_array, r2, rmse
from tests.support import make_trip, collect_sorted_tuples, write_table


def numerics(trips: list[dict]) -> np.ndarray:
    values = np.column_stack(
        [column_to_array(trips, name) for name in FARE_ROLES.numeric]
    )
    return values - values.mean(axis=0)


def least_squares_predictions(
    design_matrix: np.ndarray, fares: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    design_matrix = np.column_stack([design_matrix, np.ones(len(fares))])
    return (
        design_matrix @ np.linalg.lstsq(design_matrix[train_mask], fares[train_mask])[0]
    )


def test_cross_validation_with_constant_label(spark):
    df = spark.range(100).select(
        "id", (F.col("id") % 7).alias("x"), F.lit(7.3).alias("y")
    )
    fold_metrics_df = cross_validate(df, ColumnRoles((), ("x",), "y", "id"))
    assert collect_sorted_tuples(fold_metrics_df, "rmse", "r2") == [(0, 1)] * 5


def test_least_squares_with_constant_collinear_and_large_offset_features(spark):
    x = 1e9 + F.col("id") % 10
    df = spark.range(1000).select(
        x.alias("x"), (2 * x).alias("twice"), F.lit(0.1).alias("c"), (3 * x).alias("y")
    )
    model = moments(df, df.columns).least_squares()
    assert (
        df.agg(F.max(F.abs(model.predict("x", "twice", "c") - F.col("y")))).first()[0]
        < 1e-5
    )


def test_unseen_category_gets_null_prediction(spark):
    df = create_local_df(
        spark,
        [(1, 0, 5), (1, 1, 7), (2, 1, 10), (3, 1, None)],
        "level int, x double, y double",
    )
    model = AdditiveModel.fit(df.dropna(), ColumnRoles(("level",), ("x",), "y"))
    assert [row[0] for row in df.select(model.predict()).collect()] == pytest.approx(
        [5, 7, 10, None]
    )


def test_fit_line_saves_history_and_final_model(spark, tmp_path):
    points_path = write_table(
        tmp_path / "points.parquet", "points", [(x, x, 2 * x + 5) for x in range(1, 51)]
    )
    initial, final = (
        jobs.fit_line(spark, points_path, tmp_path / "out", epochs=1)
        .orderBy("epoch")
        .collect()
    )
    assert (initial.loss, final.weight, final.bias) == pytest.approx(
        (3969, 3.689, 0.112)
    )
    assert (
        jobs.score_points(spark, points_path, tmp_path / "out")
        .filter("x = 4")
        .first()
        .prediction
        == final.at_4
    )


def test_fit_baseline_saves_coefficients_and_metrics(spark, tmp_path):
    pickup_times = [datetime(2024, 1, 1, 12), datetime(2024, 1, 1, 13)]
    trips = [
        make_trip(
            key, pickup_datetime=pickup_times[key % 2], fare_amount=10.0 + 4 * (key % 2)
        )
        for key in range(40)
    ]
    jobs.fit_baseline(
        spark, write_table(tmp_path / "trips.parquet", "trips", trips), tmp_path / "out"
    )
    store = Store(spark, tmp_path / "out")
    hour_coefficients = dict(
        store.read("coefficients")
        .filter("feature = 'hour'")
        .select("level", "coefficient")
        .collect()
    )
    assert hour_coefficients["9"] - hour_coefficients["8"] == pytest.approx(4)
    assert collect_sorted_tuples(store.read("metrics"), "split", "r2") == [
        ("test", pytest.approx(1)),
        ("train", pytest.approx(1)),
    ]
