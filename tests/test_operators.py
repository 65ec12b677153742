import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareloom.jobs.prepare import build_features
from fareloom.models.network import embedding_width
from fareloom.operators import categories, keyed, profile
from fareloom.operators.errors import calibration
from fareloom.operators.normalize import standardize
from fareloom.schema import ColumnRoles
from fareloom.sources.store import Store
from fareloom.sources.tables import create_local_df
from tests.support import INF, NAN, make_trip, collect_sorted_tuples, write_table


def sort_by_hash(keys, seed=42) -> list[int]:
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize("small_table_rows", [keyed.SMALL_TABLE_ROWS, 2])
def test_dictionaries_sort_by_native_type_and_encode_new_data(
    spark, monkeypatch, small_table_rows
):
    monkeypatch.setattr(keyed, "SMALL_TABLE_ROWS", small_table_rows)
    schema = "hour int, day string"
    features = ["hour", "day"]
    train_df = create_local_df(
        spark, [(10, "Sat"), (2, "Mon"), (1, "Fri"), (None, "Fri")], schema
    )
    dictionaries_df = categories.fit_dictionaries(train_df, features)
    assert collect_sorted_tuples(
        dictionaries_df.filter("feature = 'hour'"), "code", "level"
    ) == [(0, "1"), (1, "2"), (2, "10")]
    new_df = create_local_df(spark, [(10, "Mon"), (3, "Sun"), (None, None)], schema)
    encoded_df = categories.encode(new_df, dictionaries_df, features)
    assert collect_sorted_tuples(encoded_df, "hour_code", "day_code") == [
        (-1, -1),
        (-1, -1),
        (2, 1),
    ]


def test_embedding_widths(spark):
    widths = {1: 1, 2: 1, 7: 4, 24: 12, 99: 50, 101: 50}
    df = spark.range(200).select(
        *[(F.col("id") % n_levels).alias(f"c{n_levels}") for n_levels in widths]
    )
    sizes_df = categories.embedding_sizes(
        categories.fit_dictionaries(df, df.columns), df.columns
    )
    assert collect_sorted_tuples(sizes_df, "n_levels", "width") == list(widths.items())
    assert {n_levels: embedding_width(n_levels) for n_levels in widths} == widths


def test_build_features_uses_given_roles_and_fits_on_train_split(spark, tmp_path):
    held_out_key = sort_by_hash(range(5))[0]
    trips = [
        make_trip(key, passenger_count=9 if key == held_out_key else 2)
        for key in range(5)
    ]
    trips_path = write_table(tmp_path / "trips.parquet", "trips", trips)
    features_df = build_features(
        spark,
        trips_path,
        tmp_path / "out",
        ("passenger_count",),
        ("fare_amount",),
        "hour",
    )
    assert collect_sorted_tuples(features_df) == [
        (
            (key, "test", [-1, 12.5], 14)
            if key == held_out_key
            else (key, "train", [0, 12.5], 14)
        )
        for key in range(5)
    ]
    assert collect_sorted_tuples(
        Store(spark, tmp_path / "out").read("embedding_sizes")
    ) == [("passenger_count", 1, 1)]


def test_column_roles_rejects_label_as_feature():
    with pytest.raises(ValueError, match="label"):
        ColumnRoles(numeric=("distance", "fare_amount"))


def test_standardize(spark):
    df = create_local_df(
        spark, [(1, 5), (2, 5), (3, 5), (NAN, INF)], "x double, constant double"
    )
    actual = standardize(df, df.columns).collect()
    assert [row.x for row in actual] == pytest.approx(
        [-1.224736, 0, 1.224736, None], abs=1e-6
    )
    assert [row.constant for row in actual] == [0, 0, 0, None]


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 5, 10, NAN], [1, 2]), ([3, 3], [2, 0]), ([None, INF], [])],
)
def test_histogram_edge_cases(spark, values, counts):
    histogram_df = profile.histogram(
        create_local_df(spark, [(value,) for value in values], "v double"), "v", bins=2
    )
    assert collect_sorted_tuples(histogram_df, "bin", "n_trips") == list(
        enumerate(counts)
    )


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1), st.integers(1, 40))
def test_histogram_counts_match_python_reference(spark, values, bins):
    low, high = min(values), max(values)
    counts = Counter(
        min(math.floor((v - low) / (high - low) * bins), bins - 1) if high > low else 0
        for v in values
    )
    histogram_df = profile.histogram(
        create_local_df(spark, [(value,) for value in values], "v double"), "v", bins
    )
    assert collect_sorted_tuples(histogram_df, "bin", "n_trips") == [
        (index, counts[index]) for index in range(bins)
    ]


def test_is_small_checks_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_TABLE_ROWS", 10)
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", 1000)
    assert keyed.is_small(spark.range(10))
    assert not keyed.is_small(spark.range(11))
    assert not keyed.is_small(spark.range(2).select(F.repeat(F.lit("x"), 600)))


def test_top_k_above_window_group_limit_threshold(spark, like_a_cluster):
    top_k_df = keyed.top_k(
        spark.range(5000).withColumn("key", F.col("id") % 2), ["key"], ["id"], 1500
    )
    assert collect_sorted_tuples(top_k_df, "id", "rank") == [
        (i, i // 2 + 1) for i in range(3000)
    ]


def test_outlier_predictions_get_separate_calibration_bins(spark):
    rows = [
        ("run", prediction, 10.0) for prediction in (-0.1, 0.0, 4.9, 5.0, 1e20, 1e30)
    ]
    bins_df = calibration(
        create_local_df(spark, rows, "run_id string, prediction double, label double"),
        5.0,
    )
    assert [
        edge for (edge,) in collect_sorted_tuples(bins_df, "lower_edge")
    ] == pytest.approx([-5, 0, 5, 1e20, 1e30])
