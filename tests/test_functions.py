import hashlib
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareloom.functions import metrics, times
from fareloom.functions.geo import haversine_km
from fareloom.functions.hashing import assign_fold
from fareloom.functions.numeric import finite_log, is_finite
from fareloom.functions.vectors import (
    encode_category,
    dropout,
    pack_features,
    unpack_features,
)
from fareloom.operators.trips import with_calendar
from fareloom.sources.tables import create_local_df
from tests.support import INF, NAN

COORDINATES_SCHEMA = "a double, b double, c double, d double"


def evaluate_expression(spark, rows, schema, expression) -> list:
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("position", "kilometres"),
    [
        ((0, 0, 0, 1), 111.194927),
        ((0, 179.5, 0, -179.5), 111.194927),
        ((40.75, -73.99, 40.64, -73.78), 21.518739),
        ((8, 0, -8, 180), 20015.086796),
        ((40.75, -73.99, 40.75, -73.99), 0),
        ((None, 0, 0, 1), None),
        ((0, NAN, 0, 1), None),
        ((0, 0, -INF, 1), None),
    ],
)
def test_known_distances(spark, position, kilometres):
    assert evaluate_expression(
        spark, [position], COORDINATES_SCHEMA, haversine_km(*"abcd")
    ) == [pytest.approx(kilometres, abs=1e-6)]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.floats(allow_nan=False, allow_infinity=False)] * 4),
        min_size=20,
        max_size=40,
    )
)
def test_distance_is_symmetric_and_at_most_half_earth_circumference(spark, coordinates):
    distances = F.array(haversine_km(*"abcd"), haversine_km(*"cdab"))
    for forward_km, reverse_km in evaluate_expression(
        spark, coordinates, COORDINATES_SCHEMA, distances
    ):
        assert forward_km == reverse_km
        assert 0 <= forward_km <= math.pi * 6371


def test_is_finite_and_finite_log(spark):
    values = [(value,) for value in (math.e, 0.0, -1.0, None, NAN, INF, -INF)]
    assert (
        evaluate_expression(spark, values, "v double", is_finite("v"))
        == [True] * 3 + [False] * 4
    )
    assert (
        evaluate_expression(spark, values, "v double", finite_log("v"))
        == [1.0] + [None] * 6
    )


@pytest.mark.parametrize(
    ("utc", "zone", "expected"),
    [
        (datetime(2024, 1, 1, 3, 59, 59), None, ("Sun", 23, "pm")),
        (datetime(2024, 1, 1, 4), None, ("Mon", 0, "am")),
        (datetime(2024, 1, 1, 15, 59, 59), None, ("Mon", 11, "am")),
        (datetime(2024, 1, 1, 16), None, ("Mon", 12, "pm")),
        (datetime(2024, 1, 1, 16), times.LOCAL_ZONE, ("Mon", 11, "am")),
        (datetime(2024, 7, 1, 16), times.LOCAL_ZONE, ("Mon", 12, "pm")),
        (None, None, (None, None, "pm")),
    ],
)
def test_calendar_features(spark, utc, zone, expected):
    trips_df = with_calendar(
        create_local_df(spark, [(utc,)], "pickup_datetime timestamp_ntz"), zone
    )
    assert trips_df.select("day_of_week", "hour", "am_or_pm").first() == expected


def test_truncation_ignores_session_timezone_dst_gap(spark):
    dst_gap_rows = [(datetime(2024, 3, 10, 2, 45, 10),)]
    assert evaluate_expression(
        spark, dst_gap_rows, "t timestamp_ntz", times.start_of_hour("t")
    ) == [datetime(2024, 3, 10, 2)]
    assert evaluate_expression(
        spark, dst_gap_rows, "t timestamp_ntz", times.start_of_month("t")
    ) == [date(2024, 3, 1)]


def test_to_utc_ntz_handles_dst_overlap(spark):
    expected = [datetime(2024, 11, 3, hour) for hour in range(3, 7)]
    instants = [(f"{time}Z",) for time in expected]
    assert (
        evaluate_expression(
            spark, instants, "t string", times.to_utc_ntz(F.col("t").cast("timestamp"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pairs", "mse", "r2"),
    [
        ([(1, 3), (2, 2), (3, 1)], 8 / 3, -3),
        ([(1, 3), (2, 2), (3, 1), (100, None), (None, 5)], 8 / 3, -3),
        ([(7.3, 7.3)] * 3, 0, 1),
        ([(7.3, 7.3), (7.3, 8.3)], 0.5, 0),
        ([(1, 2)], 1, None),
    ],
)
def test_regression_metrics(spark, pairs, mse, r2):
    scored_df = create_local_df(spark, pairs, "label double, prediction double")
    assert scored_df.agg(
        metrics.mse(), metrics.rmse(), metrics.r2()
    ).first() == pytest.approx((mse, mse**0.5, r2))


def test_fold_assignment_matches_md5_hash(spark):
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5
        for key in range(-5, 40)
    ]
    assert (
        evaluate_expression(
            spark,
            [(key,) for key in range(-5, 40)],
            "k bigint",
            assign_fold(42, "k", 5),
        )
        == expected
    )


def test_packing_and_unpacking_round_trip(spark):
    df = create_local_df(
        spark, [("Mon", 1.5), ("Sun", -2.25), (None, 0.0)], "day string, x double"
    )
    packed_df = df.select(
        pack_features([encode_category("day", ["Fri", "Mon", "Sat"])], ["x"]).alias("v")
    )
    assert packed_df.select(*unpack_features("v", 1)).collect() == [
        ([1], [1.5]),
        ([-1], [-2.25]),
        ([-1], [0.0]),
    ]


@pytest.mark.parametrize("probability", [0, 0.2, 0.5])
def test_dropout_preserves_mean(spark, probability):
    dropout_col = dropout(F.array(F.lit(1.0), F.lit(1.0)), 2, "id", probability, seed=1)
    values_df = spark.range(20_000).select(F.explode(dropout_col).alias("v"))
    summary = values_df.agg(F.avg("v"), F.avg((F.col("v") == 0).cast("int"))).first()
    assert summary == pytest.approx((1, probability), abs=0.02)
