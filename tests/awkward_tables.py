"""A complete set of small synthetic test tables with a high concentration of edge cases.

They contain many ties, nulls, NaNs, infinities, duplicate rows, orphaned foreign keys and skewed keys.
"""

import itertools
from datetime import datetime, timedelta
from random import Random

from fareloom.functions.times import WEEKDAYS
from fareloom.schema import FARE_ROLES
from tests.support import INF, NAN, make_trip

RUN_IDS = [f"{i:032x}" for i in range(1, 41)]
MODEL_NAMES = [
    "ml.fares.city_fare",
    "ml.fares.City_Fare",
    "ml.fares.tarif_été",
    *(f"lab.x.m{n}" for n in range(12)),
]
SCORES = [0.1, 0.5, 0.5, 0.7, 0.7, 0.9, 0.0, -0.0, -3.25, 1e-5, NAN, INF, -INF]

VALID_CSV_LINE = "1,2024-03-07 18:05:00 UTC,12.5,-73.99,40.75,-73.95,40.78,1"

# Synthetic malformed and boundary values, keyed by CSV field index.
EDGE_CASE_FIELDS = {
    0: [
        "",
        '""',
        '"7"',
        "-7",
        "007",
        "+7",
        " 7",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
        "７",
    ],
    1: [
        *(
            "",
            '""',
            "2024-03-10 02:30:00",
            '"2024-02-29 23:59:59 UTC"',
            "2023-02-29 00:00:00",
            "2024-01-01",
        ),
        *(
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-1-1 00:00:00",
            "2024-01-01T00:00:00",
        ),
        *(
            "2024-01-01 00:00:00 EST",
            "2024-01-01 00:00:00 utc",
            "0000-01-01 00:00:00",
            "1500-06-01 12:00:00",
        ),
    ],
    2: [
        "",
        "-0",
        "5",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "5d",
        '"',
        '""5""',
        '"5',
        "5 ",
        "9" * 400,
        '"1,5"',
    ],
    7: [
        "",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1.0",
        "1\r",
        "1\n",
        "1\u2028",
        "-",
    ],
}


def generate_valid_trips(n: int, rng: Random, first_id: int = 1) -> list[tuple]:
    """Generate valid trips with fares linear in distance plus noise. A third share one pickup location."""
    trips = []
    for trip_id in range(first_id, first_id + n):
        delta_lat, delta_lon = rng.gauss(0, 0.03), rng.gauss(0, 0.03)
        latitude, longitude = (
            (40.75, -73.99) if trip_id % 3 == 0 else (rng.gauss(40.75, 0.01), -73.98)
        )
        fare = (
            2.5
            + 2 * ((111 * delta_lat) ** 2 + (84 * delta_lon) ** 2) ** 0.5
            + rng.gauss(0, 1)
        )
        pickup_time = datetime(2024, 2, 25) + timedelta(
            seconds=rng.randrange(21 * 86400)
        )
        values = [
            round(value, 6)
            for value in (
                fare,
                longitude,
                latitude,
                longitude + delta_lon,
                latitude + delta_lat,
            )
        ]
        trips.append((trip_id, pickup_time, *values, rng.randint(1, 4)))
    return trips


def to_csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def make_saved_model(
    run_id: str,
    layers: tuple[int, ...],
    rng: Random,
    hours=range(24),
    weekdays=WEEKDAYS,
) -> tuple:
    """Build a ``saved_models`` row with random weights."""

    def random_vector(n: int) -> list[float]:
        return [rng.uniform(-1, 1) for _ in range(n)]

    def make_norm_params(mean: float, variance: float) -> dict:
        return {
            "mean": mean,
            "variance": variance,
            "scale": rng.uniform(0.5, 1.5),
            "shift": rng.gauss(0, 0.2),
        }

    features = {
        "hour": ([str(hour) for hour in hours], 3),
        "am_or_pm": (["am", "pm"], 1),
    }
    features["day_of_week"] = (sorted(weekdays), 2)
    embeddings = [
        {"feature": feature, "level": level, "vector": random_vector(dim)}
        for feature, (levels, dim) in features.items()
        for level in levels
    ]
    moments = [
        (-73.98, 1e-3),
        (40.75, 1e-3),
        (-73.98, 0.0),
        (40.75, 1e-3),
        (2, 1),
        (3, 9),
    ]
    numerics = [
        {"feature": name, **make_norm_params(*pair)}
        for name, pair in zip(FARE_ROLES.numeric, moments)
    ]
    units = [
        {
            "layer": layer,
            "weights": random_vector(fan_in),
            "bias": rng.gauss(0, 1),
            **make_norm_params(0.5, 2),
        }
        for layer, (fan_in, width) in enumerate(zip((12, *layers), layers), start=1)
        for _ in range(width)
    ]
    units[0]["bias"] = -1e6
    return run_id, embeddings, numerics, units, random_vector(layers[-1]), 10.0


def _generate_trips(rng: Random) -> list[tuple]:
    edge_case_values = {
        "pickup_datetime": [
            None,
            datetime(2001, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59),
            *(datetime(2024, 3, 10, hour, 30) for hour in range(2, 9)),
            *(datetime(2024, 11, 3, hour, 30) for hour in range(4, 8)),
        ],
        "fare_amount": [None, NAN, INF, -INF, 0.0, -0.0, -44.5, 500.0],
        "pickup_longitude": [
            None,
            NAN,
            INF,
            0.0,
            -0.0,
            -75.0,
            -75.000001,
            180.0,
            -740.0,
        ],
        "pickup_latitude": [None, NAN, -INF, 0.0, 42.0, 42.000001, -90.0, 408.0],
        "dropoff_longitude": [None, NAN, 106.01, -72.0],
        "dropoff_latitude": [None, INF, -40.75, 40.0],
        "passenger_count": [None, 0, -1, 208],
    }
    overrides = [
        {name: value} for name, values in edge_case_values.items() for value in values
    ]
    overrides.append({"dropoff_longitude": -73.99, "dropoff_latitude": 40.75})
    return generate_valid_trips(300, rng) + [
        make_trip(-i, **override) for i, override in enumerate(overrides)
    ]


def _generate_points(rng: Random) -> list[tuple]:
    valid_points = [
        (float(x), 2.0 * x + 5 + rng.randint(-9, 8))
        for x in rng.choices(range(1, 51), k=80)
    ]
    invalid_points = [
        (None, 1.0),
        (1.0, None),
        (NAN, 1.0),
        (2.0, NAN),
        (INF, 1.0),
        (3.0, -INF),
        (None, None),
    ]
    return [
        (point_id, *point)
        for point_id, point in enumerate(valid_points + invalid_points)
    ]


def _generate_predictions(rng: Random) -> list[tuple]:
    predicted_fares = [None, NAN, INF, 1e6, *[10.0, 12.5, 15.0, 7.25] * 4]
    rows = [
        (
            trip_id,
            run_id,
            rng.choice(predicted_fares),
            datetime(2024, 3, 9, 23) + timedelta(hours=rng.randrange(30)),
        )
        for run_id, n in zip(
            [*RUN_IDS, "unknown"], [350, 150, 150, 1, 1, 2, *[25] * 35]
        )
        for trip_id in rng.sample(range(-60, 320), n)
    ]
    exact = [(-trip_id, "exact", 12.5, datetime(2024, 1, 1)) for trip_id in range(1, 6)]
    inexact = [
        (-trip_id, "inexact", 12.0, datetime(2024, 1, 1)) for trip_id in range(1, 6)
    ]
    return _shuffle_with_duplicates(rows + exact + inexact, rng)


def _generate_tracking_tables(rng: Random) -> dict[str, list[tuple]]:
    experiment_names = [
        *(
            "/teams/fares/city_fare",
            "/teams/fares/city-fare-2",
            "/teams/fares/City_Fare",
            "/teams/fares/city fare",
        ),
        *(
            "/teams/fares/cityfare",
            "/t/a\\b",
            "/t/a\nb",
            "/t/a🚕b",
            "/t/100%",
            "/t/a.b",
            "/t/aXb/fare",
            "",
            "/t/été",
        ),
    ]
    timestamps = [None, 5, 5, 9, -(2**63), 2**63 - 1]
    start_times = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3),
        datetime(1960, 1, 1),
    ]
    statuses = ["FINISHED"] * 5 + ["FAILED", "RUNNING", "KILLED"]
    param_values = {
        "lr": ["0.001", "1e-3", ""],
        "n_epochs": ["300", " 300"],
        "LR": ["0.5"],
        "notes": ["x" * 3000],
    }
    metric_keys = (
        ["R2 train"] * 3
        + ["R2 test"] * 2
        + ["RMSE test"] * 2
        + ["RMSE train", "r2 train"]
    )
    metric_rows = [
        (rng.choice(RUN_IDS), rng.choice(metric_keys), rng.choice(SCORES), 0)
        for _ in range(330)
    ]
    metric_rows += [
        (
            rng.choice(RUN_IDS[:1] * 12 + RUN_IDS[:8]),
            "loss",
            rng.choice(SCORES),
            10 * rng.randrange(60),
        )
        for _ in range(160)
    ]
    metric_rows.append(("unknown", "loss", NAN, 0))
    return {
        "experiments": [
            (i, name, rng.choice(timestamps))
            for i, name in enumerate(experiment_names * 2)
        ],
        "runs": [
            (
                run_id,
                rng.choice([0] * 12 + list(range(28))),
                rng.choice(start_times),
                rng.choice(statuses),
            )
            for run_id in RUN_IDS[:-2]
        ],
        "run_params": _shuffle_with_duplicates(
            [
                (run_id, key, rng.choice(values))
                for run_id, (key, values) in itertools.product(
                    RUN_IDS, param_values.items()
                )
                if rng.random() < 0.85
            ],
            rng,
        ),
        "run_metrics": _shuffle_with_duplicates(
            _add_sequence_numbers(metric_rows, rng), rng
        ),
    }


def _generate_registry_tables(rng: Random) -> dict[str, list[tuple]]:
    prefixes = [
        *(
            "/teams/fares/city_fare",
            "/teams/fares/City",
            "/teams/%fare",
            "%",
            "",
            "_",
            "%fare%2",
            "/t/a_b",
            "/t/a\\",
        ),
        *(
            "/t/a\\b",
            "/t/a.b",
            "/t/100%",
            "/t/_t_",
            "/t/%b/f_re",
            "/nowhere",
            "_" * 30,
            "%%a_b%",
            "/t/a🚕",
        ),
    ]
    texts = [None, None, "", " ", "two\nlines", "運賃"]
    skewed_models = MODEL_NAMES[:1] * 8 + MODEL_NAMES
    versions = [
        (
            model,
            version,
            rng.choice([None, "unknown", *RUN_IDS, *RUN_IDS[:3] * 8]),
            rng.choice(texts),
        )
        for model, max_version in zip(MODEL_NAMES[:-1], [60] + [4] * len(MODEL_NAMES))
        for version in range(1, max_version + 1)
        if rng.random() < 0.9
    ]
    aliases = ["Champion", "Challenger"] * 3 + ["champion", "Ärchiv"]
    events = [
        (rng.choice(skewed_models), rng.choice(aliases), rng.randint(1, 4))
        for _ in range(150)
    ]
    requests = [
        (
            request_id,
            rng.choice([*skewed_models, "new.model.a"]),
            rng.choice(prefixes),
            rng.choice(texts),
        )
        for request_id in rng.sample(range(1000), 150)
    ]
    return {
        "model_versions": versions,
        "alias_events": _shuffle_with_duplicates(
            _add_sequence_numbers(events, rng), rng
        ),
        "release_requests": _shuffle_with_duplicates(requests, rng),
    }


def _add_sequence_numbers(rows: list[tuple], rng: Random) -> list[tuple]:
    return [
        (*row, seq) for row, seq in zip(rows, rng.sample(range(1, 10**6), len(rows)))
    ]


def _shuffle_with_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
