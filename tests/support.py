"""Helpers for building small tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fareloom.schema import TABLE_SCHEMAS, TRIP_COLUMNS
from fareloom.session import configured
from fareloom.sources.store import Store

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FLOATS = pa.list_(pa.float32())
_NORMALIZATION = [
    (name, pa.float32()) for name in ("mean", "variance", "scale", "shift")
]
_SAVED_MODELS = pa.schema(
    {
        "run_id": pa.string(),
        "embeddings": pa.list_(
            pa.struct({"feature": pa.string(), "level": pa.string(), "vector": _FLOATS})
        ),
        "numerics": pa.list_(pa.struct([("feature", pa.string()), *_NORMALIZATION])),
        "units": pa.list_(
            pa.struct(
                [
                    ("layer", pa.int32()),
                    ("weights", _FLOATS),
                    ("bias", pa.float32()),
                    *_NORMALIZATION,
                ]
            )
        ),
        "out_weights": _FLOATS,
        "out_bias": pa.float32(),
    }
)


def make_trip(trip_id: int, **overrides: object) -> tuple:
    """Build a trip row from valid defaults, applying any column overrides."""
    defaults = dict(
        zip(
            TRIP_COLUMNS,
            (
                trip_id,
                datetime(2024, 3, 7, 18, 5),
                12.5,
                -73.99,
                40.75,
                -73.95,
                40.78,
                1,
            ),
        )
    )
    return tuple({**defaults, **overrides}.values())


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    if table_name == "saved_models":
        schema = _SAVED_MODELS
    else:
        columns = map(str.split, TABLE_SCHEMAS[table_name].split(","))
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns}
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def get_executed_plan(df: DataFrame, mode: str = "simple") -> str:
    """Execute the DataFrame and return its final physical plan.

    The formatted mode also includes details for each operator, including those of the initial plan.
    """
    explain_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with configured(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as out:
        df.collect()
        df.explain(mode)
    return (
        out.getvalue()
        if mode == "formatted"
        else out.getvalue().split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            if Path(path := f"{data_dir}/{table_name}.parquet").exists():
                connection.execute(
                    f"CREATE TABLE {table_name} AS SELECT * FROM read_parquet('{path}')"
                )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both lists contain the same rows, including duplicates, ignoring row order.

    Column names and order must match. Floats are compared within ``tolerance``, and NaN equals NaN.
    """
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


@contextmanager
def as_if_on(spark: SparkSession, cores: int) -> Iterator[None]:
    """Simulate a cluster size by overriding parallelism, shuffle partitions, file splits and Arrow batch size."""
    settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.leafNodeDefaultParallelism": str(cores),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(20_000 // cores),
    }
    with patch.object(
        type(spark.sparkContext), "defaultParallelism", cores
    ), configured(spark, settings):
        yield


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(
    number: int, touching: str | None = None, after: bool = False
) -> Iterator[None]:
    """Raise ``Stopped`` at a job's n-th commit, once its data files are written.

    The failure occurs just before the manifest is published, or just after if ``after`` is set. If ``touching``
    is given, only commits that include that table are counted.
    """
    original_publish = Store._publish
    commit_counter = itertools.count(1)

    def publish_with_failure(store: Store, manifest: dict) -> None:
        should_stop = (touching is None or touching in manifest["tables"]) and next(
            commit_counter
        ) == number
        if after or not should_stop:
            original_publish(store, manifest)
        if should_stop:
            raise Stopped

    with patch.object(Store, "_publish", publish_with_failure):
        yield


def _sort_key(values: Iterable) -> list[tuple]:
    """Build a sort key with exact values first, so floating-point error in the others can't reorder rows."""
    ordered = sorted(
        values, key=lambda value: value is None or isinstance(value, float | list)
    )
    return [
        (
            type(value).__name__,
            value != value,
            0 if value is None or value != value else value,
        )
        for value in ordered
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
