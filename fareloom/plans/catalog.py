"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans import (
    errors,
    exploration,
    features,
    ingest,
    linear,
    releases,
    scoring,
    streams,
    tracking,
    training,
)

AREAS = (
    ingest,
    exploration,
    features,
    training,
    scoring,
    linear,
    errors,
    tracking,
    releases,
    streams,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in AREAS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on the tables in ``data_dir``, optionally writing to a new ``output`` directory."""
    registry = queries()
    if name not in registry:
        raise LookupError(
            f"no query is named {name!r}; choose from {', '.join(registry)}"
        )
    result = registry[name](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)
