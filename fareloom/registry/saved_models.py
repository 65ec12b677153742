"""Access to the ``saved_models`` table, which stores a complete network and its vocabularies in one row per run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.network import Network
from fareloom.models.scoring import MAX_NETWORKS_PER_SCAN, SignatureError
from fareloom.operators.trips import is_scorable, with_calendar
from fareloom.schema import FARE_ROLES, TABLE_SCHEMAS
from fareloom.session import checkpoint
from fareloom.sources.store import Append, Change
from fareloom.sources.tables import create_local_df

ELEMENT_TYPE = "float"
OUTPUT_WIDTH = 1


class UnknownModelError(LookupError):
    """Raised when no saved network exists for the requested run."""


def load_network(saved_models: DataFrame, run_id: str) -> Network:
    record = saved_models.filter(F.col("run_id") == run_id).first()
    if record is None:
        raise UnknownModelError(f"no model is saved under run {run_id!r}")
    return Network.from_record(record)


def load_first_network(saved_models: DataFrame) -> Network:
    """Load the network with the smallest run ID."""
    record = saved_models.orderBy("run_id").first()
    if record is None:
        raise UnknownModelError("there is no saved model")
    return Network.from_record(record)


def iter_networks(
    saved_models: DataFrame, runs: DataFrame | None = None
) -> Iterator[tuple[str, Network]]:
    """Yield ``(run_id, network)`` pairs for ``runs`` (default: all), collecting them to the driver in small batches."""
    selected_models = (
        saved_models
        if runs is None
        else saved_models.join(runs.select("run_id"), "run_id", "left_semi")
    )
    run_ids = (row.run_id for row in selected_models.select("run_id").toLocalIterator())
    while batch_run_ids := list(islice(run_ids, MAX_NETWORKS_PER_SCAN)):
        for record in saved_models.filter(
            F.col("run_id").isin(batch_run_ids)
        ).collect():
            yield record.run_id, Network.from_record(record)


def check_signatures(
    model_signatures: DataFrame, df: DataFrame, packed: str | None = None
) -> None:
    """Raise ``SignatureError`` unless ``df`` matches every stored signature.

    If ``packed`` names a feature vector column, check its type. Otherwise, check that all input columns exist.
    """
    if packed:
        is_compatible = F.format_string("array<%s>", "element_type").eqNullSafe(
            dict(df.dtypes).get(packed)
        )
    else:
        is_compatible = F.size(F.array_except("input_columns", F.lit(df.columns))) == 0
    if mismatch := model_signatures.filter(~is_compatible).first():
        expected = (
            f"{mismatch.input_columns}, by name or packed as {mismatch.element_type}"
        )
        raise SignatureError(f"run {mismatch.run_id} takes {expected}")


def build_network_changes(
    spark: SparkSession, networks: Mapping[str, Network]
) -> dict[str, Change]:
    """Build the store changes that append each network and its signature, keyed by run ID."""
    records = [
        (run_id, *network.to_record().values()) for run_id, network in networks.items()
    ]
    signatures = [
        (run_id, network.inputs, len(network.inputs), OUTPUT_WIDTH, ELEMENT_TYPE)
        for run_id, network in networks.items()
    ]
    return {
        "saved_models": Append(
            create_local_df(spark, records, TABLE_SCHEMAS["saved_models"])
        ),
        "model_signatures": Append(
            create_local_df(spark, signatures, TABLE_SCHEMAS["model_signatures"])
        ),
    }


def describe_signatures(saved_models: DataFrame) -> DataFrame:
    """Return each saved network's input and output signature, layer widths and trainable parameter count."""

    def sum_array(values: Column) -> Column:
        return F.reduce(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def get_layer_width(layer: Column) -> Column:
        return F.array_size(
            F.filter("units.layer", lambda unit_layer: unit_layer == layer)
        )

    # Each unit has a bias, scale and shift in addition to its weights; each numeric feature has a scale and shift.
    n_parameters = (
        sum_array(F.transform("embeddings.vector", F.array_size))
        + sum_array(F.transform("units.weights", F.array_size))
        + 3 * F.array_size("units")
        + 2 * F.array_size("numerics")
        + (F.array_size("out_weights") + 1)
    )
    return saved_models.select(
        "run_id",
        (
            F.array_size(F.array_distinct("embeddings.feature"))
            + F.array_size("numerics")
        ).alias("input_width"),
        F.lit(OUTPUT_WIDTH).alias("output_width"),
        F.lit(ELEMENT_TYPE).alias("element_type"),
        F.transform(
            F.sort_array(F.array_distinct("units.layer")), get_layer_width
        ).alias("layer_widths"),
        n_parameters.alias("n_parameters"),
    )


def compute_trip_coverage(saved_models: DataFrame, trips: DataFrame) -> DataFrame:
    """For each network, count trips with missing inputs, out-of-vocabulary levels and fully compatible inputs.

    Trips are pre-aggregated by hour of the week, so models are joined against at most 169 level combinations.
    """
    features = FARE_ROLES.categorical
    level_cols = [
        F.when(is_scorable(), F.col(name)).cast("string").alias(name)
        for name in features
    ]
    combination_counts = checkpoint(with_calendar(trips).groupBy(*level_cols).count())
    n_scorable, n_trips = combination_counts.agg(
        F.zeroifnull(F.sum(F.when(F.col("hour").isNotNull(), F.col("count")))),
        F.zeroifnull(F.sum("count")),
    ).first()
    required_levels = combination_counts.withColumn(
        "combination", F.array(*features)
    ).unpivot(["combination", "count"], list(features), "feature", "level")
    matched_counts = (
        saved_models.select("run_id", F.inline_outer("embeddings"))
        .join(required_levels, ["feature", "level"], "left")
        .groupBy("run_id", "combination")
        .agg(
            F.when(F.count("count") == len(features), F.max("count"))
            .otherwise(0)
            .alias("n")
        )
    )
    return matched_counts.groupBy("run_id").agg(
        F.lit(n_trips - n_scorable).cast("bigint").alias("n_incomplete"),
        (n_scorable - F.sum("n")).alias("n_unknown"),
        F.sum("n").alias("n_fitting"),
    )
