"""Batch scoring jobs that predict trip fares with saved networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.scoring import (
    check_columns,
    predict_packed,
    score,
    score_with_networks,
)
from fareloom.operators.keyed import broadcast_if_small
from fareloom.operators.trips import with_features
from fareloom.registry.aliases import CHAMPION, current_aliases, with_run
from fareloom.registry.saved_models import check_signatures, iter_networks, load_network
from fareloom.registry.versions import run_named_by
from fareloom.schema import COORDINATES
from fareloom.sources.store import Replace, Store
from fareloom.sources.tables import (
    create_local_df,
    read_input,
    repartition_if_few_splits,
)


def score_trips(
    spark: SparkSession, trips: str, registry: str, run_id: str, output: str
) -> DataFrame:
    """Predict the fare of every trip with the network saved under ``run_id``.

    Trips with a missing input get a null prediction. Writes and returns ``predictions``.
    """
    registry_store = Store(spark, registry)
    df = _read_features(spark, trips)
    check_signatures(
        registry_store.read("model_signatures").filter(F.col("run_id") == run_id), df
    )
    return _store_predictions(
        score(df, load_network(registry_store.read("saved_models"), run_id)),
        run_id,
        output,
    )


def score_packed(
    spark: SparkSession, features: str, registry: str, run_id: str, output: str
) -> DataFrame:
    """Score a table of ``features`` vectors encoded with the dictionaries of the network saved under ``run_id``.

    Writes and returns ``predictions``.
    """
    registry_store = Store(spark, registry)
    df = read_input(spark, features, "features")
    check_signatures(
        registry_store.read("model_signatures").filter(F.col("run_id") == run_id),
        df,
        packed="features",
    )
    prediction = predict_packed(
        spark, load_network(registry_store.read("saved_models"), run_id), "features"
    )
    return _store_predictions(df.withColumn("prediction", prediction), run_id, output)


def score_by_uri(
    spark: SparkSession,
    model_uris: tuple[str, ...],
    trips: str,
    registry: str,
    output: str,
) -> DataFrame:
    """Score every trip with each model identified by a URI of the form ``runs:/<run id>/model``.

    Writes and returns ``predictions``. Also writes ``unloaded_uris``, listing each URI that failed to load and why.
    """
    return score_uri_table(
        create_local_df(spark, zip(model_uris), "model_uri string"),
        trips,
        registry,
        output,
    )


def score_uri_table(
    uris: DataFrame, trips: str, registry: str, output: str
) -> DataFrame:
    """Score trips with each distinct ``model_uri`` in ``uris``, skipping invalid URIs. See ``score_by_uri``."""
    spark = uris.sparkSession
    registry_store = Store(spark, registry)
    output_store = Store(spark, output)
    parsed_uris = (
        uris.select("model_uri")
        .distinct()
        .withColumn("run_id", run_named_by("model_uri"))
    )
    reason = F.when(F.col("run_id").isNull(), "malformed").otherwise("no_saved_network")
    unmatched_uris = parsed_uris.join(
        registry_store.read("saved_models"), "run_id", "left_anti"
    )
    unloaded_uris = unmatched_uris.select("model_uri", reason.alias("reason"))
    scored = _score_targets(parsed_uris, trips, registry_store).select(
        "model_uri", "trip_id", "run_id", "prediction"
    )
    output_store.commit(
        {"predictions": Replace(scored), "unloaded_uris": Replace(unloaded_uris)}
    )
    return output_store.read("predictions")


def score_by_alias(
    spark: SparkSession, trips: str, registry: str, output: str, alias: str = CHAMPION
) -> DataFrame:
    """Score every trip once for each model whose ``alias`` resolves to a saved network.

    Aliases are resolved from a registry snapshot taken at job start, so one version scores all trips even if
    an alias is reassigned during the job. A network shared by several models is run only once. Writes and
    returns ``predictions``, partitioned by model.
    """
    registry_store = Store(spark, registry)
    targets = with_run(
        current_aliases(registry_store.read("alias_events"), alias),
        registry_store.read("model_versions"),
    )
    # The name prefix keeps the partition directory readable, and the hash of the full name prevents collisions.
    name_prefix = F.left(F.regexp_replace("model_name", r"[^\w.-]", "_"), F.lit(100))
    partition_value = F.concat_ws("-", name_prefix, F.md5("model_name"))
    scored = _score_targets(
        targets.withColumn("model", partition_value), trips, registry_store
    )
    columns = ["model_name", "trip_id", "version", "run_id", "prediction"]
    output_store = Store(spark, output)
    output_store.commit(
        {"predictions": Replace(scored.select(*columns, "model"), ["model"])}
    )
    return output_store.read("predictions").select(*columns)


def _score_targets(targets: DataFrame, trips: str, registry_store: Store) -> DataFrame:
    """Join per-trip predictions to each row of ``targets`` whose ``run_id`` has a saved network."""
    saved_models = registry_store.read("saved_models")
    df = _read_features(registry_store.spark, trips)
    valid_targets = broadcast_if_small(
        targets.join(saved_models, "run_id", "left_semi")
    )
    check_signatures(
        registry_store.read("model_signatures").join(
            valid_targets, "run_id", "left_semi"
        ),
        df,
    )
    return score_with_networks(
        df, iter_networks(saved_models, valid_targets), "trip_id"
    ).join(valid_targets, "run_id")


def _store_predictions(scored: DataFrame, run_id: str, output: str) -> DataFrame:
    store = Store(scored.sparkSession, output)
    store.commit(
        {
            "predictions": Replace(
                scored.select("trip_id", F.lit(run_id).alias("run_id"), "prediction")
            )
        }
    )
    return store.read("predictions")


def _read_features(spark: SparkSession, trips: str) -> DataFrame:
    trips_df = read_input(spark, trips, "trips")
    check_columns(
        trips_df, present=["trip_id"], numeric=COORDINATES, times=["pickup_datetime"]
    )
    return with_features(repartition_if_few_splits(trips_df, "trip_id"))
