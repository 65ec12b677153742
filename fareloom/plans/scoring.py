"""Scoring and evaluation queries for saved networks. Single-network queries use the smallest run ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.times import start_of_month
from fareloom.functions.vectors import dropout, unpack_features
from fareloom.jobs.score import score_by_alias, score_trips, score_uri_table
from fareloom.models import evaluation, scoring
from fareloom.models.network import Network
from fareloom.models.training import Settings
from fareloom.operators.normalize import compute_drift
from fareloom.operators.split import split_rule
from fareloom.operators.trips import (
    is_scorable,
    is_usable,
    usable_features,
    with_features,
)
from fareloom.plans.inputs import get_default_run_id, tables
from fareloom.registry import saved_models
from fareloom.registry.aliases import contenders
from fareloom.registry.comparison import compare_by_scoring
from fareloom.registry.versions import model_source
from fareloom.schema import DEFAULT_SEED, FARE_ROLES
from fareloom.session import new_scratch_path
from fareloom.sources.tables import read_table, repartition_if_few_splits, table_path


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's fare with the default network. The prediction is null if an input is missing."""
    run_id = get_default_run_id(spark, data_dir)
    output_path = new_scratch_path(spark, "score")
    return score_trips(
        spark, table_path(data_dir, "trips"), data_dir, run_id, output_path
    )


def score_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with each model's current Champion, if it has a saved network."""
    return score_by_alias(
        spark, table_path(data_dir, "trips"), data_dir, new_scratch_path(spark, "score")
    )


def score_by_model_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with each registered version whose URI resolves to a saved network."""
    uris = (
        read_table(spark, data_dir, "model_versions")
        .select(model_source().alias("model_uri"))
        .dropna()
    )
    return score_uri_table(
        uris, table_path(data_dir, "trips"), data_dir, new_scratch_path(spark, "score")
    )


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with every saved network, regardless of architecture or vocabularies."""
    trips, models = tables(spark, data_dir, "trips", "saved_models")
    features = with_features(repartition_if_few_splits(trips, "trip_id"))
    return scoring.score_with_networks(
        features, saved_models.iter_networks(models), "trip_id"
    )


def score_packed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for scorable trips, unpack their codes and numerics, and score from those alone."""
    network = _load_default_network(spark, data_dir)
    trips = with_features(
        repartition_if_few_splits(
            read_table(spark, data_dir, "trips"), "trip_id"
        ).filter(is_scorable())
    )
    vectors = trips.select(
        "trip_id", scoring.build_feature_vector(network).alias("features")
    )
    prediction = scoring.predict_packed(spark, network, "features").alias("prediction")
    return vectors.select(
        "trip_id", *unpack_features("features", len(network.levels)), prediction
    )


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's concatenated categorical embeddings and its count of out-of-vocabulary values."""
    network = _load_default_network(spark, data_dir)
    return with_features(read_table(spark, data_dir, "trips")).select(
        "trip_id",
        scoring.embedded(network).alias("embedded"),
        scoring.count_unknown(network).alias("n_unknown"),
    )


def feature_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's embedding before and after seeded 50% dropout, with retained values scaled by 2."""
    network = _load_default_network(spark, data_dir)
    trips = with_features(read_table(spark, data_dir, "trips"))
    dropout_col = dropout(
        "embedded", network.embedded_width, "trip_id", Settings().dropout, DEFAULT_SEED
    )
    return trips.select(
        "trip_id", scoring.embedded(network).alias("embedded")
    ).withColumn("dropped", dropout_col)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-layer input for each scorable trip: embeddings, then normalised numeric features."""
    inputs = scoring.first_layer_input(_load_default_network(spark, data_dir))
    trips = with_features(read_table(spark, data_dir, "trips").filter(is_scorable()))
    return trips.select("trip_id", inputs.alias("inputs"))


def model_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved network's input and output signature and the number of trips compatible with it."""
    trips, models = tables(spark, data_dir, "trips", "saved_models")
    return saved_models.describe_signatures(models).join(
        saved_models.compute_trip_coverage(models, trips), "run_id"
    )


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 for every saved network on the train and test splits of the usable trips."""
    trips, models = tables(spark, data_dir, "trips", "saved_models")
    features = usable_features(repartition_if_few_splits(trips, "trip_id")).withColumn(
        "split", split_rule(trips.filter(is_usable()))
    )
    return evaluation.evaluate(features, saved_models.iter_networks(models), "split")


def rescore_champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Champion and Challenger on the same usable trips rather than on logged training metrics."""
    trips, events, versions, models = tables(
        spark, data_dir, "trips", "alias_events", "model_versions", "saved_models"
    )
    return compare_by_scoring(
        contenders(events, versions),
        models,
        usable_features(repartition_if_few_splits(trips, "trip_id")),
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance as the increase in error on usable trips when each input is ablated."""
    trips = usable_features(
        repartition_if_few_splits(read_table(spark, data_dir, "trips"), "trip_id")
    )
    return evaluation.input_importance(trips, _load_default_network(spark, data_dir))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift of the numeric features relative to the statistics stored in each network."""
    trips, models = tables(spark, data_dir, "trips", "saved_models")
    features = usable_features(trips).withColumn(
        "month", start_of_month("pickup_datetime")
    )
    return compute_drift(features, "month", FARE_ROLES.numeric, models)


def _load_default_network(spark: SparkSession, data_dir: str) -> Network:
    return saved_models.load_first_network(read_table(spark, data_dir, "saved_models"))
