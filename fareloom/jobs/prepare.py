"""Jobs that prepare training data from a trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.categories import embedding_sizes, fit_dictionaries, pack_rows
from fareloom.operators.split import side, with_split
from fareloom.operators.trips import usable_features, with_features
from fareloom.schema import DEFAULT_SEED, FARE_ROLES, ColumnRoles
from fareloom.sources.store import Replace, Store
from fareloom.sources.tables import read_input


def split_trips(
    spark: SparkSession,
    trips: str,
    output: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split trips deterministically into train and test sets with exact proportions.

    Writes and returns ``split_trips``, partitioned by ``split``.
    """
    split_df = with_split(
        read_input(spark, trips, "trips"), test_share=test_share, seed=seed
    )
    store = Store(spark, output)
    store.commit({"split_trips": Replace(split_df, partition_by=["split"])})
    return store.read("split_trips")


def build_dictionaries(
    spark: SparkSession,
    trips: str,
    output: str,
    categorical: tuple[str, ...] = FARE_ROLES.categorical,
) -> DataFrame:
    """Build a value-to-index dictionary for encoding each categorical feature.

    Writes and returns ``dictionaries``.
    """
    store = Store(spark, output)
    dictionaries = fit_dictionaries(
        with_features(read_input(spark, trips, "trips")), categorical
    )
    store.commit({"dictionaries": Replace(dictionaries)})
    return store.read("dictionaries")


def build_features(
    spark: SparkSession,
    trips: str,
    output: str,
    categorical: tuple[str, ...] = FARE_ROLES.categorical,
    numeric: tuple[str, ...] = FARE_ROLES.numeric,
    label: str = FARE_ROLES.label,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the usable trips and build feature vectors, fitting the dictionaries on the train split only.

    Writes ``features`` (partitioned by ``split``), ``dictionaries`` and ``embedding_sizes``.
    Returns the features.
    """
    roles = ColumnRoles(categorical, numeric, label)
    features_df = with_split(
        usable_features(read_input(spark, trips, "trips")), seed=seed
    )
    dictionaries = fit_dictionaries(side(features_df, "train"), categorical)
    store = Store(spark, output)
    store.commit(
        {
            "features": Replace(
                pack_rows(features_df, dictionaries, roles, "split"),
                partition_by=["split"],
            ),
            "dictionaries": Replace(dictionaries),
            "embedding_sizes": Replace(embedding_sizes(dictionaries, categorical)),
        }
    )
    return store.read("features")
