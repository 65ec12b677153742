"""Feature engineering queries that turn trips into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.times import LOCAL_ZONE, shift_hours
from fareloom.jobs import prepare
from fareloom.operators import categories
from fareloom.operators.normalize import standardize
from fareloom.operators.trips import with_calendar, with_features
from fareloom.schema import FARE_ROLES
from fareloom.session import new_scratch_path
from fareloom.sources.tables import read_table, table_path

CATEGORICAL_COLUMNS = FARE_ROLES.categorical


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's distance, local time, hour, AM/PM and day of week."""
    trips = with_features(read_table(spark, data_dir, "trips"))
    return trips.select("trip_id", "distance", "local_time", *CATEGORICAL_COLUMNS)


def zoned_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive timezone-aware calendar features, flagging trips where the fixed UTC offset gives the wrong time."""
    trips = with_calendar(read_table(spark, data_dir, "trips"), LOCAL_ZONE)
    offset_mismatch = F.col("local_time") != shift_hours("pickup_datetime")
    return trips.select(
        "trip_id", "local_time", *CATEGORICAL_COLUMNS, offset_mismatch.alias("differs")
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to the distinct values of each categorical feature, in sort order."""
    return prepare.build_dictionaries(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "dictionaries")
    )


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trip's categorical values as dictionary codes, using -1 for null."""
    trips = with_calendar(read_table(spark, data_dir, "trips"))
    encoded = categories.encode(
        trips,
        categories.fit_dictionaries(trips, CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
    return encoded.select("trip_id", *[f"{name}_code" for name in CATEGORICAL_COLUMNS])


def embedding_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality and embedding dimension of each categorical feature."""
    trips = with_calendar(read_table(spark, data_dir, "trips"))
    return categories.embedding_sizes(
        categories.fit_dictionaries(trips, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to train or test using a deterministic, exact 80/20 split."""
    split_trips = prepare.split_trips(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "split")
    )
    return split_trips.select("trip_id", "split")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable trip's split, with its nine-element feature vector and label as 32-bit floats."""
    return prepare.build_features(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "features")
    )


def batch_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six numeric features using statistics from the whole table."""
    trips = with_features(read_table(spark, data_dir, "trips"))
    return standardize(trips.select("trip_id", *FARE_ROLES.numeric), FARE_ROLES.numeric)
