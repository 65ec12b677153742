"""Batch and streaming inference with saved networks.

Features are computed and assembled into vectors in the JVM. Only the vectors are sent to Python, as Arrow
batches, and scoring a batch takes a few matrix multiplications.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from fareloom.functions.numeric import is_finite, standardized
from fareloom.functions.vectors import (
    UNKNOWN_CODE,
    encode_category,
    array_literal,
    pack_features,
)
from fareloom.models.network import Network
from fareloom.session import checkpoint, ship_package

# Limits on the networks scored in one scan of the input. A network over the parameter limit is scored alone.
MAX_PARAMETERS_PER_SCAN = 10_000_000
MAX_NETWORKS_PER_SCAN = 16


class SignatureError(ValueError):
    """The input columns or vector length don't match the network's input signature."""


def check_columns(
    df: DataFrame,
    present: Iterable[str],
    numeric: Iterable[str],
    times: Iterable[str] = (),
) -> None:
    """Raise ``SignatureError`` if a required column is missing or lacks the expected numeric or timestamp type."""
    expected = {DataType: present, NumericType: numeric, TimestampNTZType: times}
    actual = {field.name: field.dataType for field in df.schema}
    invalid = [
        name
        for dtype, names in expected.items()
        for name in names
        if not isinstance(actual.get(name), dtype)
    ]
    if invalid:
        raise SignatureError(
            f"the input columns {invalid} are missing or of the wrong type"
        )


def codes(network: Network) -> list[Column]:
    return [
        encode_category(feature, levels) for feature, levels in network.levels.items()
    ]


def count_unknown(network: Network) -> Column:
    """Count a row's categorical features that are null or out of vocabulary."""
    return sum(
        ((code == UNKNOWN_CODE).cast("int") for code in codes(network)), F.lit(0)
    )


def is_complete(network: Network) -> Column:
    """Check that all categorical inputs are non-null and all numeric inputs are finite."""
    return reduce(and_, map(F.isnotnull, network.levels), is_finite(*network.numerics))


def build_feature_vector(network: Network) -> Column:
    return pack_features(codes(network), network.numerics)


def embedded(network: Network) -> Column:
    """Concatenate the embeddings of a row's categorical features, using zeros for unknown levels."""
    embeddings = []
    for feature, code in zip(network.levels, codes(network)):
        embedding_table = np.roll(network.vectors(feature), 1, axis=0)
        embeddings.append(
            array_literal(embedding_table.tolist(), "array<array<float>>")[code + 1]
        )
    return F.concat(*embeddings)


def first_layer_input(network: Network) -> Column:
    """Concatenate the embeddings with the numeric features, cast to float32 and normalised with the saved values."""
    numerics = [
        standardized(
            F.col(stats["feature"]).cast("float"), stats["mean"], stats["variance"]
        )
        * stats["scale"]
        + stats["shift"]
        for stats in network.to_record()["numerics"]
    ]
    return F.concat(embedded(network).cast("array<double>"), F.array(*numerics))


def predict_packed(
    spark: SparkSession, network: Network, vector: Column | str
) -> Column:
    """Predict from a feature vector. A null vector returns null; a signature mismatch fails the job."""
    ship_package(spark)
    broadcast_network = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return _predict_batch(broadcast_network.value, vectors)

    return predict(vector)


def predict_from_columns(df: DataFrame, network: Network) -> Column:
    """Predict from the feature columns of ``df``, returning null where any feature is null or non-finite."""
    check_columns(df, network.levels, network.numerics)
    return predict_packed(
        df.sparkSession,
        network,
        F.when(is_complete(network), build_feature_vector(network)),
    )


def score(df: DataFrame, network: Network) -> DataFrame:
    return df.withColumn("prediction", predict_from_columns(df, network))


def score_with_networks(
    df: DataFrame, networks: Iterable[tuple[str, Network]], *keep_columns: str
) -> DataFrame:
    """Score every row with every network, returning ``keep_columns``, ``run_id`` and ``prediction``.

    Networks are scored in groups of bounded size, one scan per group. Each group's output is checkpointed
    before the next group is loaded, so no query plan holds more than one group's weights.
    """
    scored_dfs, group = [], {}
    for run_id, network in networks:
        n_parameters = sum(member.n_parameters for member in (*group.values(), network))
        if group and (
            len(group) == MAX_NETWORKS_PER_SCAN
            or n_parameters > MAX_PARAMETERS_PER_SCAN
        ):
            scored_dfs.append(checkpoint(_score_group(df, group, keep_columns)))
            group = {}
        group[run_id] = network
    return reduce(DataFrame.union, scored_dfs, _score_group(df, group, keep_columns))


def _score_group(
    df: DataFrame, networks: Mapping[str, Network], keep_columns: tuple[str, ...]
) -> DataFrame:
    if not networks:
        null_columns = {
            "run_id": F.lit(None).cast("string"),
            "prediction": F.lit(None).cast("double"),
        }
        return df.select(*keep_columns).withColumns(null_columns).limit(0)
    stack_args = [
        arg
        for run_id, model in networks.items()
        for arg in (F.lit(run_id), predict_from_columns(df, model))
    ]
    return df.select(
        *keep_columns,
        F.stack(F.lit(len(networks)), *stack_args).alias("run_id", "prediction"),
    )


def _predict_batch(network: Network, vectors: pa.Array) -> pa.Array:
    n_inputs = len(network.inputs)
    if set(vectors.value_lengths().drop_null().unique().to_pylist()) - {n_inputs}:
        raise SignatureError(f"the network takes vectors of {n_inputs} elements")
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_inputs)
    for (feature, levels), feature_codes in zip(network.levels.items(), matrix.T):
        if not ((feature_codes >= UNKNOWN_CODE) & (feature_codes < len(levels))).all():
            raise SignatureError(
                f"codes of {feature} must be from {UNKNOWN_CODE} to {len(levels) - 1}"
            )
    null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
    predictions = np.zeros(len(vectors))
    predictions[~null_mask] = network.predict(matrix)
    return pa.array(predictions, mask=null_mask)
