"""Dictionary encoding for categorical columns. Dictionaries are fitted once and reused across datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.vectors import UNKNOWN_CODE, pack_features
from fareloom.models.network import MAX_EMBEDDING_WIDTH
from fareloom.operators.keyed import broadcast_if_small, is_small
from fareloom.operators.ordered import with_rank
from fareloom.schema import ColumnRoles
from fareloom.session import checkpoint
from fareloom.sources.tables import create_local_df


def fit_dictionaries(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one ``(feature, level, code)`` row per distinct non-null value, in a single pass over ``df``.

    Codes start at 0 and follow the ascending order of the column's original type, so hour 2 precedes hour 10.
    ``level`` is the value cast to a string.
    """
    aliases = {f"value_{index}": name for index, name in enumerate(features)}
    renamed = df.select(*[F.col(name).alias(alias) for alias, name in aliases.items()])
    feature = F.coalesce(
        *[F.when(F.col(alias).isNotNull(), name) for alias, name in aliases.items()]
    )
    values = checkpoint(
        renamed.groupingSets([[alias] for alias in aliases], *aliases)
        .agg(F.grouping_id())
        .select(feature.alias("feature"), *aliases)
        .filter(F.col("feature").isNotNull())
    )
    if is_small(values):
        ranked = values.withColumn(
            "rank", F.row_number().over(Window.partitionBy("feature").orderBy(*aliases))
        )
    else:
        ranked = with_rank(values, ["feature"], list(aliases))
    return ranked.select(
        "feature",
        F.coalesce(*[F.col(alias).cast("string") for alias in aliases]).alias("level"),
        (F.col("rank") - 1).cast("bigint").alias("code"),
    )


def encode(
    df: DataFrame, dictionaries: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_code`` for each feature. Nulls and unseen values are encoded as -1."""
    dictionaries = broadcast_if_small(dictionaries)
    for name in features:
        code_column = f"{name}_code"
        level_column = f"_{name}_level"
        lookup = dictionaries.filter(F.col("feature") == name).select(
            F.col("level").alias(level_column), F.col("code").alias(code_column)
        )
        joined = df.join(
            lookup, F.col(name).cast("string") == F.col(level_column), "left"
        )
        df = joined.withColumn(
            code_column, F.coalesce(code_column, F.lit(UNKNOWN_CODE))
        ).drop(level_column)
    return df


def embedding_sizes(dictionaries: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's cardinality and embedding width (half the cardinality, rounded up, capped at 50)."""
    feature_names = create_local_df(
        dictionaries.sparkSession, [(name,) for name in features], "feature string"
    )
    levels = dictionaries.unionByName(feature_names, allowMissingColumns=True)
    width = F.least(F.lit(MAX_EMBEDDING_WIDTH), F.ceil(F.count("code") / 2)).cast("int")
    return levels.groupBy("feature").agg(
        F.count("code").alias("n_levels"), width.alias("width")
    )


def pack_rows(
    df: DataFrame, dictionaries: DataFrame, roles: ColumnRoles, *keep_columns: str
) -> DataFrame:
    """Build model input rows with the key, ``keep_columns``, and a float32 ``features`` vector and ``label``."""
    code_columns = [f"{name}_code" for name in roles.categorical]
    return encode(df, dictionaries, roles.categorical).select(
        roles.key,
        *keep_columns,
        pack_features(code_columns, roles.numeric).alias("features"),
        F.col(roles.label).cast("float").alias("label"),
    )
