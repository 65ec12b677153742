"""Feature vectors as array columns."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.hashing import seeded_hash
from fareloom.functions.numeric import as_column

UNKNOWN_CODE = -1

_LEVELS_PER_BUCKET = 4


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a possibly nested array literal from JSON, because ``lit`` makes one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def encode_category(value: Column | str, levels: Sequence[str]) -> Column:
    """Return the zero-based index in ``levels`` of the value cast to string, or -1 for null and unknown values.

    Spark scans map literals linearly, so the levels are hashed into small buckets and each row scans only one.
    """
    category = as_column(value).cast("string")
    buckets = [{} for _ in range(1 + len(levels) // _LEVELS_PER_BUCKET)]
    for code, level in enumerate(levels):
        buckets[zlib.crc32(level.encode()) % len(buckets)][level] = code
    bucket = array_literal(buckets, "array<map<string, bigint>>")[
        (F.crc32(category) % len(buckets)).cast("int")
    ]
    return F.coalesce(bucket[category], F.lit(UNKNOWN_CODE))


def pack_features(
    codes: Sequence[Column | str], numerics: Sequence[Column | str]
) -> Column:
    """Pack the category codes, followed by the numeric features, into one float32 vector."""
    return F.array(*[as_column(value).cast("float") for value in (*codes, *numerics)])


def unpack_features(vector: Column | str, n_codes: int) -> list[Column]:
    """Split a packed vector back into integer ``codes`` and unchanged ``numerics``."""
    return [
        F.slice(vector, 1, n_codes).cast("array<bigint>").alias("codes"),
        F.slice(vector, n_codes + 1, F.array_size(vector)).alias("numerics"),
    ]


def dropout(
    vector: Column | str, size: int, key: Column | str, probability: float, seed: int
) -> Column:
    """Zero each of ``size`` elements with the given probability and rescale the rest to preserve the expected value.

    The loop is unrolled into one expression per element because ``transform`` does not support codegen.
    """
    if not 0 <= probability < 1:
        raise ValueError("the dropout probability must be at least 0 and below 1")
    vector, key = as_column(vector), as_column(key)
    keep_threshold = round((probability - 0.5) * 2**64)
    elements = [
        F.when(
            seeded_hash(seed, key, F.lit(index)) >= keep_threshold,
            vector[index] / (1 - probability),
        ).otherwise(0)
        for index in range(size)
    ]
    return F.array(*elements).cast("array<float>")
