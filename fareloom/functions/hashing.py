"""Random draws that are a function of a seed and a row's key.

``rand()`` depends on partitioning and row order, so a retried task may draw differently. These don't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column


def seeded_digest(seed: int, key: Column | str) -> Column:
    """The hexadecimal MD5 of ``<seed>:<key>``, which any other tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))


def assign_fold(seed: int, key: Column | str, folds: int) -> Column:
    """The cross-validation fold of a row, from the first 32 bits of its digest."""
    leading_bits = F.conv(F.substring(seeded_digest(seed, key), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (leading_bits % folds).cast("int")


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """64 evenly spread bits; much cheaper than a digest."""
    return F.xxhash64(F.lit(seed), *keys)


def seeded_integer(seed: int, key: Column | str, lowest: int, highest: int) -> Column:
    """A draw from ``lowest`` to ``highest``, both included."""
    return (F.pmod(seeded_hash(seed, key), F.lit(highest - lowest + 1)) + lowest).cast(
        "int"
    )
