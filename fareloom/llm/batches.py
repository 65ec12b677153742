"""Running NumPy over Arrow batches of bounded size, and the array idioms that such code shares."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.session import ship_package

Batches = Iterable[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, object]]

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def map_texts(
    rows: DataFrame, function: BatchFunction, schema: str, batch_bytes: int = 2**20
) -> DataFrame:
    """Apply ``function``, which returns columns by name, to batches of about ``batch_bytes`` of non-null ``text``."""

    def by_size(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = (
                counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // batch_bytes
            )
            for start, end in pairwise([*run_starts(filled), batch.num_rows]):
                yield batch.slice(start, end - start)

    return _map_batches(rows, by_size, function, schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], function: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``function`` to batches of many whole groups. The caller bounds the groups; keys are non-null numbers."""

    def by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            joined = (
                pa.Table.from_batches([*unfinished, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            last_start = run_starts(*[joined[key].to_numpy() for key in keys])[-1]
            if last_start:
                yield joined.slice(0, last_start)
            unfinished = [joined.slice(last_start)]
        yield from unfinished

    return _map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), by_group, function, schema
    )


def _map_batches(
    rows: DataFrame,
    cut: Callable[[Batches], Batches],
    function: BatchFunction,
    schema: str,
) -> DataFrame:
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)

    return rows.mapInArrow(apply, struct)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and last where they all end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of these lengths: the number of its run, and its place in the run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every other at which any of the columns changes its value."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def build_list_array(
    owners: np.ndarray, n_lists: int, **fields: object
) -> pa.ListArray:
    """An Arrow column of ``n_lists`` lists of structs. ``owners`` rises and says which list each struct is in."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32), structs
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose element ``i`` is the eight bytes from position ``i``, read as one number."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mapping in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range."""
    n_chunks = (ends - starts + 7) // 8
    owner, number = ragged_indices(n_chunks)
    at = starts[owner] + 8 * number
    chunks = (
        sliding_uint64_view(data)[at] & _LOW_BYTE_MASKS[np.minimum(ends[owner] - at, 8)]
    )
    sums = np.add.reduceat(
        mix64(chunks + (number + 1).view(np.uint64) * _GOLDEN_GAMMA),
        counts_to_offsets(n_chunks)[:-1],
    )
    return mix64(sums + (ends - starts).astype(np.uint64))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    n = max(0, len(values) - width + 1)
    hashes = values[:n] + np.uint64(width << 32)
    for step in range(1, width):
        hashes = hashes * _GOLDEN_GAMMA + values[step : step + n]
    return mix64(hashes)
