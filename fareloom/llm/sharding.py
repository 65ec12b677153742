"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node clockwise from its hash. No shard
exceeds its capacity: once it is full, keys overflow clockwise to the next node whose shard has spare capacity.

All keys in an *arc*, the hash range preceding a node, share a probe sequence. Overflow can therefore be planned
from one row count per arc, and a row's rank on the ring is enough to look up its assignment in that plan.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column
from fareloom.llm.corpus import duplicate_row_salt
from fareloom.operators.ordered import POSITION_COLUMN, SLICE_COLUMN, sort_groups
from fareloom.sources.tables import create_local_df

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


class ShardSegment(NamedTuple):
    """``n_rows`` consecutive rows of an arc from offset ``first``, assigned to a shard that has ``filled`` rows so far."""

    arc: int
    first: int
    n_rows: int
    shard: int
    filled: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded loads.

    ``slack`` is the fraction by which a shard may exceed the average load. More slack moves fewer rows when shards
    are added.
    """

    n_shards: int = 16
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node for each, and no negative slack"
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The position and shard of every node, in ring order. A node's position is independent of other shards."""

        def hash_node(shard: int, replica: int) -> int:
            return int.from_bytes(
                hashlib.sha256(f"{shard}:{replica}".encode()).digest()[:8],
                "big",
                signed=True,
            )

        replicas = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, replica), shard)
            for shard in range(self.n_shards)
            for replica in replicas
        )

    def arc_of(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position``, using binary search."""
        positions = F.from_json(
            F.lit(str([node_position for node_position, _ in self.nodes])),
            "array<bigint>",
        )
        steps = F.lit(
            [2**power for power in reversed(range(len(self.nodes).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(positions, index + step - 1) < position, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance) % len(self.nodes)

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's capacity. Without slack, they sum to exactly ``n_rows`` and differ by at most one."""
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.n_shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]

    def plan(self, arc_counts: Mapping[int, int]) -> list[ShardSegment]:
        """Assign each arc's rows to shards. All arcs try their own node first, then overflow one node per round."""
        capacities = self.capacities(sum(arc_counts.values()))
        loads = Counter()
        pending, segments, hops = dict(sorted(arc_counts.items())), [], 0
        while pending:
            for arc, n_remaining in pending.items():
                shard = self.nodes[(arc + hops) % len(self.nodes)][1]
                if n_assigned := min(n_remaining, capacities[shard] - loads[shard]):
                    segments.append(
                        ShardSegment(
                            arc,
                            arc_counts[arc] - n_remaining,
                            n_assigned,
                            shard,
                            loads[shard],
                        )
                    )
                    loads[shard] += n_assigned
                    pending[arc] -= n_assigned
            pending, hops = {
                arc: n_remaining for arc, n_remaining in pending.items() if n_remaining
            }, hops + 1
        return segments


def assign_shards(
    df: DataFrame, key: Column | str = "text", ring: HashRing = HashRing()
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows with equal keys, including null, share a shard unless it reaches capacity. Ties are broken by ``doc_id``,
    then by a hash of all columns. Their slots are spread out so that duplicates are not read consecutively. Every row
    gets its own slot, including duplicate rows and rows with a null id. Empty input returns no rows. The result does
    not depend on the input partitioning.
    """
    input_row = F.struct("*").alias("row")
    keyed = df.select(
        input_row,
        F.xxhash64(as_column(key)).alias("position"),
        F.col("doc_id").alias("tie"),
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    keyed = keyed.withColumns(
        {
            "arc": ring.arc_of(F.col("position")),
            "content": row_hash,
            "salt": duplicate_row_salt(),
        }
    )
    sorted_df = sort_groups(keyed, ["arc"], ["position", "tie", "content", "salt"])
    # Safe to broadcast: the plan has one row per slice, one per node and two per shard, regardless of input size.
    joined = sorted_df.join(
        F.broadcast(_plan_by_slice(sorted_df, ring)), [SLICE_COLUMN, "arc"]
    )
    assigned = joined.filter(
        (F.col(POSITION_COLUMN) >= F.col("start"))
        & (F.col(POSITION_COLUMN) < F.col("end"))
    )
    index_in_shard = (F.col(POSITION_COLUMN) - F.col("start") + F.col("filled")).cast(
        "decimal(19, 0)"
    )
    slot = (index_in_shard * F.col("stride") % F.col("load")).cast("bigint")
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return assigned.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _plan_by_slice(sorted_df: DataFrame, ring: HashRing) -> DataFrame:
    """Build the shard assignment plan as ranges of row positions within each slice of the sorted rows."""
    slice_stats = sorted(
        sorted_df.groupBy("arc", SLICE_COLUMN)
        .agg(F.min(POSITION_COLUMN), F.count("*"))
        .collect()
    )
    arc_counts, slices_by_arc = Counter(), {}
    for arc, slice_id, first_position, n_rows in slice_stats:
        slices_by_arc.setdefault(arc, []).append(
            (slice_id, first_position - arc_counts[arc], first_position, n_rows)
        )
        arc_counts[arc] += n_rows
    segments = ring.plan(arc_counts)
    loads = {segment.shard: segment.filled + segment.n_rows for segment in segments}
    ranges = [
        (
            slice_id,
            arc,
            offset + first,
            offset + first + n_rows,
            shard,
            prior_load,
            loads[shard],
            _coprime_stride(loads[shard]),
        )
        for arc, first, n_rows, shard, prior_load in segments
        for slice_id, offset, first_position, n_slice_rows in slices_by_arc[arc]
        if first_position - n_rows < offset + first < first_position + n_slice_rows
    ]
    schema = f"{SLICE_COLUMN} int, arc int, start bigint, end bigint, shard int, filled bigint, load bigint, stride bigint"
    return create_local_df(sorted_df.sparkSession, ranges, schema)


def _coprime_stride(load: int) -> int:
    """Return a stride coprime to ``load``, so it visits every slot, that spreads adjacent rows far apart."""
    return next(
        stride
        for stride in count(round(load * _INVERSE_GOLDEN_RATIO))
        if math.gcd(stride, load) == 1
    )
