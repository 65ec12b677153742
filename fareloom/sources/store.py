"""A directory of Parquet tables with atomic multi-table commits.

Spark's writers can neither safely overwrite a table during a read nor update two tables atomically. Jobs
here need both, e.g. to commit a run with its metrics or a batch with its offset. Each write therefore goes
to a new directory, and a small versioned manifest lists the directories that make up each table::

    <root>/<table>/<random id>/part-*.parquet
    <root>/_commits/0000000007.json

Reading a table is always a plain scan of its directories. A job that fails before publishing its manifest
leaves the tables unchanged. A store supports one writer at a time; a commit based on a stale version fails.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.schema import TABLE_SCHEMAS
from fareloom.sources.files import Location

log = logging.getLogger(__name__)

_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``. A table written with ``partition_by`` supports only full overwrites."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class PartitionSet:
    """A set of table partitions: ``rule`` is the integer SQL partition expression, ``numbers`` the selected ids."""

    rule: str
    numbers: Collection[int]
    inverted: bool = False

    def others(self) -> PartitionSet:
        """Return the complement, which selects everything that a read of this set skips."""
        return replace(self, inverted=not self.inverted)


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the data that ``Store.read`` returns for ``parts`` with ``rows``. Other partitions are unchanged."""

    rows: DataFrame
    parts: PartitionSet


Change = Replace | Append | ReplacePartitions


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this store was opened."""


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry. Maps each directory to its partition id under ``rule``, or None if unpartitioned."""

    schema: str | None
    folders: dict[str, int | None] = field(default_factory=dict)
    rule: str | None = None

    def folders_of(self, partitions: PartitionSet | None) -> list[str]:
        def may_match(partition_id: int | None) -> bool:
            return (
                partition_id is None
                or partitions.rule != self.rule
                or partition_id in partitions.numbers
            )

        return [
            path
            for path, partition_id in self.folders.items()
            if not partitions or may_match(partition_id) != partitions.inverted
        ]


class Store:
    """A snapshot of the tables under ``root``, plus any commits made through this instance.

    A table with no commits is read from ``<name>.parquet`` in the root, so any directory of plain Parquet
    tables can be opened as a store. Pass an existing version as ``known`` to avoid listing the commit log.
    """

    def __init__(
        self, spark: SparkSession, root: str, known: int | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        if known is None:
            latest_name = (self.root / "_commits").last_name(
                "[0-9]" * _VERSION_DIGITS + ".json"
            )
            known = int(latest_name.removesuffix(".json")) if latest_name else 0
        self.version = known
        while self._manifest_file(self.version + 1).exists():
            self.version += 1
        self._manifest = {"tables": {}, "marks": {}}
        if self.version:
            self._manifest = json.loads(self._manifest_file(self.version).read())

    def start_from(self, source_dir: str) -> None:
        """Initialize a new store as a shallow clone of the built-in tables in ``source_dir``, which is only read."""
        if self.version:
            raise FileExistsError(f"there is a store at {self.root.uri} already")
        locations = {
            name: Location(self.spark, f"{source_dir}/{name}.parquet")
            for name in TABLE_SCHEMAS
        }
        self._record(
            {
                name: _ManifestEntry(TABLE_SCHEMAS[name], {location.uri: None})
                for name, location in locations.items()
                if location.exists()
            }
        )

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"] or bool(self._table(name).folders)

    def mark(self, name: str) -> int | None:
        """Return the last committed value of the marker ``name``, such as a stream's latest batch id."""
        return self._manifest["marks"].get(name)

    def read(self, name: str, partitions: PartitionSet | None = None) -> DataFrame:
        """Read a table, optionally pruned to the directories that may contain rows of ``partitions``.

        A built-in table reads as empty until its first write.
        """
        entry = self._table(name)
        if not entry.folders and not entry.schema:
            raise LookupError(f"no table {name!r} in {self.root.uri}")
        return self._scan(entry, entry.folders_of(partitions))

    def commit(
        self, changes: Mapping[str, Change], marks: Mapping[str, int] | None = None
    ) -> None:
        """Write the changes in parallel, then commit them atomically together with ``marks``."""
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self._apply), name, change
                )
                for name, change in changes.items()
            }
        self._record({name: future.result() for name, future in futures.items()}, marks)
        log.info("commit %d at %s: %s", self.version, self.root.uri, ", ".join(changes))

    def _table(self, name: str) -> _ManifestEntry:
        if name in self._manifest["tables"]:
            return _ManifestEntry(**self._manifest["tables"][name])
        fallback_path = f"{name}.parquet"
        return _ManifestEntry(
            TABLE_SCHEMAS.get(name),
            {fallback_path: None} if (self.root / fallback_path).exists() else {},
        )

    def _apply(self, name: str, change: Change) -> _ManifestEntry:
        """Write a change's data files and return the table's new, uncommitted manifest entry."""
        entry = self._table(name)
        df = change.rows
        output_dir = f"{name}/{uuid.uuid4().hex}"
        if isinstance(change, Replace):
            df.write.parquet(
                self._uri(output_dir), partitionBy=list(change.partition_by) or None
            )
            return _ManifestEntry(_schema_to_ddl(df), {output_dir: None})
        existing_df = (
            self._scan(entry, list(entry.folders)[-1:]) if entry.folders else df
        )
        if sorted(existing_df.dtypes) != sorted(df.dtypes):
            raise ValueError(
                f"table {name!r} has the columns {existing_df.dtypes}, not {df.dtypes}"
            )
        if isinstance(change, Append):
            df.write.parquet(self._uri(output_dir))
            return replace(
                entry,
                schema=_schema_to_ddl(existing_df),
                folders={**entry.folders, output_dir: None},
            )

        partitioned_df = df.withColumn("partition", F.expr(change.parts.rule)).hint(
            "rebalance", "partition"
        )
        partitioned_df.write.parquet(self._uri(output_dir), partitionBy="partition")
        new_dirs = {
            f"{output_dir}/{subdir}": int(subdir.split("=")[1])
            for subdir in (self.root / output_dir).names("partition=*")
        }
        replaced_dirs = set(entry.folders_of(change.parts))
        retained_dirs = {
            path: partition_id
            for path, partition_id in entry.folders.items()
            if path not in replaced_dirs
        }
        return _ManifestEntry(
            _schema_to_ddl(existing_df), retained_dirs | new_dirs, change.parts.rule
        )

    def _scan(self, entry: _ManifestEntry, paths: Sequence[str]) -> DataFrame:
        if not entry.schema:
            return self.spark.read.parquet(*map(self._uri, paths))
        schema = StructType.fromDDL(entry.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*map(self._uri, paths))
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _record(
        self,
        tables: Mapping[str, _ManifestEntry],
        marks: Mapping[str, int] | None = None,
    ) -> None:
        entries = self._manifest["tables"] | {
            name: asdict(entry) for name, entry in tables.items()
        }
        self._publish(
            {"tables": entries, "marks": {**self._manifest["marks"], **(marks or {})}}
        )

    def _publish(self, manifest: dict) -> None:
        pending_file = self.root / f"_pending/{uuid.uuid4().hex}.json"
        pending_file.write(json.dumps(manifest, indent=1).encode())
        try:
            pending_file.rename(self._manifest_file(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.uri} has changed; run the job again"
            ) from error
        self._manifest = manifest
        self.version += 1

    def _manifest_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:0{_VERSION_DIGITS}d}.json"

    def _uri(self, path: str) -> str:
        return path if ":/" in path else f"{self.root.uri}/{path}"


def _schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
