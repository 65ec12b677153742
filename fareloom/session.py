"""SparkSession setup and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column operator more than doubles the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training runs many short tasks. Over TCP, each of them may wait 40 ms for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Mini-batch tasks all fetch the model from one executor. Disable locality so they don't queue on that host.
    "spark.shuffle.reduceLocality.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings fall back to the cluster configuration."""
    builder = SparkSession.builder.appName("fareloom").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fareloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/fareloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this allows column pruning and predicate pushdown."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a new scratch directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_and_reload(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        Location(spark, scratch_dir).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Cached partitions are recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the worker nodes."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive = (
                Location(spark, new_scratch_path(spark, "package"))
                / f"{uuid.uuid4().hex}.zip"
            )
            archive.write(_zip_package(package_dir))
            sc.addPyFile(archive.uri)
        _shipped_app_ids.add(sc.applicationId)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
