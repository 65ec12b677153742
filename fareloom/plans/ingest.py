"""Ingestion queries that load raw CSV lines into a trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import ingest
from fareloom.plans.inputs import create_scratch_store
from fareloom.session import new_scratch_path
from fareloom.sources import trip_csv
from fareloom.sources.lines import read_lines
from fareloom.sources.tables import table_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid line of the source files into a typed trip record, keeping duplicates."""
    return trip_csv.read_trip_files(spark, table_path(data_dir, "trip_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from all its values, to detect schema drift before loading."""
    return trip_csv.infer_column_types(
        read_lines(spark, table_path(data_dir, "trip_lines"))
    )


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its file name, line number and rejection reason."""
    return ingest.check_files(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "quarantine")
    )


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips, returning the latest valid record and the delivery count for each."""
    return ingest.ingest_files(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "ingest")
    )


def ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate trips, mapping columns by each file's header and keeping any extra columns."""
    source = table_path(data_dir, "trip_lines")
    output = new_scratch_path(spark, "ingest")
    return ingest.ingest_files(spark, source, output, by_header=True)


def merge_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming trips into the existing trips, marking each row inserted, updated or unchanged."""
    return ingest.merge_files(
        spark, table_path(data_dir, "trip_lines"), create_scratch_store(spark, data_dir)
    )


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each trip is usable for training and evaluation, with the reason if it is not."""
    return ingest.validate_trips(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "validate")
    )
