"""Model versions, aliases and promotions. Queries that change the registry work on a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import release
from fareloom.plans.inputs import tables, create_scratch_store
from fareloom.registry import aliases, promotion, versions
from fareloom.registry.runs import METRIC_KEYS
from fareloom.sources.tables import read_table, table_path


def register_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply release requests in order, returning the run, version, decision and resulting aliases for each."""
    log = release.register_and_promote(
        spark, _release_requests_path(data_dir), create_scratch_store(spark, data_dir)
    )
    return log.drop("experiment_id", "old_champion", "champion_r2")


def register_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the latest run under each requested experiment prefix as the next version of its model."""
    return release.register_versions(
        spark, _release_requests_path(data_dir), create_scratch_store(spark, data_dir)
    )


def describe_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the description of every model from its latest request."""
    return release.describe_models(
        spark, _release_requests_path(data_dir), create_scratch_store(spark, data_dir)
    )


def describe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a description on every version that includes the training R2 of its run."""
    return release.describe_versions(spark, create_scratch_store(spark, data_dir))


def set_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point each model's Challenger alias at its latest version and return all resulting aliases."""
    return release.set_aliases(spark, create_scratch_store(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote each model's Challenger to Champion, based on training R2."""
    return release.promote_challengers(spark, create_scratch_store(spark, data_dir))


def resolve_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its version, run and training R2."""
    events, model_versions, metrics = tables(
        spark, data_dir, "alias_events", "model_versions", "run_metrics"
    )
    alias_runs = aliases.with_run(
        aliases.current_aliases(events).drop("seq"), model_versions
    )
    return aliases.with_metrics(alias_runs, metrics, r2_train=METRIC_KEYS["r2_train"])


def replay_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay promotion decisions using test R2 to show which versions would have been Champion."""
    return promotion.replay_history(
        *tables(spark, data_dir, "model_versions", "run_metrics")
    )


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each alias assignment, flagging rollbacks."""
    return aliases.alias_periods(read_table(spark, data_dir, "alias_events"))


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version's lineage to its run and experiment, reporting problems and dependent aliases."""
    table_names = (
        "model_versions",
        "alias_events",
        "runs",
        "experiments",
        "run_metrics",
    )
    return versions.audit(*tables(spark, data_dir, *table_names))


def _release_requests_path(data_dir: str) -> str:
    return table_path(data_dir, "release_requests")
