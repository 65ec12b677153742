"""Incremental training of a deployed model on a stream of trips."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.hashing import assign_fold
from fareloom.jobs.release import FARE_MODEL
from fareloom.models.evaluation import evaluate
from fareloom.models.minibatch import Batching, ShardedTrainingSet, train_minibatch
from fareloom.models.training import Settings, Training
from fareloom.models.training_set import NoTrainingRowsError
from fareloom.operators.split import side
from fareloom.operators.trips import usable_features
from fareloom.registry.aliases import CHALLENGER, CHAMPION, current_aliases, with_run
from fareloom.registry.runs import METRIC_KEYS
from fareloom.registry.saved_models import (
    UnknownModelError,
    load_network,
    build_network_changes,
)
from fareloom.registry.tracking import (
    Run,
    experiment_of,
    run_changes,
    run_id_for,
    sequenced,
    split_metrics,
)
from fareloom.registry.versions import score_description
from fareloom.schema import DEFAULT_SEED, TABLE_SCHEMAS
from fareloom.sources.store import Append, Change, Store
from fareloom.sources.tables import create_local_df
from fareloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    read_stream,
    start_stream,
)

# Hold out one in every N trips from training so that snapshots are evaluated on unseen data.
HOLDOUT_MODULUS = 5


def update_champion(
    spark: SparkSession,
    trips: str,
    registry: str,
    model_name: str = FARE_MODEL,
    rate: float = 0.0002,
    batching: Batching = Batching(batch_size=256, local_steps=16),
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Incrementally train a model's Champion on incoming trips, registering each snapshot as its Challenger.

    Each batch trains for one epoch, starting from the current Champion's latest snapshot, or from the
    Champion itself if it has none. Category vocabularies and statistics are frozen so that a small or skewed
    batch can't distort them. The snapshot is logged as a run, registered and aliased as Challenger in one
    commit, and ``model_snapshots`` records its holdout error alongside the Champion's. The release jobs
    handle promotion.
    """
    trainer = _IncrementalTrainer(model_name, rate, batching)
    trainer.champion_run(Store(spark, registry))
    stream_df = read_stream(spark, trips, "trips", pace)
    return start_stream(
        stream_df, registry, f"update-{run_id_for(model_name)}", trainer.learn, pace
    )


@dataclass(frozen=True)
class _IncrementalTrainer:
    model_name: str
    rate: float
    batching: Batching

    def champion_run(self, store: Store) -> str:
        """Return the Champion's run id. Raise ``UnknownModelError`` if there is no Champion with a saved network."""
        aliases_df = current_aliases(self._own_rows(store, "alias_events"), CHAMPION)
        champions_df = with_run(aliases_df, self._own_rows(store, "model_versions"))
        champion = champions_df.join(
            store.read("saved_models"), "run_id", "left_semi"
        ).first()
        if champion is None:
            raise UnknownModelError(
                f"model {self.model_name!r} has no Champion with a saved network"
            )
        return champion.run_id

    def learn(self, batch: MicroBatch) -> None:
        store = batch.store
        champion_id = self.champion_run(batch.store)
        snapshots_df = self._own_rows(store, "model_snapshots").filter(
            F.col("champion_run_id") == champion_id
        )
        parent_id = (
            snapshots_df.agg(F.max_by("run_id", "version")).first()[0] or champion_id
        )
        champion, parent = (
            load_network(store.read("saved_models"), saved_run_id)
            for saved_run_id in (champion_id, parent_id)
        )

        is_holdout = assign_fold(DEFAULT_SEED, "trip_id", HOLDOUT_MODULUS) == 0
        features_df = usable_features(batch.rows).withColumn(
            "split", F.when(is_holdout, "test").otherwise("train")
        )
        training = Training(Settings(1, self.rate, parent.layers, dropout=0.0), parent)
        preprocessing = (parent.roles, parent.levels, parent.statistics[0])
        try:
            with ShardedTrainingSet(
                side(features_df, "train"), self.batching, *preprocessing
            ) as training_set:
                train_minibatch(training_set, [training], until=1, frozen=True)
        except NoTrainingRowsError:
            batch.commit({})
            return

        run_id = run_id_for(self, parent_id, batch.number, training_set.fingerprint)
        snapshot = training.network.as_stored()
        metric_rows = evaluate(
            features_df, [(champion_id, champion), (run_id, snapshot)], "split"
        ).collect()
        params = {
            **training.settings.as_params(),
            **asdict(self.batching),
            "parent_run": parent_id,
        }
        run = Run(
            run_id,
            experiment_of(store, champion_id),
            params,
            split_metrics(metric_rows, run_id),
            training.losses,
        )
        batch.commit(
            run_changes(store, [run])
            | build_network_changes(store.spark, {run_id: snapshot})
            | self._as_challenger(batch, run, champion_id, metric_rows)
        )

    def _as_challenger(
        self, batch: MicroBatch, run: Run, champion_id: str, metric_rows: list
    ) -> dict[str, Change]:
        """Build the changes that register ``run`` as the model's next version and assign it the Challenger alias."""
        store = batch.store
        split_sizes = {row.split: row.n_trips for row in metric_rows}
        record = {
            "model_name": self.model_name,
            "version": self._own_rows(store, "model_versions")
            .agg(F.max("version"))
            .first()[0]
            + 1,
            "run_id": run.run_id,
            "champion_run_id": champion_id,
            "batch": batch.number,
            "n_train": split_sizes["train"],
            "n_test": split_sizes.get("test", 0),
            "r2_train": run.metrics.get(METRIC_KEYS["r2_train"]),
            "champion_rmse": split_metrics(metric_rows, champion_id).get(
                METRIC_KEYS["rmse_test"]
            ),
            "challenger_rmse": run.metrics.get(METRIC_KEYS["rmse_test"]),
        }
        snapshot_df = create_local_df(
            store.spark, [record], TABLE_SCHEMAS["model_snapshots"]
        )
        version_df = snapshot_df.select(
            "model_name",
            "version",
            "run_id",
            score_description("r2_train").alias("description"),
        )
        alias_event_df = snapshot_df.select(
            "model_name", F.lit(CHALLENGER).alias("alias"), "version"
        )
        return {
            "model_versions": Append(version_df),
            "alias_events": Append(
                sequenced(alias_event_df, store.read("alias_events"), ["alias"])
            ),
            "model_snapshots": Append(snapshot_df),
        }

    def _own_rows(self, store: Store, table_name: str) -> DataFrame:
        return store.read(table_name).filter(F.col("model_name") == self.model_name)
