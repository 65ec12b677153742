"""Jobs that adapt a saved network to a trip table. Results are saved as new runs, leaving the original unchanged."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fareloom.models.training import Settings, Training, measure, train_full_batch
from fareloom.models.training_set import NoTrainingRowsError, TrainingSet
from fareloom.operators.trips import usable_features
from fareloom.registry.saved_models import load_network
from fareloom.registry.tracking import Run, experiment_of, log_runs, run_id_for
from fareloom.sources.store import Store
from fareloom.sources.tables import create_local_df, read_input


def fine_tune(
    spark: SparkSession,
    trips: str,
    registry: str,
    run_id: str,
    epochs: int = 10,
    rate: float = 0.001,
) -> DataFrame:
    """Fine-tune a saved network on all usable trips, in double precision and without dropout.

    Returns the new ``run_id`` with the loss after 0, 1, ... ``epochs`` steps, or no rows if no trips are usable.
    """
    schema = "run_id string, epoch int, loss double, n_trips bigint"
    try:
        run, _, n_trips = _fine_tune(spark, trips, registry, run_id, epochs, rate)
    except NoTrainingRowsError:
        return create_local_df(spark, [], schema)
    return create_local_df(
        spark,
        [(run.run_id, epoch, loss, n_trips) for epoch, loss in enumerate(run.losses)],
        schema,
    )


def refresh_statistics(
    spark: SparkSession, trips: str, registry: str, run_id: str
) -> DataFrame:
    """Recompute a saved network's normalisation statistics over all usable trips, keeping its weights.

    Each layer uses the refreshed statistics of the preceding layers. Returns the new ``run_id`` with each mean
    and variance (layer 0 is the numeric inputs), or no rows if no trips are usable.
    """
    schema = "run_id string, layer int, position int, mean double, variance double"
    try:
        run, training, _ = _fine_tune(
            spark, trips, registry, run_id, epochs=0, rate=0.0
        )
    except NoTrainingRowsError:
        return create_local_df(spark, [], schema)
    rows = [
        (run.run_id, layer, position, *moments)
        for layer, statistics in enumerate(training.network.statistics)
        for position, moments in enumerate(np.column_stack(statistics).tolist())
    ]
    return create_local_df(spark, rows, schema)


def _fine_tune(
    spark: SparkSession,
    trips: str,
    registry: str,
    parent_run_id: str,
    epochs: int,
    rate: float,
) -> tuple[Run, Training, int]:
    store = Store(spark, registry)
    parent_network = load_network(store.read("saved_models"), parent_run_id)
    training = Training(
        Settings(epochs, rate, parent_network.layers, dropout=0.0), parent_network
    )
    features_df = usable_features(read_input(spark, trips, "trips"))
    with TrainingSet(
        features_df, parent_network.roles, parent_network.levels, dtype=np.float64
    ) as training_set:
        train_full_batch(training_set, [training], epochs)
        losses = training.losses + measure(training_set, [training])
    run_id = run_id_for(
        parent_run_id, training_set.n_rows, training_set.fingerprint, training.settings
    )
    params = {**training.settings.as_params(), "parent_run": parent_run_id}
    run = Run(
        run_id,
        experiment_of(store, parent_run_id),
        params,
        {"RMSE train": losses[-1]},
        losses,
    )
    log_runs(store, [run], {run_id: training.network})
    return run, training, training_set.n_rows
