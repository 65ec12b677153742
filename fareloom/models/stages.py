"""``pyspark.ml`` stages for the trip features and the network, for use in a ``Pipeline`` or hyperparameter tuning.

model = Pipeline(stages=[TripFeatures(), NetworkRegressor(epochs=100)]).fit(usable_trips)
model.save(path)
PipelineModel.load(path).transform(trips)
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from fareloom.models.network import Network
from fareloom.models.scoring import predict_from_columns
from fareloom.models.training import Settings, Training, measure, train_full_batch
from fareloom.models.training_set import TrainingSet
from fareloom.operators.trips import with_features
from fareloom.schema import FARE_ROLES, ColumnRoles


class TripFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds each trip's distance and calendar features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset)


class NetworkModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds predictions from a trained network. Rows with a missing feature get a null prediction."""

    record = Param(
        Params._dummy(),
        "record",
        "the network's stored record, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, network: Network | None = None) -> None:
        super().__init__()
        if network is not None:
            self._set(record=json.dumps(network.to_record()))

    def network(self) -> Network:
        return Network.from_record(json.loads(self.getOrDefault(self.record)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), predict_from_columns(dataset, self.network())
        )


class NetworkRegressor(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains the network with full-batch updates. Defaults match the fare model."""

    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to embed",
        TypeConverters.toListString,
    )
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "finite columns to normalise",
        TypeConverters.toListString,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "unique column that dropout is drawn from",
        TypeConverters.toString,
    )
    layers = Param(
        Params._dummy(),
        "layers",
        "units of each hidden layer",
        TypeConverters.toListInt,
    )
    epochs = Param(
        Params._dummy(), "epochs", "number of Adam steps", TypeConverters.toInt
    )
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    dropout = Param(
        Params._dummy(),
        "dropout",
        "share of units dropped in training",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            categoricalCols=FARE_ROLES.categorical,
            numericCols=FARE_ROLES.numeric,
            labelCol=FARE_ROLES.label,
            keyCol=FARE_ROLES.key,
            **asdict(Settings()),
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        get = self.getOrDefault
        roles = ColumnRoles(
            tuple(get("categoricalCols")),
            tuple(get("numericCols")),
            get("labelCol"),
            get("keyCol"),
        )
        settings = Settings(
            get("epochs"),
            get("rate"),
            tuple(get("layers")),
            get("dropout"),
            get("seed"),
        )
        with TrainingSet(dataset, roles) as training_set:
            training = Training.start(training_set, settings)
            train_full_batch(training_set, [training], settings.epochs)
            measure(training_set, [training])
        return self._copyValues(NetworkModel(training.network))
