from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from fareloom.models.stages import NetworkRegressor, TripFeatures
from fareloom.operators.trips import is_scorable, is_usable
from fareloom.sources.tables import read_table
from tests.support import collect_sorted_tuples


def test_fitted_pipeline_save_load_round_trip(spark, small_data, tmp_path):
    trips_df = read_table(spark, small_data, "trips")
    regressor = NetworkRegressor(epochs=2, layers=[4], predictionCol="quote")
    model = Pipeline(stages=[TripFeatures(), regressor]).fit(
        trips_df.filter(is_usable())
    )
    model.save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(trips_df)
    assert collect_sorted_tuples(
        scored_df, "trip_id", "quote"
    ) == collect_sorted_tuples(model.transform(trips_df), "trip_id", "quote")
    assert scored_df.filter(F.col("quote").isNotNull() != is_scorable()).count() == 0


def test_hyperparameter_tuning_with_custom_schema(spark):
    shop, size = F.col("id") % 3, F.col("id") % 10
    df = spark.range(400).select(
        "id", shop.alias("shop"), size.alias("size"), (2.0 * shop + size).alias("label")
    )
    regressor = NetworkRegressor(
        categoricalCols=["shop"],
        numericCols=["size"],
        keyCol="id",
        labelCol="label",
        layers=[16],
        epochs=8,
        dropout=0,
    )
    grid = ParamGridBuilder().addGrid(regressor.rate, [1e-6, 0.05]).build()
    tuner = TrainValidationSplit(
        estimator=regressor,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    low_lr_rmse, high_lr_rmse = tuner.fit(df).validationMetrics
    assert high_lr_rmse < low_lr_rmse / 2
