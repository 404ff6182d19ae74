"""A classifier of passenger survival, kept together with its preprocessing."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import split_label
from tessera.functions.modeling import LinearPipeline
from tessera.plans.admissions_models import split_accuracy
from tessera.plans.passengers import passenger_features, passengers
from tessera.session import output_path

NUMERIC = ["age", "fare", "family_size"]
CATEGORICAL = ["pclass", "sex", "embarked", "title", "cabin_type"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def survival_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model's features of every passenger, with its split."""
    return passenger_features(passengers(spark, root)).select("passenger_id", "survived", *NUMERIC, *CATEGORICAL).withColumn(
        "split", split_label("passenger_id", SPLIT_SEED, TEST_FRACTION))


def fit_survival_model(rows: DataFrame) -> LinearPipeline:
    """Fit preprocessing and classifier on the training rows.

    Spark minimises mean log-loss + regParam/2 |w|^2 without the intercept; regParam = 1/n makes that the summed
    log-loss plus half the squared norm of the weights."""
    train = rows.where("split = 'train'")
    model = LinearPipeline(list(NUMERIC), list(CATEGORICAL)).fit_preprocessing(train)
    data = train.select(F.col("survived").cast("double").alias("label"), array_to_vector(F.array(*model.features()[1:])).alias("features"))
    fitted = LogisticRegression(regParam=1.0 / max(data.count(), 1), standardization=False, maxIter=500, tol=1e-12).fit(data)
    model.coefficients = [float(fitted.intercept), *map(float, fitted.coefficients.toArray())]
    return model


def predict_survival(rows: DataFrame, model: LinearPipeline) -> DataFrame:
    """``p``, the probability of surviving, and ``predicted``."""
    return rows.withColumn("p", 1 / (1 + F.exp(-model.predict()))).withColumn("predicted", F.when(F.col("p") >= 0.5, 1).otherwise(0))


def passenger_survival_model(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whole survival job: derive features, fit, store the model and its accuracy, and predict every passenger
    with the model as stored."""
    work = work or output_path(spark, "passenger_survival_model", root)
    rows = survival_rows(spark, root)
    fit_survival_model(rows).save(spark, f"{work}/model")
    predictions = predict_survival(rows, LinearPipeline.load(spark, f"{work}/model")).select(
        "passenger_id", "split", "survived", "p", "predicted")
    split_accuracy(predictions, "survived").write.mode("overwrite").parquet(f"{work}/accuracy")
    return predictions


def passenger_survival_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the survival classifier on its training and held-out passengers."""
    return split_accuracy(passenger_survival_model(spark, root), "survived")
