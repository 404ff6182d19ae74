"""Dense network for handwritten digits: 784 scaled pixels -> 10 ReLU -> 40 ReLU ->
10 softmax, trained with RMSprop in batches of 128 for 5 epochs, data-parallel over
Spark shards; plus batch scoring of the test images with the stored network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.network import Architecture, Optimizer
from tessera.operators.training import prepare_shards, score_rows, shard_count, stack_column, train_data_parallel
from tessera.session import output_path, path_exists, table_version
from tessera.sources.tables import read_table

ARCH = Architecture((784, 10, 40, 10), output="softmax")
OPTIMIZER = Optimizer("rmsprop", lr=0.001, rho=0.9)
EPOCHS = 5
BATCH = 128
SEED = 7
MIN_ROWS_PER_SHARD = 6400
N_CLASSES = 10


def _images(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "digit_images")
    return df.select("image_id", "label", "split",
                     F.transform(F.flatten("pixels"), lambda v: v.cast("double") / F.lit(255.0)).alias("x"))


def _x(pdf: pd.DataFrame) -> np.ndarray:
    return stack_column(pdf["x"], ARCH.sizes[0])


def _xy(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    y = np.zeros((len(pdf), N_CLASSES))
    y[np.arange(len(pdf)), pdf["label"].to_numpy(dtype=int)] = 1.0
    return _x(pdf), y


def _emit_predictions(keep: pd.DataFrame, out: np.ndarray) -> pd.DataFrame:
    best = np.argmax(out, axis=1)
    return keep.assign(predicted=best.astype("int32"), probability=out[np.arange(len(out)), best])


PREDICTION_SCHEMA = "image_id long, label int, split string, predicted int, probability double"


def predict_images(images: DataFrame, params: np.ndarray) -> DataFrame:
    """Most probable class (ties to the smaller class) and its probability."""
    return score_rows(images, _x, ARCH, params, ["image_id", "label", "split"], PREDICTION_SCHEMA,
                      _emit_predictions)


def train_digit_network(spark: SparkSession, root: str, work: str | None = None):
    work = work or _network_folder(spark, root)
    images = _images(spark, root)
    train = images.where(F.col("split") == "train")
    n_train = train.count()
    shards = prepare_shards(train, "image_id", shard_count(n_train, MIN_ROWS_PER_SHARD), SEED)

    def evaluate(params, epoch):
        acc = predict_images(images, params).groupBy("split").agg(
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a")).collect()
        by = {r["split"]: r["a"] for r in acc}
        return {"train_accuracy": by.get("train"), "test_accuracy": by.get("test")}

    result = train_data_parallel(shards, _xy, ARCH, OPTIMIZER, EPOCHS, BATCH, SEED, evaluate)
    spark.createDataFrame([(list(ARCH.sizes), result.params.tolist())], "sizes array<int>, params array<double>") \
        .write.mode("overwrite").parquet(f"{work}/network")
    history = spark.createDataFrame(
        [(h["epoch"], float(h["loss"]), h["train_accuracy"], h["test_accuracy"]) for h in result.history],
        "epoch int, loss double, train_accuracy double, test_accuracy double")
    history.write.mode("overwrite").parquet(f"{work}/history")
    return work


def digit_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Train, store the network and its loss history; return the history."""
    work = train_digit_network(spark, root)
    return spark.read.parquet(f"{work}/history")


def _network_folder(spark: SparkSession, root: str) -> str:
    """Where the network trained on the images as they are now is kept."""
    return f"{output_path(spark, 'digit_network', root)}/{table_version(read_table(spark, root, 'digit_images'))}"


def load_network(spark: SparkSession, work: str) -> np.ndarray:
    return np.asarray(spark.read.parquet(f"{work}/network").first()["params"], dtype="float64")


def digit_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Score every test image with the network stored for these images (trained first if absent)."""
    work = _network_folder(spark, root)
    if not path_exists(spark, f"{work}/network/_SUCCESS"):
        train_digit_network(spark, root, work)
    params = load_network(spark, work)
    test = _images(spark, root).where(F.col("split") == "test")
    return predict_images(test, params).select("image_id", "label", "predicted", "probability")
