"""Classifiers judged by how well they rank and find people, not by accuracy alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.stats import running_counts
from tessera.plans.admissions_models import admissions_pass_logistic
from tessera.plans.passenger_model import passenger_survival_model
from tessera.session import checkpoint_root

GROUP = ["model", "split"]


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Per model and split, from rows of actual (0 or 1), p and predicted: precision, recall, the chance that a
    positive is ranked above a negative (auc, equal p count half), and log-loss.

    Ranks come from counts per distinct p, added up over ranges of p, so that no task holds a whole split."""
    positive = F.col("actual") == 1
    chance = F.when(positive, F.col("p")).otherwise(1 - F.col("p"))
    figures = predictions.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("positives"), F.count_if(F.col("predicted") == 1).alias("claimed"),
        F.count_if(positive & (F.col("predicted") == 1)).alias("right"),
        F.avg(F.when(chance > 0, -F.log(chance)).otherwise(float("inf"))).alias("log_loss"))
    middle = running_counts(predictions, "p", GROUP).select(*GROUP, "p", (F.col("through") - (F.col("n") - 1) / 2).alias("rank"))
    ranks = predictions.where(positive).groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("times")).join(middle, [*GROUP, "p"]).groupBy(*GROUP).agg(
        F.sum(F.col("rank") * F.col("times")).alias("ranks"))
    many = F.col("positives").cast("double")
    return figures.join(ranks, GROUP, "left").select(
        *GROUP, "n", "positives", F.try_divide("right", "claimed").alias("precision"), F.try_divide("right", "positives").alias("recall"),
        F.try_divide(F.col("ranks") - many * (many + 1) / 2, many * (F.col("n") - many)).alias("auc"), "log_loss")


def classifier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The admission and the survival classifier on their training and held-out rows."""
    checkpoint_root(spark)
    judged = {"admissions_pass_logistic": (admissions_pass_logistic, "kqxt"), "passenger_survival_model": (passenger_survival_model, "survived")}
    rows = None
    for name, (run, actual) in judged.items():
        own = run(spark, root).select(F.lit(name).alias("model"), "split", F.col(actual).cast("int").alias("actual"), "p", "predicted")
        rows = own if rows is None else rows.unionByName(own)
    return score_predictions(rows.checkpoint())
