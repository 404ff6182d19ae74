"""Models on applicant records: the stored pass-flag training table, a logistic
classifier of the pass flag, and a least-squares model of the first entrance mark
with fitted preprocessing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import split_label
from tessera.functions.modeling import LinearPipeline
from tessera.functions.scores import pass_flag, unweighted_score
from tessera.operators.clean import column_means
from tessera.operators.linear import grouped_cross_products, normal_equations
from tessera.operators.order import exact_split
from tessera.plans.admissions import applicant_records
from tessera.session import output_path, path_exists

SPLIT_SEED = 42
TEST_FRACTION = 0.2


def build_pass_flags(records: DataFrame) -> DataFrame:
    """t1 gaps filled with the mean; kqxt from the unweighted entrance average."""
    mean_t1 = column_means(records, ["t1"])["t1"]
    return records.select(
        "stt", F.coalesce(F.col("t1"), F.lit(mean_t1).cast("double")).alias("t1"), "l1", "h1",
        pass_flag(unweighted_score()).alias("kqxt"))


def admissions_pass_flags(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the training table only if it is not stored yet, then read it back."""
    target = target or output_path(spark, "admissions_pass_flags", root)
    if not path_exists(spark, f"{target}/_SUCCESS"):
        build_pass_flags(applicant_records(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def fit_pass_logistic(spark: SparkSession, root: str, work: str | None = None):
    """Fit the L2-penalised logistic model on the training split.

    Spark minimises mean log-loss + regParam/2 |w|^2 with the intercept left out of
    the penalty; regParam = 1/n makes that the summed log-loss plus half the
    squared norm. Features are not standardised."""
    work = work or output_path(spark, "admissions_pass_logistic", root)
    rows = admissions_pass_flags(spark, root).where(
        F.col("l1").isNotNull() & F.col("h1").isNotNull() & F.col("kqxt").isNotNull())
    rows = exact_split(rows, "stt", SPLIT_SEED, TEST_FRACTION).withColumn("label", F.col("kqxt").cast("double"))
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=500,
                            tol=1e-12)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=["t1", "l1", "h1"], outputCol="features"), lr])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{work}/model")
    rows.where(F.col("split") == "test").select("stt", "t1", "l1", "h1", "kqxt").write.mode("overwrite").parquet(
        f"{work}/held_out")
    return PipelineModel.load(f"{work}/model"), rows


def admissions_pass_logistic(spark: SparkSession, root: str) -> DataFrame:
    model, rows = fit_pass_logistic(spark, root)
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("stt", "split", "kqxt", p.alias("p"),
                         F.when(p >= 0.5, 1).otherwise(0).alias("predicted"))


def split_accuracy(predictions: DataFrame, label: str = "kqxt", predicted: str = "predicted") -> DataFrame:
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"))


# ---------------------------------------------------------------- entrance-mark regression

DH1_NUMERIC = ["t1", "t2", "t3"]
DH1_CATEGORICAL = ["gt", "kv"]


def _dh1_rows(spark: SparkSession, root: str) -> DataFrame:
    recs = applicant_records(spark, root).where(
        F.col("dh1").isNotNull() & F.col("t1").isNotNull() & F.col("gt").isNotNull() & F.col("kv").isNotNull())
    return recs.select("stt", "dh1", *DH1_NUMERIC, *DH1_CATEGORICAL).withColumn(
        "split", split_label("stt", SPLIT_SEED, TEST_FRACTION))


def fit_dh1_model(rows: DataFrame) -> LinearPipeline:
    train = rows.where(F.col("split") == "train")
    model = LinearPipeline(list(DH1_NUMERIC), list(DH1_CATEGORICAL)).fit_preprocessing(train)
    eq = normal_equations(train, model.features(), F.col("dh1").cast("double"))
    model.coefficients = [float(b) for b in eq.solve()]
    return model


def admissions_dh1_regression(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fit preprocessing and least squares on the training split, store them
    together, and predict every used record."""
    work = work or output_path(spark, "admissions_dh1_model", root)
    rows = _dh1_rows(spark, root)
    fit_dh1_model(rows).save(spark, work)
    model = LinearPipeline.load(spark, work)
    return rows.select("stt", "split", "dh1", model.predict().alias("predicted"))


def regression_metrics(pred: DataFrame, actual: str = "dh1", predicted: str = "predicted") -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    agg = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.sum((a - p) * (a - p)).alias("sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst"),
        F.min(a).alias("min_actual"), F.max(a).alias("max_actual"),
        F.min(p).alias("min_predicted"), F.max(p).alias("max_predicted"))
    return agg.select("split", "n", "mse",
                      F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
                      "min_actual", "max_actual", "min_predicted", "max_predicted")


def admissions_dh1_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(admissions_dh1_regression(spark, root))


# ---------------------------------------------------------------- which year's marks predict the entrance mark

YEARS = range(1, 7)
SUBJECTS = "tlhsvxdn"
FOLDS = 5


def _around(sums: np.ndarray, means: np.ndarray, mean_y: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Products of the marks with each other, of the marks with the target, and of the target with itself, all around
    the given means. A missing mark stands at the mean and adds nothing.

    ``sums`` are cross products of: one, the marks (0 where missing), whether each is there, and the target."""
    k = len(means)
    marks, there = slice(1, k + 1), slice(k + 1, 2 * k + 1)
    crossed = sums[marks, there] * means
    own = sums[marks, marks] - crossed - crossed.T + np.outer(means, means) * sums[there, there]
    with_y = sums[marks, -1] - means * sums[there, -1] - mean_y * (sums[marks, 0] - means * sums[there, 0])
    return own, with_y, float(sums[-1, -1] - 2 * mean_y * sums[-1, 0] + mean_y ** 2 * sums[0, 0])


def fold_error(train: np.ndarray, test: np.ndarray, sets: Sequence[Sequence[int]]) -> list[float]:
    """Summed squared errors on the ``test`` sums of a ridge fit on the ``train`` sums, for each set of marks."""
    n, k = train[0, 0], len(train) // 2 - 1
    present = train[k + 1:2 * k + 1, 0]
    means = np.where(present > 0, train[1:k + 1, 0] / np.maximum(present, 1), 0.0)
    mean_y = train[-1, 0] / n
    own, with_y, _ = _around(train, means, mean_y)
    held, held_y, squares = _around(test, means, mean_y)
    variance = np.diag(own) / n
    scale = np.where(variance > 1e-12 * (1 + means ** 2), np.sqrt(np.maximum(variance, 0)), 1.0)
    errors = []
    for chosen in sets:
        at, s = np.ix_(chosen, chosen), scale[chosen]
        weights = np.linalg.solve(own[at] / np.outer(s, s) + np.eye(len(chosen)), with_y[chosen] / s) / s
        errors.append(max(squares - 2 * weights @ held_y[chosen] + weights @ held[at] @ weights, 0.0))
    return errors


def entrance_mark_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Which school year's marks predict the first entrance mark best, by the error on applicants left out of the fit.

    One pass sums the cross products of all marks per fold. Fits and errors follow from these sums, so no number of
    marks or folds reads the applicants again. Without applicants to learn from, the errors are null."""
    records = applicant_records(spark, root).where("dh1 is not null")
    names = [f"{subject}{year}" for year in YEARS for subject in SUBJECTS]
    columns = [*[F.coalesce(c, F.lit(0.0)) for c in names], *[F.col(c).isNotNull() for c in names], F.col("dh1")]
    folds = grouped_cross_products(records, F.pmod("stt", F.lit(FOLDS)), [c.cast("double") for c in columns])
    width = len(SUBJECTS)
    sets = {str(year): range(i * width, (i + 1) * width) for i, year in enumerate(YEARS)} | {"all": range(len(names))}
    total = sum(folds.values(), np.zeros((len(columns) + 1,) * 2))
    n = int(round(total[0, 0]))
    rows = [(name, n, None, None) for name in sets]
    if len(folds) > 1:
        errors = np.sum([fold_error(total - part, part, [list(s) for s in sets.values()]) for part in folds.values()], axis=0)
        spread = total[-1, -1] - total[-1, 0] ** 2 / n
        varies = spread > 1e-12 * total[-1, -1]
        rows = [(name, n, float(np.sqrt(e / n)), float(1 - e / spread) if varies else None) for name, e in zip(sets, errors)]
    return spark.createDataFrame(rows, "marks string, n long, rmse double, r2 double")


ADMISSIONS_PASS_FLAGS_SQL = """WITH d AS (SELECT DISTINCT * FROM applicants)
SELECT stt, coalesce(t1, (SELECT avg(t1) FROM d)) AS t1, l1, h1,
 CASE WHEN (dh1 + dh2 + dh3) / 3.0 >= 5 THEN 1 WHEN (dh1 + dh2 + dh3) / 3.0 < 5 THEN 0 END AS kqxt FROM d"""


def admissions_pass_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the pass-flag classifier on its training and held-out rows."""
    return split_accuracy(admissions_pass_logistic(spark, root))
