"""Used-car listings: standardisation with stored parameters and a small
regression network for prices (7 -> 5 ReLU -> 5 ReLU -> 1, Adam, batches of 20,
5 epochs) trained data-parallel over Spark shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import split_label
from tessera.functions.modeling import Standardizer
from tessera.operators.linear import cross_products, linear_prediction, subset_fits
from tessera.operators.network import Architecture, Optimizer
from tessera.operators.training import prepare_shards, score_rows, shard_count, train_data_parallel
from tessera.session import output_path
from tessera.sources.tables import read_table

SCALED = ["age", "km", "weight", "hp", "cc", "doors", "price"]
FEATURES = ["age", "km", "weight", "hp", "met_color", "cc", "doors"]
TARGET = "price"
ARCH = Architecture((7, 5, 5, 1), output="linear")
OPTIMIZER = Optimizer("adam", lr=0.001)
EPOCHS = 5
BATCH = 20
SEED = 42
TEST_FRACTION = 0.2
MIN_ROWS_PER_SHARD = 8000


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_listings")


def car_feature_scaling(spark: SparkSession, root: str, params_path: str | None = None) -> DataFrame:
    """z-scores of each column with the whole table's mean and population deviation;
    the parameters are stored, and km is restored from its z-score as a check."""
    df = listings(spark, root)
    sc = Standardizer.fit(df, SCALED)
    sc.parameters(spark).write.mode("overwrite").parquet(params_path or output_path(spark, "car_scaling", root))
    out = df.select("listing_id", *[sc.z(c).alias(f"z_{c}") for c in SCALED])
    return out.withColumn("restored_km", sc.inverse("km", F.col("z_km")))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    """Listings with a price and all features."""
    return listings(spark, root).dropna(subset=FEATURES + [TARGET])


def _price_products(rows: DataFrame) -> tuple[list[float], int, np.ndarray, np.ndarray]:
    """Means of the features and the price, the number of rows, cross products around the means, and each column's
    spread (infinite for a constant column, so that it drops out)."""
    columns = FEATURES + [TARGET]
    found = rows.agg(*[F.avg(c).alias(c) for c in columns]).first()
    means = [float(found[c] or 0.0) for c in columns]
    # Taking off the means first keeps the digits of columns that vary little.
    n, products = cross_products(rows, [F.col(c) - F.lit(m) for c, m in zip(columns, means)])
    spread = np.sqrt(np.diag(products))
    return means, n, products, np.where(spread > 1e-9 * np.abs(means) * max(n, 1) ** 0.5, spread, np.inf)


def car_price_variable_selection(spark: SparkSession, root: str) -> DataFrame:
    """The price fitted on every combination of the features, ranked by adjusted R squared.

    One pass sums the cross products of all features; the 127 fits are solved from parts of that matrix."""
    _, n, products, scale = _price_products(_priced(spark, root))
    spread = np.sqrt(products[-1, -1])
    fits = []
    for chosen, r2 in subset_fits(products / np.outer(scale, scale), float(np.isfinite(scale[-1]) and spread)):
        k = len(chosen)
        adjusted = 1 - (1 - r2) * (n - 1) / (n - k - 1) if r2 is not None and n > k + 1 else None
        fits.append((",".join(FEATURES[i] for i in chosen), k, n, r2, adjusted))
    # Fits that differ in the last digits only count as equal.
    fits.sort(key=lambda f: (f[4] is None, -round(f[4] or 0.0, 12), f[1], f[0]))
    return spark.createDataFrame([(rank, *fit) for rank, fit in enumerate(fits, 1)],
                                 "rank int, features string, k int, n long, r2 double, adj_r2 double")


def car_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's price as its features explain it, and how far the asked price lies from that.

    ``z`` is the residual in units of its own standard error: a listing with unusual features pulls the fit towards
    itself, which its leverage makes up for. ``sigma`` is 2 or 3 for prices more than so many errors away."""
    rows = _priced(spark, root)
    means, n, products, scale = _price_products(rows)
    values, vectors = np.linalg.eigh(products[:-1, :-1] / np.outer(scale[:-1], scale[:-1]))
    real = values > 1e-10  # the others belong to features that follow from the rest
    # Uncorrelated directions of length one: their squares add up to a listing's leverage.
    directions = vectors[:, real] / np.sqrt(values[real]) / scale[:-1, None]
    slopes = directions.T @ products[:-1, -1]
    features = [F.col(c) - F.lit(m) for c, m in zip(FEATURES, means)]
    along = F.array(*[linear_prediction(d, features) for d in directions.T]) if len(slopes) else F.expr("cast(array() as array<double>)")
    zero = F.lit(0.0)
    fitted = rows.select("listing_id", TARGET, along.alias("along")).select(
        "listing_id", TARGET,
        (F.lit(means[-1]) + F.aggregate(F.zip_with("along", F.array(*[F.lit(float(b)) for b in slopes]), lambda u, b: u * b), zero,
                                        lambda a, b: a + b)).alias("expected"),
        (1 - F.lit(1.0 / max(n, 1)) - F.aggregate("along", zero, lambda a, u: a + u * u)).alias("free"))
    off = F.col(TARGET) - F.col("expected")
    squares = fitted.agg(F.sum(off * off)).first()[0] or 0.0
    left = n - len(slopes) - 1
    exact = squares <= 1e-20 * (products[-1, -1] + n * means[-1] ** 2)
    error = F.lit(None).cast("double") if left <= 0 or exact else F.lit((squares / left) ** 0.5)
    z = F.when(F.col("free") > 1e-9, off / (error * F.sqrt("free")))
    return fitted.select("listing_id", TARGET, "expected", z.alias("z")).withColumn(
        "sigma", F.when(F.abs("z") > 3, 3).when(F.abs("z") > 2, 2).otherwise(0))


def _zx(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[[f"z_{c}" for c in FEATURES]].to_numpy(dtype="float64")


def _zxy(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _zx(pdf), pdf[["z_target"]].to_numpy(dtype="float64")


def car_price_network(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fit scaling on training rows, train the network, return test predictions in
    price units. Scaling parameters are stored beside the network."""
    work = work or output_path(spark, "car_price_network", root)
    rows = listings(spark, root).dropna(subset=FEATURES + [TARGET]).withColumn(
        "split", split_label("listing_id", SEED, TEST_FRACTION))
    train = rows.where(F.col("split") == "train")
    sc = Standardizer.fit(train, FEATURES + [TARGET])
    scaled = rows.select("listing_id", "split", TARGET, *[sc.z(c).alias(f"z_{c}") for c in FEATURES],
                         sc.z(TARGET).alias("z_target"))
    n_train = train.count()
    shards = prepare_shards(scaled.where(F.col("split") == "train"), "listing_id",
                            shard_count(n_train, MIN_ROWS_PER_SHARD), SEED)
    result = train_data_parallel(shards, _zxy, ARCH, OPTIMIZER, EPOCHS, BATCH, SEED)
    sc.parameters(spark).write.mode("overwrite").parquet(f"{work}/scaling")
    spark.createDataFrame([(list(ARCH.sizes), result.params.tolist())], "sizes array<int>, params array<double>") \
        .write.mode("overwrite").parquet(f"{work}/network")
    mean, dev = float(sc.means[TARGET]), float(sc.deviations[TARGET])

    def emit(keep: pd.DataFrame, out: np.ndarray) -> pd.DataFrame:
        return keep.assign(predicted=out[:, 0] * dev + mean)

    test = scaled.where(F.col("split") == "test")
    return score_rows(test, _zx, ARCH, result.params, ["listing_id", TARGET], "listing_id long, price int, "
                      "predicted double", emit)


CAR_FEATURE_SCALING_SQL = """SELECT listing_id,
 (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS z_age,
 (km - avg(km) OVER ()) / coalesce(nullif(stddev_pop(km) OVER (), 0), 1) AS z_km,
 (weight - avg(weight) OVER ()) / coalesce(nullif(stddev_pop(weight) OVER (), 0), 1) AS z_weight,
 (hp - avg(hp) OVER ()) / coalesce(nullif(stddev_pop(hp) OVER (), 0), 1) AS z_hp,
 (cc - avg(cc) OVER ()) / coalesce(nullif(stddev_pop(cc) OVER (), 0), 1) AS z_cc,
 (doors - avg(doors) OVER ()) / coalesce(nullif(stddev_pop(doors) OVER (), 0), 1) AS z_doors,
 (price - avg(price) OVER ()) / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS z_price,
 km::DOUBLE AS restored_km
FROM car_listings"""
