"""Distribution statistics and chart data over columns of a DataFrame.

Every statistic here is one aggregation with partial (map-side) aggregation; only
a bounded result (one row per column, per bin, per grid point) reaches the driver
or a single task. Exact quantiles use ``percentile``, whose buffer holds one entry
per *distinct* value of the group, not per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


# Most distinct levels spread into columns by a pivot.
LEVEL_LIMIT = 10_000


def stacked_values(df: DataFrame, cols: Sequence[str], value_type: str = "double",
                   keep_nulls: bool = False) -> DataFrame:
    """(column_name, value) for every cell of ``cols`` (non-null cells unless
    ``keep_nulls``).

    Per-column statistics group this long form by column name: a handful of
    aggregate buffers per group instead of one very wide aggregation row, which
    keeps the generated code small and the partial aggregation cheap.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in cols)
    out = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    return out if keep_nulls else out.where(F.col("value").isNotNull())


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    x = F.col("value")
    agg = stacked_values(df, cols, keep_nulls=True).groupBy("column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max(x).alias("max"),
    )
    return agg.select("column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def center(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean and exact median (mean of the two middle values for even n)."""
    x = F.col("value")
    return stacked_values(df, cols, keep_nulls=True).groupBy("column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.median(x).alias("median"))


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness and excess kurtosis per column."""
    x = F.col("value")
    out = stacked_values(df, cols, keep_nulls=True).groupBy("column_name").agg(
        F.count(x).alias("n"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"), F.var_pop(x).alias("m2"))
    n = F.col("n").cast("double")
    ok = F.col("m2") > F.lit(0.0)
    return out.select(
        "column_name",
        F.col("n"),
        F.when((F.col("n") >= 3) & ok, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when((F.col("n") >= 4) & ok,
               ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis"),
    )


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every most frequent value of each column with its count; ``is_smallest`` marks
    the smallest mode. Windows run over the per-value counts, one group per column."""
    counts = stacked_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    top = counts.withColumn("__max", F.max("n").over(w)).where(F.col("n") == F.col("__max"))
    return top.select(
        "column_name",
        F.col("value").alias("mode"),
        "n",
        (F.col("value") == F.min("value").over(w)).alias("is_smallest"),
    )


def validity(df: DataFrame, cols: Sequence[str], lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Whether all values lie in [lo, hi], and whether any equals hi or lo."""
    x = F.col("value")
    return stacked_values(df, cols, keep_nulls=True).groupBy("column_name").agg(
        F.coalesce(F.bool_and(x.between(lo, hi)), F.lit(True)).alias("all_in_range"),
        F.coalesce(F.bool_or(x == F.lit(hi)), F.lit(False)).alias("any_top"),
        F.coalesce(F.bool_or(x == F.lit(lo)), F.lit(False)).alias("any_zero"),
    )


def histogram(df: DataFrame, col: str, k: int = 15) -> DataFrame:
    """Equal-width histogram: bin i covers [lo0 + i w, lo0 + (i + 1) w), the last bin
    also holds the maximum. Empty bins are listed with n = 0."""
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    grid = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                           F.lit(0).cast("long").alias("n"))
    lo0, hi0 = float(bounds["lo"]), float(bounds["hi"])
    w = (hi0 - lo0) / k
    if w == 0:
        idx = F.lit(0)
    else:
        raw = F.floor((F.col("v") - F.lit(lo0)) / F.lit(w)).cast("int")
        raw = F.when(F.col("v") < F.lit(lo0) + raw.cast("double") * F.lit(w), raw - 1).otherwise(raw)
        raw = F.when(F.col("v") >= F.lit(lo0) + (raw + 1).cast("double") * F.lit(w), raw + 1).otherwise(raw)
        idx = F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1))
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + F.col("bin").cast("double") * F.lit(w)).alias("lo"),
        (F.lit(lo0) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def kde(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min - 3h to max + 3h,
    bandwidth h = s * n^(-1/5). Values are first reduced to (value, count); the
    grid's sums are then one aggregation with a column per grid point."""
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = values.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                    F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "point int, x double, density double"
    n, s = st["n"], st["s"]
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    step = (stop - start) / (points - 1)
    grid = [start + i * step for i in range(points)]
    grid[-1] = stop
    counts = values.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    norm = n * h * math.sqrt(2 * math.pi)
    xs = F.array(*[F.lit(x) for x in grid])
    spread = counts.select("v", "c", F.posexplode(xs).alias("point", "x"))
    return spread.groupBy("point", "x").agg(
        (F.sum(F.col("c") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / F.lit(2.0)))
         / F.lit(norm)).alias("density")
    ).select(F.col("point").cast("int"), "x", "density")


def qq_normal(df: DataFrame, col: str, m: int = 100) -> DataFrame:
    """Sample quantiles at p = (i - 0.5)/m beside standard normal quantiles."""
    ps = [(i - 0.5) / m for i in range(1, m + 1)]
    nd = NormalDist()
    q = df.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in ps])).alias("q"))
    return q.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("i"), F.lit(p).alias("p"), F.lit(nd.inv_cdf(p)).alias("theoretical"),
                 F.col("q")[i].alias("sample"))
        for i, p in enumerate(ps)
    ])).alias("r")).select("r.*")


def pair_statistics(df: DataFrame, a: str, b: str, keys: Sequence[str] = ()) -> DataFrame:
    """n complete pairs, sample covariance and Pearson correlation, per group."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(F.col(a), F.col(b)).alias("cov"),
        F.stddev_samp(F.col(a)).alias("sa"),
        F.stddev_samp(F.col(b)).alias("sb"),
    )
    return agg.select(
        *keys, "n",
        F.when(F.col("n") >= 2, F.col("cov")).alias("covariance"),
        F.when((F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0),
               F.col("cov") / (F.col("sa") * F.col("sb"))).alias("correlation"),
    )


def _pair_sums_schema(k: int) -> StructType:
    return StructType([StructField("cell", LongType()), StructField("n", DoubleType()),
                       StructField("sa", DoubleType()), StructField("saa", DoubleType()),
                       StructField("sb", DoubleType()), StructField("sbb", DoubleType()),
                       StructField("sab", DoubleType()), StructField("low_a", DoubleType()), StructField("high_a", DoubleType()),
                       StructField("low_b", DoubleType()), StructField("high_b", DoubleType())])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Covariance and correlation for every ordered pair of columns over pairwise
    complete rows.

    Each task reduces its rows to the k x k matrices of pairwise counts and sums
    with masked matrix products (NumPy, over Arrow batches), and to each column's
    extremes, as sums can't tell a constant column for sure; the shuffle carries
    k*k cells per task, summed by cell. Nothing grows with the row count except the
    scan itself.
    """
    cols = list(cols)
    k = len(cols)

    def partial_sums(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        low = np.full((k, k), np.inf); high = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            xz = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += xz.T @ m
            saa += (xz * xz).T @ m
            sab += xz.T @ xz
            for i in range(k):
                paired = (m > 0) & (m[:, i:i + 1] > 0)
                low[i] = np.minimum(low[i], np.where(paired, x[:, i:i + 1], np.inf).min(axis=0, initial=np.inf))
                high[i] = np.maximum(high[i], np.where(paired, x[:, i:i + 1], -np.inf).max(axis=0, initial=-np.inf))
        cells = np.arange(k * k, dtype="int64")
        yield pd.DataFrame({"cell": cells, "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(),
                            "sb": sa.T.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel(),
                            "low_a": low.ravel(), "high_a": high.ravel(), "low_b": low.T.ravel(), "high_b": high.T.ravel()})

    partial = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(partial_sums, _pair_sums_schema(k))
    sums = partial.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "saa", "sb", "sbb", "sab")],
                                       *[F.min(c).alias(c) for c in ("low_a", "low_b")], *[F.max(c).alias(c) for c in ("high_a", "high_b")])
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    names = F.array(*[F.lit(c) for c in cols])
    n = F.col("n")
    cov = (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1)
    va = (F.col("saa") - F.col("sa") * F.col("sa") / n) / (n - 1)
    vb = (F.col("sbb") - F.col("sb") * F.col("sb") / n) / (n - 1)
    return sums.select(
        names[(F.col("cell") / k).cast("int")].alias("a"),
        names[(F.col("cell") % k).cast("int")].alias("b"),
        n.cast("long").alias("n"),
        F.when(n >= 2, cov).alias("covariance"),
        F.when((n >= 2) & varies & (va > 0) & (vb > 0), cov / F.sqrt(va * vb)).alias("correlation"),
    )


def approx_percentiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1..99 of each column from mergeable quantile sketches; the rank
    error is at most n / accuracy."""
    ps = [i / 100 for i in range(1, 100)]
    sketches = stacked_values(df, cols).groupBy("column_name").agg(
        F.percentile_approx("value", F.array(*[F.lit(p) for p in ps]), accuracy).alias("q"))
    return sketches.select("column_name", F.posexplode("q").alias("i", "value")).select(
        "column_name", F.round((F.col("i") + 1) / F.lit(100.0), 2).alias("p"), "value")


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Count, share and cumulative share per value, most frequent first (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.row_number().over(w).cast("int").alias("rank"),
        col,
        "n",
        (F.col("n") / total).alias("share"),
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("cum_share"),
    )


def box_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Quartiles, IQR, 1.5 IQR fences, whiskers and outlier count per group."""
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull())
    q = quantiles(vals, value, (0.25, 0.5, 0.75), keys)
    q = q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lower_fence", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    from tessera.operators.combine import join_group_table

    joined = join_group_table(vals, q.select(*keys, "lower_fence", "upper_fence"), list(keys), "inner")
    inner = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    w = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        F.count_if(~inner).alias("n_outliers"),
    )
    return q.join(w, list(keys))


def value_counts_by(df: DataFrame, value: str, by: str) -> DataFrame:
    """Count per (value, level of ``by``), with a row for every distinct value beside every distinct level."""
    pairs = df.groupBy(F.col(value).alias("value"), F.col(by).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    values = df.select(F.col(value).alias("value")).where("value is not null").distinct()
    levels = df.select(F.col(by).alias("level")).where("level is not null").distinct()
    return values.join(levels).join(pairs, ["value", "level"], "left").select(
        "value", F.col("level").alias(by), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def rate_figures(outcome: str, z: float = 1.96) -> list[Column]:
    """Aggregates of a 0/1 outcome: n, its mean as rate, and the normal interval rate -/+ z * sd / sqrt(n), null for one row."""
    value, n = F.col(outcome).cast("double"), F.count(F.lit(1))
    half = F.when(n >= 2, F.lit(z) * F.stddev_samp(value) / F.sqrt(n.cast("double")))
    return [n.alias("n"), F.avg(value).alias("rate"), (F.avg(value) - half).alias("lo"), (F.avg(value) + half).alias("hi")]


def group_rate(df: DataFrame, outcome: str, keys: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean outcome with its normal interval for every group without a null key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*rate_figures(outcome, z))


def running_counts(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every different value of each group with ``n``, its rows, ``through``, the rows of its group up to and with it, and ``total``.

    Counts per value are dealt out by ranges of keys and values, and added up in each range; the totals of the
    ranges before it come on top. So a group of any size is spread over many tasks. Null values don't count."""
    from tessera.operators.combine import join_group_table
    from tessera.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    # Stored, as the limits of the ranges come from a sample and would not repeat.
    ranged = counts.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("size"))
    group = Window.partitionBy(*keys)
    before = sums.select(*keys, "range", F.sum("size").over(group).alias("total"),
                         (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("before"))
    own = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    return join_group_table(ranged, before, [*keys, "range"]).select(
        *keys, value, "n", (F.col("before") + own).alias("through"), "total")


def quantiles(df: DataFrame, value: str, fractions: Sequence[float], keys: Sequence[str] = (), interpolate: bool = True) -> DataFrame:
    """Exact quantiles of each group as the array ``q``: between the two nearest values, or without ``interpolate``
    the smallest value that at least the given fraction of the rows doesn't exceed."""
    v, through, total = F.col(value).cast("double"), F.col("through"), F.col("total")
    aggregates = []
    for fraction in fractions:
        if not interpolate:
            aggregates.append(F.min(F.when(through >= total * fraction, v)))
            continue
        place = (total - 1) * F.lit(float(fraction))
        low, high = F.min(F.when(through > F.floor(place), v)), F.min(F.when(through > F.ceil(place), v))
        part = F.max(place - F.floor(place))
        aggregates.append((1 - part) * low + part * high)
    return running_counts(df, value, keys).groupBy(*keys).agg(F.array(*aggregates).alias("q"))
