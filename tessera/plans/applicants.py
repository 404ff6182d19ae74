"""Exploration of applicant records: missing values, ordering, summaries,
distribution statistics and the data behind charts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform, key_uniform_sql
from tessera.functions.scores import ENTRANCE_COLUMNS, MARK_COLUMNS, SUBJECTS
from tessera.operators import stats
from tessera.operators.clean import (
    dropna_rows,
    mask_cells,
    null_profile,
    present_count,
)
from tessera.operators.order import exact_split, head, row_index, top_k_per_group
from tessera.plans.admissions import applicant_records
from tessera.sources.tables import read_table

MARKS = list(MARK_COLUMNS)
SCORED = list(MARK_COLUMNS + ENTRANCE_COLUMNS)
YEAR1 = [f"{s}1" for s in SUBJECTS]


def _all_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applicants")


# ---------------------------------------------------------------- missing values

def applicant_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share for every column (all rows, repeats included)."""
    return null_profile(_all_rows(spark, root))


def applicant_null_map(spark: SparkSession, root: str, block_size: int = 1000) -> DataFrame:
    """Share of missing cells per block of ``block_size`` consecutive record numbers
    and column: the data behind a missing-value heat map."""
    df = _all_rows(spark, root)
    cols = [c for c in df.columns if c != "stt"]
    per_block = df.groupBy(F.floor((F.col("stt") - 1) / F.lit(block_size)).cast("long").alias("block")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return per_block.select(
        "block", "n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in cols]))
        .alias("s"),
    ).select("block", "s.column_name", "n", F.col("s.n_missing").cast("long").alias("n_missing"),
             (F.col("s.n_missing") / F.col("n")).alias("share"))


def applicant_dropna_rows(spark: SparkSession, root: str, mode: str = "thresh",
                          subset: Sequence[str] | None = None, k: int = 40) -> DataFrame:
    """Rows kept by their missing values, with the number of present subset values."""
    subset = list(subset or MARKS)
    kept = dropna_rows(_all_rows(spark, root), mode, subset, k)
    return kept.select("stt", present_count(subset).cast("int").alias("n_present"))


def applicant_dropna_columns(spark: SparkSession, root: str, mode: str = "thresh",
                             k: int | None = None) -> DataFrame:
    """Each column with its present count and whether it survives the column drop
    (default: at least 90% of rows present)."""
    df = _all_rows(spark, root)
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    counts = wide.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_present")) for c in cols]))
        .alias("p"),
    ).select("p.column_name", "p.n_present", F.col("__rows").alias("rows"))
    threshold = F.lit(k) if k is not None else F.floor(F.col("rows") * F.lit(0.9))
    if mode == "any":
        kept = F.col("n_present") == F.col("rows")
    elif mode == "all":
        kept = F.col("n_present") > 0
    else:
        kept = F.col("n_present") >= threshold
    return counts.select("column_name", F.col("n_present").cast("long"), kept.alias("kept"))


def score_mask_below(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Year-1 marks below the threshold become null; every row and column stays."""
    recs = applicant_records(spark, root)
    return mask_cells(recs.select("stt", *YEAR1), YEAR1, lambda c: ~(c < F.lit(threshold)))


# ---------------------------------------------------------------- derived columns

def applicant_row_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the eight year-1 marks; null when any is missing."""
    total = None
    for c in YEAR1:
        total = F.col(c) if total is None else total + F.col(c)
    return applicant_records(spark, root).select("stt", (total / F.lit(8.0)).alias("row_mean"))


# Sexes and regions that get an indicator column.
INDICATOR_LEVELS = {"gt": ("F", "M"), "kv": ("1", "2", "2NT")}


def applicant_one_hot(spark: SparkSession, root: str, levels: dict[str, tuple[str, ...]] = INDICATOR_LEVELS) -> DataFrame:
    """One 0/1 column per level of sex and region; null and other values give all zeros."""
    recs = applicant_records(spark, root)
    cols = [F.col("stt")]
    for var, own in levels.items():
        for lv in own:
            cols.append(F.coalesce((F.col(var) == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{var}_{lv}"))
    return recs.select(*cols)


def applicant_years_stacked(spark: SparkSession, root: str) -> DataFrame:
    """The six yearly blocks of marks stacked into one row per (stt, year)."""
    recs = applicant_records(spark, root)
    blocks = [F.struct(F.lit(y).alias("year"), *[F.col(f"{s}{y}").alias(s) for s in SUBJECTS])
              for y in range(1, 7)]
    return recs.select("stt", F.explode(F.array(*blocks)).alias("b")).select("stt", "b.*")


def score_equal_width_bins(spark: SparkSession, root: str, col: str = "dh1", k: int = 3,
                           labels: Sequence[str] | None = ("bad", "medium", "good")) -> DataFrame:
    """Cut a mark into k equal-width right-closed bins over its range; the lowest
    edge is lowered by 0.1% of the range so the minimum falls in the first bin."""
    recs = applicant_records(spark, root)
    b = recs.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    v = F.col(col)
    if b["lo"] is None:
        edges = None
    else:
        edges = equal_width_edges(float(b["lo"]), float(b["hi"]), k)
    if edges is None:
        bin_ = F.lit(None).cast("int")
    else:
        bin_ = None
        for i in range(k):
            cond = (v > F.lit(edges[i])) & (v <= F.lit(edges[i + 1]))
            bin_ = F.when(cond, F.lit(i)) if bin_ is None else bin_.when(cond, F.lit(i))
    out = recs.select("stt", v.alias(col), bin_.alias("bin"))
    edge_arr = F.array(*[F.lit(e) for e in (edges or [])]) if edges else None
    label_arr = F.array(*[F.lit(x) for x in labels]) if labels else None
    return out.select(
        "stt", col, "bin",
        (F.get(edge_arr, F.col("bin")) if edges else F.lit(None).cast("double")).alias("lo"),
        (F.get(edge_arr, F.col("bin") + 1) if edges else F.lit(None).cast("double")).alias("hi"),
        (F.get(label_arr, F.col("bin")) if label_arr is not None and edges else F.lit(None).cast("string"))
        .alias("label"),
    )


def equal_width_edges(lo0: float, hi0: float, k: int) -> list[float]:
    """k + 1 edges from lo0 to hi0 with the first moved down by 0.1% of the range
    (or of |lo0| when the range is empty)."""
    if hi0 == lo0:
        pad = 0.001 * abs(lo0) if lo0 != 0 else 0.001
        lo, hi = lo0 - pad, hi0 + pad
        step = (hi - lo) / k
        edges = [lo + i * step for i in range(k)] + [hi]
        return edges
    step = (hi0 - lo0) / k
    edges = [i * step + lo0 for i in range(k)] + [hi0]
    edges[0] -= (hi0 - lo0) * 0.001
    return edges


# ---------------------------------------------------------------- order and position

def applicant_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Position of each applicant by dh1 ascending, missing last, ties by stt."""
    recs = applicant_records(spark, root).select("stt", "dh1")
    ranked = row_index(recs, [F.col("dh1").asc_nulls_last(), F.col("stt").asc()], "pos0")
    return ranked.select((F.col("pos0") + 1).alias("position"), "stt", "dh1")


def applicant_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Record numbers 0..N-1 in stt order, computed without a single partition."""
    recs = applicant_records(spark, root).select("stt")
    return row_index(recs, ["stt"], "row_index")


def top_scores_per_group(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest dh1 per exam group, ties by stt."""
    recs = applicant_records(spark, root).where(F.col("kt").isNotNull() & F.col("dh1").isNotNull())
    top = top_k_per_group(recs.select("kt", "stt", "dh1"), ["kt"],
                          [F.col("dh1").desc(), F.col("stt").asc()], k)
    return top.select("kt", F.col("rank").cast("int"), "stt", "dh1")


def head_and_tail(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First and last n records by stt, each numbered 1..n in ascending stt."""
    recs = applicant_records(spark, root).select("stt", "kt", "dh1")
    first = head(recs, ["stt"], n).withColumn("part", F.lit("head"))
    last = head(recs, [F.col("stt").desc()], n).withColumn("part", F.lit("tail"))
    both = first.unionByName(last)
    from pyspark.sql import Window
    w = Window.partitionBy("part").orderBy("stt")
    return both.select("part", F.row_number().over(w).cast("int").alias("position"), "stt", "kt", "dh1")


def applicant_score_filter(spark: SparkSession, root: str, lo: float = 5.0, hi: float = 8.0,
                           groups: Sequence[str] = ("A", "A1")) -> DataFrame:
    """Rows with t1 in [lo, hi] and kt in the list; repeats are kept."""
    df = _all_rows(spark, root)
    return df.where(F.col("t1").between(lo, hi) & F.col("kt").isin(*groups)).select("stt", "t1", "kt")


def applicant_train_test_split(spark: SparkSession, root: str, fraction: float = 0.2,
                               seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * N) records in test: the records whose seeded key hash
    ranks lowest. The rank depends only on seed and stt."""
    recs = applicant_records(spark, root).select("stt")
    return exact_split(recs, "stt", seed, fraction).select("stt", "split")


def random_marks_table(spark: SparkSession, root: str, n: int | None = None, seed: int = 7,
                       lo: int = 0, hi: int = 11, mean: float = 6.5, sd: float = 1.5) -> DataFrame:
    """A seeded stand-in table shaped like applicant records: uniform integer marks,
    normal marks and exam groups drawn with their observed shares. Every value is a
    function of (seed, id), so the rows do not depend on partitioning."""
    recs = applicant_records(spark, root)
    if n is None:
        n = recs.count()
    shares = recs.where(F.col("kt").isNotNull()).groupBy("kt").count().orderBy("kt").limit(
        stats.LEVEL_LIMIT + 1).collect()
    if len(shares) > stats.LEVEL_LIMIT:
        raise ValueError(f"kt has more than {stats.LEVEL_LIMIT} levels")
    total = sum(r["count"] for r in shares)
    ids = spark.range(n)
    u1 = key_uniform(F.concat(F.lit("u:"), F.col("id").cast("string")), seed)
    u2 = key_uniform(F.concat(F.lit("a:"), F.col("id").cast("string")), seed)
    u3 = key_uniform(F.concat(F.lit("b:"), F.col("id").cast("string")), seed)
    u4 = key_uniform(F.concat(F.lit("k:"), F.col("id").cast("string")), seed)
    g = F.lit(mean) + F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u2)) * F.cos(F.lit(2 * math.pi) * u3)
    kt = F.lit(None).cast("string")
    if shares:
        cum, expr = 0, None
        for r in shares[:-1]:
            cum += r["count"]
            cond = u4 < F.lit(cum / total)
            expr = F.when(cond, F.lit(r["kt"])) if expr is None else expr.when(cond, F.lit(r["kt"]))
        last = F.lit(shares[-1]["kt"])
        kt = last if expr is None else expr.otherwise(last)
    return ids.select(
        F.col("id"),
        (F.lit(lo) + F.floor(u1 * F.lit(hi - lo))).cast("int").alias("u"),
        g.alias("g"),
        kt.alias("kt"),
    )


# ---------------------------------------------------------------- summaries

def applicant_describe(spark: SparkSession, root: str) -> DataFrame:
    cols = MARKS + ["dt"] + list(ENTRANCE_COLUMNS)
    return stats.describe(applicant_records(spark, root), cols)


def applicant_score_summary(spark: SparkSession, root: str, mark: str = "t1",
                            keys: Sequence[str] = ("gt", "kv", "kt")) -> DataFrame:
    """Count, sum, mean, median, min, max, sample std and quartiles of a mark by keys."""
    recs = applicant_records(spark, root).dropna(subset=list(keys))
    x = F.col(mark).cast("double")
    agg = recs.groupBy(*keys).agg(
        F.count(x).alias("n"), F.sum(x).alias("sum"), F.avg(x).alias("mean"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.stddev_samp(x).alias("std"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    return agg.select(*keys, "n", "sum", "mean", F.col("q")[1].alias("median"), "min", "max", "std",
                      F.col("q")[0].alias("q1"), F.col("q")[2].alias("q3"))


EXAM_GROUPS = ("A", "A1", "B", "C", "D1")


def applicant_group_pivot(spark: SparkSession, root: str, mark: str = "dh1", aggregate: str = "mean") -> DataFrame:
    """One aggregate of a mark (count, sum, min, max or mean) with a column per exam group and a row per sex and region."""
    marks = applicant_records(spark, root).dropna(subset=["gt", "kv"]).withColumn("mark", F.col(mark).cast("double"))
    figure = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg}[aggregate]("mark")
    wide = marks.groupBy("gt", "kv").pivot("kt", list(EXAM_GROUPS)).agg(F.when(F.count("mark") > 0, figure.cast("double")))
    return wide.select("gt", "kv", *[F.col(g).alias(f"kt_{g}") for g in EXAM_GROUPS])


def exam_group_frequency(spark: SparkSession, root: str) -> DataFrame:
    return stats.frequency_table(applicant_records(spark, root), "kt").select(
        "rank", "kt", "n", "share", "cum_share")


def score_center(spark: SparkSession, root: str) -> DataFrame:
    return stats.center(applicant_records(spark, root), MARKS)


def score_modes(spark: SparkSession, root: str) -> DataFrame:
    return stats.modes(applicant_records(spark, root), MARKS)


def score_shape_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.shape_moments(applicant_records(spark, root), MARKS)


def score_distribution_shape(spark: SparkSession, root: str) -> DataFrame:
    """Left, right or symmetric from mean against median; flags |skewness| > 1 and
    |kurtosis| > 1."""
    recs = applicant_records(spark, root)
    c = stats.center(recs, MARKS)
    m = stats.shape_moments(recs, MARKS)
    j = c.join(m.drop("n"), "column_name")
    mean6, med6 = F.round("mean", 6), F.round("median", 6)
    shape = (F.when(F.col("mean").isNull() | F.col("median").isNull(), F.lit(None))
             .when(mean6 == med6, F.lit("symmetric"))
             .when(F.col("mean") > F.col("median"), F.lit("right"))
             .otherwise(F.lit("left")))
    return j.select("column_name", "mean", "median", shape.alias("shape"),
                    (F.abs("skewness") > 1).alias("skew_flag"), (F.abs("kurtosis") > 1).alias("kurtosis_flag"))


def score_validity_checks(spark: SparkSession, root: str) -> DataFrame:
    return stats.validity(_all_rows(spark, root), SCORED)


def score_histogram(spark: SparkSession, root: str, mark: str = "t1", k: int = 15) -> DataFrame:
    return stats.histogram(applicant_records(spark, root), mark, k)


def score_density(spark: SparkSession, root: str, mark: str = "t1") -> DataFrame:
    return stats.kde(applicant_records(spark, root), mark, 200)


def score_qq_normal(spark: SparkSession, root: str, mark: str = "t1", m: int = 100) -> DataFrame:
    return stats.qq_normal(applicant_records(spark, root), mark, m)


def score_correlation(spark: SparkSession, root: str, a: str = "t1", b: str = "dh1") -> DataFrame:
    recs = applicant_records(spark, root).where(F.col("kt").isNotNull())
    return stats.pair_statistics(recs, a, b, ["kt"])


def score_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(applicant_records(spark, root), SCORED)


def score_scatter_points(spark: SparkSession, root: str, k: int = 200, seed: int = 11) -> DataFrame:
    """min(k, group size) applicants per exam group, chosen by a seeded key hash
    (independent of the values shown)."""
    recs = applicant_records(spark, root).where(
        F.col("kt").isNotNull() & F.col("t1").isNotNull() & F.col("dh1").isNotNull())
    picked = top_k_per_group(recs.select("stt", "kt", "t1", "dh1").withColumn("u", key_uniform("stt", seed)),
                             ["kt"], ["u", "stt"], k)
    return picked.select("stt", "kt", "t1", "dh1")


def grade_count_series(spark: SparkSession, root: str, mark: str = "t1") -> DataFrame:
    """Count per distinct mark value and sex, zero-filled."""
    return stats.value_counts_by(applicant_records(spark, root), mark, "gt").select(
        F.col("value").cast("double"), "gt", "n")


def score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_percentiles(_all_rows(spark, root), MARKS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEDUP = "(SELECT DISTINCT * FROM applicants)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


APPLICANT_NULL_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_missing, "
    f"(count(*) - count({c})) / count(*) AS share FROM applicants" for c in
    ["stt"] + MARKS + ["gt", "dt", "kv", "dh1", "dh2", "dh3", "kt"]
])

APPLICANT_NULL_MAP_SQL = _union([
    f"SELECT CAST(floor((stt - 1) / 1000) AS BIGINT) AS block, '{c}' AS column_name, count(*) AS n, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing, (count(*) - count({c})) / count(*) AS share "
    f"FROM applicants GROUP BY 1" for c in MARKS + ["gt", "dt", "kv", "dh1", "dh2", "dh3", "kt"]
])

APPLICANT_DROPNA_ROWS_SQL = (
    "SELECT stt, CAST(" + " + ".join(f"({c} IS NOT NULL)::INT" for c in MARKS) + " AS INTEGER) AS n_present "
    "FROM applicants WHERE " + " + ".join(f"({c} IS NOT NULL)::INT" for c in MARKS) + " >= 40"
)

APPLICANT_DROPNA_COLUMNS_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) AS n_present, count({c}) >= floor(count(*) * 0.9) AS kept "
    f"FROM applicants" for c in ["stt"] + MARKS + ["gt", "dt", "kv", "dh1", "dh2", "dh3", "kt"]
])

APPLICANT_ONE_HOT_SQL = f"""SELECT stt,
 coalesce((gt = 'F')::INT, 0) AS gt_F, coalesce((gt = 'M')::INT, 0) AS gt_M,
 coalesce((kv = '1')::INT, 0) AS kv_1, coalesce((kv = '2')::INT, 0) AS kv_2,
 coalesce((kv = '2NT')::INT, 0) AS kv_2NT FROM {_DEDUP}"""

APPLICANT_RANKING_SQL = f"""SELECT row_number() OVER (ORDER BY dh1 ASC NULLS LAST, stt) AS position, stt, dh1
FROM {_DEDUP}"""

APPLICANT_ROW_MEANS_SQL = f"SELECT stt, ({' + '.join(YEAR1)}) / 8.0 AS row_mean FROM {_DEDUP}"

APPLICANT_ROW_NUMBERS_SQL = f"SELECT stt, row_number() OVER (ORDER BY stt) - 1 AS row_index FROM {_DEDUP}"

APPLICANT_SCORE_FILTER_SQL = "SELECT stt, t1, kt FROM applicants WHERE t1 BETWEEN 5 AND 8 AND kt IN ('A', 'A1')"

APPLICANT_GROUP_PIVOT_SQL = f"""SELECT gt, kv, {', '.join(f"avg(dh1) FILTER (WHERE kt = '{g}') AS kt_{g}" for g in EXAM_GROUPS)}
FROM {_DEDUP} WHERE gt IS NOT NULL AND kv IS NOT NULL GROUP BY gt, kv"""

APPLICANT_SCORE_SUMMARY_SQL = f"""SELECT gt, kv, kt, count(t1) AS n, sum(t1) AS sum, avg(t1) AS mean,
 quantile_cont(t1, 0.5) AS median, min(t1) AS min, max(t1) AS max, stddev_samp(t1) AS std,
 quantile_cont(t1, 0.25) AS q1, quantile_cont(t1, 0.75) AS q3
FROM {_DEDUP} WHERE gt IS NOT NULL AND kv IS NOT NULL AND kt IS NOT NULL GROUP BY gt, kv, kt"""

APPLICANT_TRAIN_TEST_SPLIT_SQL = f"""WITH d AS (SELECT stt, {key_uniform_sql('stt', 42)} AS u FROM {_DEDUP}),
r AS (SELECT stt, row_number() OVER (ORDER BY u, stt) - 1 AS r, count(*) OVER () AS n FROM d)
SELECT stt, CASE WHEN r < ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""

APPLICANT_YEARS_STACKED_SQL = _union([
    f"SELECT stt, {y} AS year, " + ", ".join(f"{s}{y} AS {s}" for s in SUBJECTS) + f" FROM {_DEDUP}"
    for y in range(1, 7)
])

APPLICANT_DESCRIBE_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM {_DEDUP}"
    for c in MARKS + ["dt", "dh1", "dh2", "dh3"]
])

TOP_SCORES_PER_GROUP_SQL = f"""SELECT kt, rank, stt, dh1 FROM (
 SELECT kt, CAST(row_number() OVER (PARTITION BY kt ORDER BY dh1 DESC, stt) AS INTEGER) AS rank, stt, dh1
 FROM {_DEDUP} WHERE kt IS NOT NULL AND dh1 IS NOT NULL) WHERE rank <= 10"""

HEAD_AND_TAIL_SQL = f"""SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY stt) AS INTEGER) AS position,
 stt, kt, dh1 FROM (SELECT * FROM {_DEDUP} ORDER BY stt LIMIT 10)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY stt) AS INTEGER), stt, kt, dh1
FROM (SELECT * FROM {_DEDUP} ORDER BY stt DESC LIMIT 10)"""

SCORE_MASK_BELOW_SQL = "SELECT stt, " + ", ".join(
    f"CASE WHEN {c} < 5 THEN NULL ELSE {c} END AS {c}" for c in YEAR1) + f" FROM {_DEDUP}"

EXAM_GROUP_FREQUENCY_SQL = f"""WITH c AS (SELECT kt, count(*) AS n FROM {_DEDUP} WHERE kt IS NOT NULL GROUP BY kt)
SELECT CAST(row_number() OVER (ORDER BY n DESC, kt) AS INTEGER) AS rank, kt, n, n / sum(n) OVER () AS share,
 sum(n) OVER (ORDER BY n DESC, kt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER () AS cum_share
FROM c"""

SCORE_CENTER_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, median({c}) AS median FROM {_DEDUP}"
    for c in MARKS
])

SCORE_MODES_SQL = f"""WITH s AS ({_union([f"SELECT '{c}' AS column_name, {c} AS value FROM {_DEDUP} WHERE {c} IS NOT NULL" for c in MARKS])}),
c AS (SELECT column_name, value, count(*) AS n FROM s GROUP BY 1, 2),
m AS (SELECT column_name, value, n, max(n) OVER (PARTITION BY column_name) AS mx FROM c)
SELECT column_name, value AS mode, n, value = min(value) OVER (PARTITION BY column_name) AS is_smallest
FROM m WHERE n = mx"""

SCORE_SHAPE_MOMENTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) AS n, "
    f"CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END AS skewness, "
    f"CASE WHEN count({c}) >= 4 AND var_pop({c}) > 0 THEN kurtosis({c}) END AS kurtosis FROM {_DEDUP}"
    for c in MARKS
])

SCORE_VALIDITY_CHECKS_SQL = _union([
    f"SELECT '{c}' AS column_name, coalesce(bool_and({c} BETWEEN 0 AND 10), true) AS all_in_range, "
    f"coalesce(bool_or({c} = 10), false) AS any_top, coalesce(bool_or({c} = 0), false) AS any_zero "
    f"FROM applicants" for c in SCORED
])

SCORE_CORRELATION_SQL = f"""SELECT kt, count(*) AS n,
 CASE WHEN count(*) >= 2 THEN covar_samp(t1, dh1) END AS covariance,
 CASE WHEN count(*) >= 2 AND stddev_samp(t1) > 0 AND stddev_samp(dh1) > 0
      THEN covar_samp(t1, dh1) / (stddev_samp(t1) * stddev_samp(dh1)) END AS correlation
FROM {_DEDUP} WHERE kt IS NOT NULL AND t1 IS NOT NULL AND dh1 IS NOT NULL GROUP BY kt"""

SCORE_QQ_NORMAL_SQL = None  # normal quantiles have no DuckDB function; checked in tests instead

GRADE_COUNT_SERIES_SQL = f"""WITH d AS (SELECT * FROM {_DEDUP}),
v AS (SELECT DISTINCT t1 FROM d WHERE t1 IS NOT NULL), g AS (SELECT DISTINCT gt FROM d WHERE gt IS NOT NULL),
c AS (SELECT t1, gt, count(*) AS n FROM d GROUP BY 1, 2)
SELECT v.t1::DOUBLE AS value, g.gt, coalesce(c.n, 0)::BIGINT AS n
FROM v CROSS JOIN g LEFT JOIN c ON c.t1 = v.t1 AND c.gt = g.gt"""

SCORE_CORRELATION_MATRIX_SQL = f"""WITH l AS (UNPIVOT (SELECT stt, {', '.join(SCORED)} FROM {_DEDUP})
  ON {', '.join(SCORED)} INTO NAME col VALUE v)
SELECT a.col AS a, b.col AS b, count(*) AS n,
 CASE WHEN count(*) >= 2 THEN covar_samp(a.v, b.v) END AS covariance,
 CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
      THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS correlation
FROM l a JOIN l b ON a.stt = b.stt GROUP BY a.col, b.col"""

SCORE_SCATTER_POINTS_SQL = f"""SELECT stt, kt, t1, dh1 FROM (
 SELECT stt, kt, t1, dh1, row_number() OVER (PARTITION BY kt ORDER BY {key_uniform_sql('stt', 11)}, stt) AS r
 FROM {_DEDUP} WHERE kt IS NOT NULL AND t1 IS NOT NULL AND dh1 IS NOT NULL) WHERE r <= 200"""

SCORE_HISTOGRAM_SQL = f"""WITH v AS (SELECT t1 AS v FROM {_DEDUP} WHERE t1 IS NOT NULL),
b AS (SELECT min(v) AS lo0, (max(v) - min(v)) / 15 AS w FROM v),
r AS (SELECT v, lo0, w, CASE WHEN w = 0 THEN 0 ELSE CAST(floor((v - lo0) / w) AS INTEGER) END AS raw FROM v, b),
r2 AS (SELECT v, lo0, w, CASE WHEN w > 0 AND v < lo0 + raw * w THEN raw - 1 ELSE raw END AS raw FROM r),
r3 AS (SELECT CASE WHEN w > 0 AND v >= lo0 + (raw + 1) * w THEN raw + 1 ELSE raw END AS raw FROM r2),
c AS (SELECT least(greatest(raw, 0), 14) AS bin, count(*) AS n FROM r3 GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo0 + g.bin * b.w AS lo, b.lo0 + (g.bin + 1) * b.w AS hi,
 CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(15) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""

SCORE_EQUAL_WIDTH_BINS_SQL = f"""WITH d AS (SELECT stt, dh1 FROM {_DEDUP}),
b AS (SELECT min(dh1) AS lo0, max(dh1) AS hi0, (max(dh1) - min(dh1)) / 3 AS step FROM d),
e AS (SELECT (0 * step + lo0) - (hi0 - lo0) * 0.001 AS e0, 1 * step + lo0 AS e1, 2 * step + lo0 AS e2, hi0 AS e3 FROM b),
x AS (SELECT stt, dh1, CASE WHEN dh1 > e0 AND dh1 <= e1 THEN 0 WHEN dh1 > e1 AND dh1 <= e2 THEN 1
  WHEN dh1 > e2 AND dh1 <= e3 THEN 2 END AS bin, [e0, e1, e2, e3] AS edges FROM d, e)
SELECT stt, dh1, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi,
 ['bad', 'medium', 'good'][bin + 1] AS label FROM x"""

SCORE_DENSITY_SQL = f"""WITH v AS (SELECT t1 AS v FROM {_DEDUP} WHERE t1 IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT i AS point, CASE WHEN i = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + i * ((hi + 3 * h - (lo - 3 * h)) / 199) END AS x,
      n, h FROM s, range(200) r(i) WHERE n >= 2 AND h > 0),
c AS (SELECT v, count(*) AS c FROM v GROUP BY v)
SELECT CAST(point AS INTEGER) AS point, x, sum(c * exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN c GROUP BY point, x, n, h"""


def _qq_sql(m: int = 100) -> str:
    from statistics import NormalDist

    ps = [(i - 0.5) / m for i in range(1, m + 1)]
    # The standard normal quantiles at the plotting positions, as a constant table.
    grid = ", ".join(f"({i + 1}, {p!r}, {NormalDist().inv_cdf(p)!r})" for i, p in enumerate(ps))
    return f"""WITH q AS (SELECT quantile_cont(t1, [{', '.join(repr(p) for p in ps)}]) AS qs FROM {_DEDUP}
  WHERE t1 IS NOT NULL)
SELECT CAST(g.i AS INTEGER) AS i, g.p, g.theoretical, q.qs[g.i] AS sample FROM q, (VALUES {grid}) g(i, p, theoretical)"""


SCORE_QQ_NORMAL_SQL = _qq_sql()


def _uniform_sql(prefix: str, seed: int) -> str:
    return key_uniform_sql(f"'{prefix}' || CAST(id AS VARCHAR)", seed)


RANDOM_MARKS_TABLE_SQL = f"""WITH d AS {_DEDUP},
n AS (SELECT count(*) AS n FROM d),
s AS (SELECT kt, count(*) AS c FROM d WHERE kt IS NOT NULL GROUP BY kt),
cum AS (SELECT kt, sum(c) OVER (ORDER BY kt) / sum(c) OVER () AS upper, row_number() OVER (ORDER BY kt) AS k,
  count(*) OVER () AS m FROM s),
ids AS (SELECT range AS id FROM range((SELECT n FROM n))),
u AS (SELECT id, {_uniform_sql('u:', 7)} AS u1, {_uniform_sql('a:', 7)} AS u2,
  {_uniform_sql('b:', 7)} AS u3, {_uniform_sql('k:', 7)} AS u4 FROM ids)
SELECT u.id, CAST(floor(u.u1 * 11) AS INTEGER) AS u,
 6.5 + 1.5 * sqrt(-2.0 * ln(1.0 - u.u2)) * cos(2 * pi() * u.u3) AS g,
 (SELECT kt FROM cum WHERE u.u4 < cum.upper OR cum.k = cum.m ORDER BY cum.k LIMIT 1) AS kt
FROM u"""
