"""Admissions scoring: fill gaps in applicant records, compute yearly weighted
averages, grades and four-point scores, and decide admission from entrance marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import (
    ADMISSION_SCORE_SQL,
    ENTRANCE_COLUMNS,
    GRADES,
    MARK_COLUMNS,
    grade_sql,
    pass_flag_sql,
    weighted_average_sql,
)
from tessera.operators.clean import column_means, distinct_records, fill_means
from tessera.session import output_path
from tessera.sources.tables import read_table

# Years scored, as (output index, column suffix): the first two years and the last.
SCORED_YEARS = ((1, 1), (2, 2), (3, 6))

SCORING_COLUMNS = (
    ["stt", "dt"]
    + [f"tbm{k}" for k, _ in SCORED_YEARS]
    + [f"xl{k}" for k, _ in SCORED_YEARS]
    + [f"us_tbm{k}" for k, _ in SCORED_YEARS]
    + ["kqxt"]
)


def applicant_records(spark: SparkSession, root: str) -> DataFrame:
    """Applicant records with exact repeats removed (rows equal on stt are copies)."""
    return distinct_records(read_table(spark, root, "applicants"), "stt")


def fill_applicant_gaps(records: DataFrame, means: dict | None = None) -> DataFrame:
    """dt gaps become 0; every mark and entrance-mark gap becomes its column mean."""
    cols = list(MARK_COLUMNS + ENTRANCE_COLUMNS)
    filled = fill_means(records, cols, means if means is not None else column_means(records, cols))
    return filled.withColumn("dt", F.coalesce(F.col("dt"), F.lit(0)))


def score_applicants(filled: DataFrame) -> DataFrame:
    """Add tbmK, xlK, us_tbmK for the scored years and the kqxt decision."""
    out = filled.withColumns({f"tbm{k}": F.expr(weighted_average_sql(suffix)) for k, suffix in SCORED_YEARS})
    out = out.withColumns({
        **{f"xl{k}": F.expr(grade_sql(f"tbm{k}")) for k, _ in SCORED_YEARS},
        **{f"us_tbm{k}": F.expr(f"tbm{k} / 10.0D * 4.0D") for k, _ in SCORED_YEARS},
        "kqxt": F.expr(pass_flag_sql(ADMISSION_SCORE_SQL)),
    })
    return out


def scored_applicants(spark: SparkSession, root: str) -> DataFrame:
    return score_applicants(fill_applicant_gaps(applicant_records(spark, root)))


def admissions_scoring(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole admissions job: fill, score, grade, decide; write the scored table
    (all input columns, filled, plus the derived ones) and return its key columns."""
    target = target or output_path(spark, "admissions_scored", root)
    scored_applicants(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*SCORING_COLUMNS)


BREAKDOWN_KEYS = ("kt", "kv", "dt", "gt")


def admissions_outcome_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Applicants admitted and rejected for every combination of exam group, region, ethnicity
    and sex, with the subtotals over any of them.

    Applicants are counted once, by all four keys; the subtotals add up these few counts.
    The grouping id tells a subtotal's null from a missing value."""
    counts = scored_applicants(spark, root).groupBy(*BREAKDOWN_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("kqxt") == 1).alias("admitted"))
    named = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in BREAKDOWN_KEYS])
    sums = counts.cube(*BREAKDOWN_KEYS).agg(named.alias("names"), F.sum("n").alias("n"), F.sum("admitted").alias("admitted"))
    return sums.select(
        F.when(F.col("names") == "", "all").otherwise(F.col("names")).alias("breakdown"), *BREAKDOWN_KEYS, "n", "admitted",
        (F.col("n") - F.col("admitted")).alias("rejected"), (F.col("admitted") / F.col("n")).alias("admitted_share"))


def _stacked_grades(scored: DataFrame) -> DataFrame:
    return scored.select(
        "stt",
        "kqxt",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("year"), F.col(f"xl{k}").alias("grade")) for k, _ in SCORED_YEARS])
        ).alias("g"),
    ).select("stt", "kqxt", "g.year", "g.grade")


def admissions_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """Applicants per year and grade, with the share of them admitted."""
    stacked = _stacked_grades(scored_applicants(spark, root)).where(F.col("grade").isNotNull())
    return stacked.groupBy("year", "grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("kqxt").cast("double")).alias("pass_share"),
    ).select(F.col("year").cast("int"), "grade", "n", "pass_share")


def grade_level_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each grade in each of the three yearly grade columns, zero-filled
    over all five grades (data for grouped bars)."""
    scored = scored_applicants(spark, root)
    stacked = scored.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"xl{k}").alias("variable"), F.col(f"xl{k}").alias("grade"))
                      for k, _ in SCORED_YEARS])
        ).alias("g")
    ).select("g.variable", "g.grade")
    counts = stacked.where(F.col("grade").isNotNull()).groupBy("variable", "grade").count()
    spark_ = scored.sparkSession
    grid = spark_.createDataFrame(
        [(f"xl{k}", g) for k, _ in SCORED_YEARS for g in GRADES], "variable string, grade string"
    )
    return grid.join(counts, ["variable", "grade"], "left").select(
        "variable", "grade", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n")
    )


def _sql_weighted(suffix: int) -> str:
    return (f"(2*t{suffix} + l{suffix} + h{suffix} + s{suffix} + 2*v{suffix} + x{suffix}"
            f" + d{suffix} + n{suffix}) / 10.0")


def _sql_grade(expr: str) -> str:
    return (f"CASE WHEN {expr} >= 9 THEN 'XS' WHEN {expr} >= 8 THEN 'G' WHEN {expr} >= 6.5 THEN 'K'"
            f" WHEN {expr} >= 5 THEN 'TB' WHEN {expr} IS NOT NULL THEN 'Y' END")


def _scoring_sql() -> str:
    fill_cols = list(MARK_COLUMNS + ENTRANCE_COLUMNS)
    dedup = "SELECT DISTINCT * FROM applicants"
    means = ", ".join(f"avg({c}) AS m_{c}" for c in fill_cols)
    filled = ", ".join(f"coalesce(d.{c}, m.m_{c}) AS {c}" for c in fill_cols)
    years = []
    for k, s in SCORED_YEARS:
        years.append(f"{_sql_weighted(s)} AS tbm{k}")
    scored = ", ".join(years)
    return f"""
WITH d AS ({dedup}),
m AS (SELECT {means} FROM d),
f AS (SELECT d.stt, coalesce(d.dt, 0) AS dt, d.kt, {filled} FROM d CROSS JOIN m),
s AS (SELECT stt, dt, kt, dh1, dh2, dh3, {scored} FROM f)
SELECT stt, dt, tbm1, tbm2, tbm3,
  {_sql_grade('tbm1')} AS xl1, {_sql_grade('tbm2')} AS xl2, {_sql_grade('tbm3')} AS xl3,
  tbm1 / 10 * 4 AS us_tbm1, tbm2 / 10 * 4 AS us_tbm2, tbm3 / 10 * 4 AS us_tbm3,
  CASE WHEN (CASE WHEN kt IN ('A', 'A1') THEN (2*dh1 + dh2 + dh3) / 4.0
                  WHEN kt = 'B' THEN (dh1 + 2*dh2 + dh3) / 4.0
                  ELSE (dh1 + dh2 + dh3) / 3.0 END) >= 5 THEN 1
       WHEN (CASE WHEN kt IN ('A', 'A1') THEN (2*dh1 + dh2 + dh3) / 4.0
                  WHEN kt = 'B' THEN (dh1 + 2*dh2 + dh3) / 4.0
                  ELSE (dh1 + dh2 + dh3) / 3.0 END) < 5 THEN 0 END AS kqxt
FROM s"""


# Reference SQL (DuckDB) for the scoring job's key columns.
ADMISSIONS_SCORING_SQL = _scoring_sql()

# Reference SQL (DuckDB) for applicants per year and grade with the admitted share.
ADMISSIONS_GRADE_REPORT_SQL = f"""
WITH scored AS ({ADMISSIONS_SCORING_SQL}),
stacked AS (
  SELECT 1 AS year, xl1 AS grade, kqxt FROM scored
  UNION ALL SELECT 2, xl2, kqxt FROM scored
  UNION ALL SELECT 3, xl3, kqxt FROM scored)
SELECT CAST(year AS INTEGER) AS year, grade, count(*) AS n, avg(CAST(kqxt AS DOUBLE)) AS pass_share
FROM stacked WHERE grade IS NOT NULL GROUP BY year, grade"""

# Reference SQL (DuckDB) for grade counts per yearly grade column, zero-filled.
GRADE_LEVEL_FREQUENCY_SQL = f"""
WITH scored AS ({ADMISSIONS_SCORING_SQL}),
stacked AS (
  SELECT 'xl1' AS variable, xl1 AS grade FROM scored
  UNION ALL SELECT 'xl2', xl2 FROM scored
  UNION ALL SELECT 'xl3', xl3 FROM scored),
grid AS (SELECT v AS variable, g AS grade FROM (VALUES ('xl1'), ('xl2'), ('xl3')) a(v),
         (VALUES ('Y'), ('TB'), ('K'), ('G'), ('XS')) b(g))
SELECT grid.variable, grid.grade, CAST(count(stacked.grade) AS BIGINT) AS n
FROM grid LEFT JOIN stacked ON grid.variable = stacked.variable AND grid.grade = stacked.grade
GROUP BY grid.variable, grid.grade"""

# Reference SQL (DuckDB) for outcomes by every combination of the four keys, with subtotals.
ADMISSIONS_OUTCOME_BREAKDOWN_SQL = f"""
WITH scored AS (SELECT s.dt, s.kqxt, a.kt, a.kv, a.gt FROM ({ADMISSIONS_SCORING_SQL}) s
                JOIN (SELECT DISTINCT stt, kt, kv, gt FROM applicants) a ON a.stt = s.stt)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(kt) = 0 THEN 'kt' END, CASE WHEN grouping(kv) = 0 THEN 'kv' END,
                                 CASE WHEN grouping(dt) = 0 THEN 'dt' END, CASE WHEN grouping(gt) = 0 THEN 'gt' END), ''), 'all') AS breakdown,
 kt, kv, dt, gt, count(*) AS n, count(*) FILTER (WHERE kqxt = 1) AS admitted, count(*) FILTER (WHERE kqxt IS DISTINCT FROM 1) AS rejected,
 count(*) FILTER (WHERE kqxt = 1) / count(*) AS admitted_share
FROM scored GROUP BY CUBE (kt, kv, dt, gt)"""
