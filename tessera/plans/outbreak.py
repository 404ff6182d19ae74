"""The course of an outbreak from cumulative case reports: a curve per country across
reporting gaps, shares of the regions, and a log of corrected figures."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.cases import FINAL_REPORTS_SQL, KEY, SERIES, case_reports, final_reports, keyed_reports, split_compound
from tessera.session import output_path
from tessera.sources.tables import read_table, table_path

FIGURES = ("confirmed", "recovered", "deaths")
WEEK = 7


def country_curve(final: DataFrame) -> DataFrame:
    """Per country and calendar day, from its first to its last report: confirmed and deaths summed over its
    series, each series standing at its last known figure, and weekly_new.

    Only changes are summed: a series adds a row where it reports, none for the days between. The running
    totals are then taken over one row per country and day, so no window is longer than the calendar."""
    country, _ = split_compound(F.col("country_region"))
    days = Window.partitionBy(*SERIES).orderBy("report_date")
    known = final.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(days), F.lit(0)) for c in ("confirmed", "deaths")})
    change = {c: F.col(c) - F.coalesce(F.lag(c).over(days), F.lit(0)) for c in ("confirmed", "deaths")}
    changes = known.withColumns(change).groupBy(country.alias("country"), F.col("report_date").alias("day")).agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
    upcoming = Window.partitionBy("country").orderBy("day")
    # Each reported day stands for itself and the days up to the next one, which add nothing.
    spans = changes.withColumn("next", F.coalesce(F.date_sub(F.lead("day").over(upcoming), 1), "day"))
    calendar = spans.select("country", F.posexplode(F.sequence("day", "next")).alias("gap", "day"), "confirmed", "deaths")
    so_far = upcoming.rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.select("country", "day", *[F.sum(F.when(F.col("gap") == 0, F.col(c)).otherwise(0)).over(so_far).alias(c)
                                                 for c in ("confirmed", "deaths")])
    return totals.withColumn("weekly_new", F.col("confirmed") - F.coalesce(F.lag("confirmed", WEEK).over(upcoming), F.lit(0)))


def case_outbreak_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole outbreak job: write every country's daily curve, then report its first case, peak week,
    latest totals and fatality."""
    target = target or output_path(spark, "case_curves", root)
    country_curve(final_reports(spark, root)).write.mode("overwrite").parquet(target)
    curve = spark.read.parquet(target)
    # Of equal weeks the earliest counts: its distance from a fixed day is the smallest.
    peak = F.max(F.struct("weekly_new", (-F.datediff("day", F.lit("1970-01-01").cast("date"))).alias("before"), "day"))
    report = curve.groupBy("country").agg(
        F.min(F.when(F.col("confirmed") > 0, F.col("day"))).alias("first_case"), peak.alias("peak"),
        F.max_by("confirmed", "day").alias("confirmed"), F.max_by("deaths", "day").alias("deaths"))
    return report.select("country", "first_case", F.col("peak.day").alias("peak_day"), F.col("peak.weekly_new").alias("peak_week_new"),
                         "confirmed", "deaths", F.try_divide(F.col("deaths"), F.col("confirmed")).alias("fatality"))


def case_doubling_time(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """How fast the outbreak grows in each country on each day: the slope of the logarithm of its confirmed cases over
    the latest ``days`` days, and the days in which they double at that pace. Days without cases don't count."""
    window = Window.partitionBy("country").orderBy("day").rowsBetween(1 - days, 0)
    height = F.when(F.col("confirmed") > 0, F.log("confirmed"))
    at = F.datediff("day", F.lit("2020-01-01").cast("date")).cast("double")
    fitted = country_curve(final_reports(spark, root)).withColumns(
        {"n_days": F.count(height).over(window).cast("int"), "slope": F.regr_slope(height, at).over(window)})
    growth = F.when(F.col("n_days") >= 2, F.round("slope", 9))
    return fitted.select("country", "day", "confirmed", "n_days", growth.alias("growth")).withColumn(
        "doubling_days", F.when(F.col("growth") > 0, math.log(2) / F.col("growth")))


def case_reporting_completeness(spark: SparkSession, root: str, lags: Sequence[int] = (0, 1, 7, 14, 30)) -> DataFrame:
    """Each day's worldwide reports as they were known some days later, beside the final ones.

    Every key keeps its latest version known at each lag, in one reduce over the reports."""
    reports = keyed_reports(case_reports(spark, root)).where("report_date is not null")
    version = F.struct("loaded_at", *FIGURES)

    def known(lag: int) -> Column:
        return F.max(F.when(F.col("loaded_at") < F.date_add("report_date", lag + 1).cast("timestamp_ntz"), version))

    keys = reports.groupBy(*KEY).agg(F.max(version).alias("final"), F.array(
        *[F.struct(F.lit(lag).alias("lag_days"), known(lag).alias("known")) for lag in lags]).alias("lags"))
    final, then = F.col("final.confirmed"), F.col("known.confirmed")
    there = F.col("known").isNotNull()
    return keys.select("report_date", "final", F.inline("lags")).groupBy("report_date", "lag_days").agg(
        F.count_if(there).alias("n_known"), F.coalesce(F.sum(then), F.lit(0)).alias("confirmed"),
        F.count_if(there & ~then.eqNullSafe(final)).alias("n_revised"), F.count(F.lit(1)).alias("n_final"),
        F.coalesce(F.sum(final), F.lit(0)).alias("final_confirmed")).withColumn("completeness", F.col("n_known") / F.col("n_final"))


def case_region_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of worldwide confirmed cases per month; series without a region form one of their own."""
    _, region = split_compound(F.col("country_region"))
    months = final_reports(spark, root).withColumns(
        {"month": F.date_format("report_date", "yyyy-MM"), "region": F.when(region != "", region)})
    series = months.groupBy("month", "region", *SERIES).agg(F.max("confirmed").alias("confirmed")).where("confirmed is not null")
    regions = series.groupBy("month", "region").agg(F.sum("confirmed").alias("confirmed"))
    total = F.sum("confirmed").over(Window.partitionBy("month"))
    return regions.select("month", "region", "confirmed", F.try_divide(F.col("confirmed"), total).alias("share"))


def correction_log(versions: DataFrame) -> DataFrame:
    """Every change of a published figure, from all versions of the reports, in whatever order they came.

    The versions of a key are ordered by loaded_at, then by their figures with nulls lowest."""
    order = Window.partitionBy(*KEY).orderBy("loaded_at", *FIGURES)
    before = {f"old_{c}": F.lag(c).over(order) for c in FIGURES}
    compared = versions.withColumns(before | {"version": F.row_number().over(order)})
    changed = ~F.lit(True)
    for c in FIGURES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changes = compared.where((F.col("version") > 1) & changed)
    numbered = changes.withColumn("change_no", F.row_number().over(Window.partitionBy(*KEY).orderBy("version")))
    return numbered.select(*KEY, "change_no", "loaded_at", *[x for c in FIGURES for x in (f"old_{c}", F.col(c).alias(f"new_{c}"))])


def case_correction_log(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Read the case reports as a stream, keep every version of each report, and return the log of changed figures.

    A later run on the same ``work`` folder reads new files only. A late version takes its place between the
    others, so the log is the same as if all had come in order."""
    from tessera.streaming.case_upsert import COLUMNS, distinct_versions, run_case_upsert

    work = work or output_path(spark, "case_versions", root)
    schema = read_table(spark, root, "case_reports").schema
    # As a pattern, the path may be one file or a folder of files; a stream takes no single file otherwise.
    versions = run_case_upsert(spark, table_path(root, "case_reports")[:-1] + "[t]", work, schema, reduce=distinct_versions)
    if versions is None:
        versions = final_reports(spark, root).select(*COLUMNS).limit(0)
    return correction_log(versions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNTRY = "trim(CASE WHEN strpos(country_region, ';') > 0 THEN split_part(country_region, ';', 1) ELSE country_region END)"

# Every series on every day of its country's calendar, at its last known figures.
_CURVES = f"""f AS (SELECT *, {_COUNTRY} AS country FROM ({FINAL_REPORTS_SQL})),
c AS (SELECT country, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS day FROM f GROUP BY country),
s AS (SELECT DISTINCT country, country_region, province FROM f),
g AS (SELECT c.country, c.day, last_value(f.confirmed IGNORE NULLS) OVER w AS confirmed, last_value(f.deaths IGNORE NULLS) OVER w AS deaths
 FROM c JOIN s ON s.country = c.country LEFT JOIN f ON f.country_region = s.country_region AND f.province IS NOT DISTINCT FROM s.province
  AND f.report_date = c.day WINDOW w AS (PARTITION BY s.country_region, s.province ORDER BY c.day ROWS UNBOUNDED PRECEDING)),
t AS (SELECT country, day, coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths FROM g GROUP BY ALL)"""

CASE_OUTBREAK_REPORT_SQL = f"""WITH {_CURVES},
n AS (SELECT t.*, t.confirmed - coalesce(b.confirmed, 0) AS weekly FROM t LEFT JOIN t b ON b.country = t.country AND b.day = t.day - INTERVAL 7 DAY)
SELECT country, min(day) FILTER (WHERE confirmed > 0) AS first_case,
 (array_agg(day ORDER BY weekly DESC, day))[1] AS peak_day, max(weekly)::BIGINT AS peak_week_new, arg_max(confirmed, day) AS confirmed,
 arg_max(deaths, day) AS deaths, arg_max(deaths, day) / nullif(arg_max(confirmed, day), 0) AS fatality
FROM n GROUP BY country"""

CASE_REGION_SHARES_SQL = f"""WITH s AS (SELECT strftime(report_date, '%Y-%m') AS month, country_region, province,
  nullif(CASE WHEN strpos(country_region, ';') > 0 THEN trim(substr(country_region, strpos(country_region, ';') + 1)) END, '') AS region,
  max(confirmed) AS c FROM ({FINAL_REPORTS_SQL}) GROUP BY ALL HAVING max(confirmed) IS NOT NULL)
SELECT month, region, sum(c)::BIGINT AS confirmed, sum(c) / nullif(sum(sum(c)) OVER (PARTITION BY month), 0) AS share FROM s GROUP BY month, region"""

CASE_CORRECTION_LOG_SQL = """WITH v AS (SELECT try_strptime(report_date, '%m/%d/%Y')::DATE AS report_date, trim(country_region) AS country_region,
  province, loaded_at, confirmed, recovered, deaths FROM case_reports),
o AS (SELECT *, row_number() OVER w AS version, lag(confirmed) OVER w AS old_confirmed, lag(recovered) OVER w AS old_recovered,
  lag(deaths) OVER w AS old_deaths FROM v WHERE report_date IS NOT NULL
  WINDOW w AS (PARTITION BY report_date, country_region, province
    ORDER BY loaded_at, confirmed NULLS FIRST, recovered NULLS FIRST, deaths NULLS FIRST))
SELECT report_date, country_region, province,
 row_number() OVER (PARTITION BY report_date, country_region, province ORDER BY version)::INT AS change_no, loaded_at,
 old_confirmed, confirmed AS new_confirmed, old_recovered, recovered AS new_recovered, old_deaths, deaths AS new_deaths
FROM o WHERE version > 1 AND (confirmed IS DISTINCT FROM old_confirmed OR recovered IS DISTINCT FROM old_recovered
  OR deaths IS DISTINCT FROM old_deaths)"""

CASE_DOUBLING_TIME_SQL = f"""WITH {_CURVES},
w AS (SELECT t.country, t.day, t.confirmed, count(b.day)::INT AS n_days, regr_slope(ln(b.confirmed), date_diff('day', t.day, b.day)) AS slope
  FROM t LEFT JOIN t b ON b.country = t.country AND b.day BETWEEN t.day - INTERVAL 13 DAY AND t.day AND b.confirmed > 0 GROUP BY ALL),
x AS (SELECT *, CASE WHEN n_days >= 2 THEN round(slope, 9) END AS growth FROM w)
SELECT country, day, confirmed, n_days, growth, CASE WHEN growth > 0 THEN ln(2) / growth END AS doubling_days FROM x"""

# Versions are ranked once for the final figures and once for each lag.
CASE_REPORTING_COMPLETENESS_SQL = """WITH v AS (SELECT try_strptime(report_date, '%m/%d/%Y')::DATE AS d, trim(country_region) AS c, province AS p,
  loaded_at, confirmed, recovered, deaths FROM case_reports),
f AS (SELECT d, c, p, confirmed FROM v WHERE d IS NOT NULL QUALIFY row_number() OVER (PARTITION BY d, c, p
  ORDER BY loaded_at DESC NULLS LAST, confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST) = 1),
l AS (SELECT unnest([0, 1, 7, 14, 30]) AS lag_days),
k AS (SELECT lag_days, d, c, p, confirmed, 1 AS known FROM v, l WHERE loaded_at < d + (lag_days + 1) * INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY lag_days, d, c, p
  ORDER BY loaded_at DESC, confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST) = 1)
SELECT f.d AS report_date, l.lag_days, count(known) AS n_known, coalesce(sum(k.confirmed), 0)::BIGINT AS confirmed,
 count(*) FILTER (WHERE known = 1 AND k.confirmed IS DISTINCT FROM f.confirmed) AS n_revised, count(*) AS n_final,
 coalesce(sum(f.confirmed), 0)::BIGINT AS final_confirmed, count(known) / count(*) AS completeness
FROM f CROSS JOIN l LEFT JOIN k ON k.lag_days = l.lag_days AND k.d = f.d AND k.c = f.c AND k.p IS NOT DISTINCT FROM f.p GROUP BY ALL"""
