"""Daily cumulative case reports: compound-field splitting and banding, the latest
report per day and series, worldwide totals, growth, calendar conformance and
month-by-region pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import output_path
from tessera.sources.tables import read_table

DATE_FORMAT = "M/d/yyyy"
# Region name -> two-letter code, matched exactly as written.
REGION_CODES = {"Africa": "AF", "Asia": "AS", "Europe": "EU", "South America": "SA", "North America": "NA"}
# Region name -> pivot column name.
REGION_COLUMNS = {"Africa": "africa", "Asia": "asia", "Europe": "europe", "South America": "south_america",
                  "North America": "north_america", "Oceania": "oceania"}
# Confirmed-count bands, each closed on the right: (label, upper bound).
EVALUATION_BANDS = (("normal", 3000), ("medium", 5000), ("worst", None))

SERIES = ["country_region", "province"]
KEY = ["report_date", "country_region", "province"]


def case_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports")


def split_compound(value: Column) -> tuple[Column, Column]:
    """Country before the first ';' and region after it, both trimmed; no ';'
    gives the whole trimmed value and a null region."""
    has = F.instr(value, ";") > 0
    country = F.trim(F.when(has, F.substring_index(value, ";", 1)).otherwise(value))
    region = F.when(has, F.trim(F.expr("substring(country_region, instr(country_region, ';') + 1)")))
    return country, region


def evaluate(confirmed: Column) -> Column:
    expr = None
    for label, upper in EVALUATION_BANDS:
        cond = (confirmed >= 0) if upper is None else (confirmed >= 0) & (confirmed <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def evaluated_reports(df: DataFrame) -> DataFrame:
    country, region = split_compound(F.col("country_region"))
    codes = F.create_map(*[F.lit(x) for kv in REGION_CODES.items() for x in kv])
    out = df.withColumns({"country": country, "region": region})
    return out.select(
        "report_date", "country", "region", F.try_element_at(codes, F.col("region")).alias("region_code"),
        "province", "confirmed", evaluate(F.col("confirmed")).alias("evaluation"))


def case_count_evaluation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole case-count job: split, recode, band; write the evaluated table."""
    target = target or output_path(spark, "case_evaluation", root)
    evaluated_reports(case_reports(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- latest report per key

def keyed_reports(df: DataFrame) -> DataFrame:
    """Parse the report date and trim the series name; a null date marks a row that
    does not parse."""
    return df.withColumns({
        "report_date": F.try_to_date(F.col("report_date"), DATE_FORMAT),
        "country_region": F.trim(F.col("country_region")),
    })


def latest_per_key(keyed: DataFrame) -> DataFrame:
    """One row per (report_date, country_region, province): the greatest loaded_at,
    then confirmed, recovered, deaths, with nulls lowest (struct ordering).

    A max over a struct is an associative reduce: it aggregates partially before
    the shuffle and gives the same answer whatever order rows arrive in, so the
    stream upsert and the batch reports share it."""
    ranked = F.struct("loaded_at", "confirmed", "recovered", "deaths")
    best = keyed.groupBy(*KEY).agg(F.max(ranked).alias("b"))
    return best.select(*KEY, "b.confirmed", "b.recovered", "b.deaths", "b.loaded_at")


def final_reports(spark: SparkSession, root: str) -> DataFrame:
    """The upserted table's final state, computed in one batch pass."""
    return latest_per_key(keyed_reports(case_reports(spark, root)).where(F.col("report_date").isNotNull()))


def worldwide_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per report date over all series, with the percent increase over the
    previous calendar day. The window runs over one row per day."""
    daily = final_reports(spark, root).groupBy("report_date").agg(
        F.coalesce(F.sum("confirmed"), F.lit(0)).alias("confirmed"),
        F.coalesce(F.sum("recovered"), F.lit(0)).alias("recovered"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
    )
    w = Window.orderBy("report_date")
    prev_c = F.lag("confirmed").over(w)
    prev_d = F.lag("report_date").over(w)
    rate = F.when((F.datediff(F.col("report_date"), prev_d) == 1) & (prev_c != 0),
                  F.lit(100.0) * (F.col("confirmed") - prev_c) / prev_c)
    return daily.select("report_date", "confirmed", "recovered", "deaths", rate.alias("increase_rate"))


def case_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    """New cases per series and day against the previous calendar day. Each window
    partition is one series, bounded by the calendar."""
    final = final_reports(spark, root)
    w = Window.partitionBy(*SERIES).orderBy("report_date")
    prev_c = F.lag("confirmed").over(w)
    prev_d = F.lag("report_date").over(w)
    new = F.when(F.datediff(F.col("report_date"), prev_d) == 1, F.col("confirmed") - prev_c)
    return final.select("country_region", "province", "report_date", "confirmed", new.alias("new_cases"))


def case_calendar_reindex(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from each series' first to last report, with that day's
    values or nulls."""
    final = final_reports(spark, root)
    spans = final.groupBy(*SERIES).agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    days = spans.select(*SERIES, F.explode(F.sequence("first", "last")).alias("day"))
    values = final.select(F.col("country_region").alias("cr"), F.col("province").alias("pv"),
                          F.col("report_date").alias("day2"), "confirmed", "deaths")
    cond = ((days["country_region"] == values["cr"]) & days["province"].eqNullSafe(values["pv"])
            & (days["day"] == values["day2"]))
    j = days.join(values, cond, "left")
    return j.select("country_region", "province", "day", "confirmed", "deaths",
                    F.col("day2").isNotNull().alias("reported"))


def _regional(final: DataFrame) -> DataFrame:
    _, region = split_compound(F.col("country_region"))
    return final.withColumn("region", region).where(F.col("region").isNotNull()).withColumn(
        "month", F.date_format("report_date", "yyyy-MM"))


def case_monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Month by region: the sum over series of each series' largest confirmed in
    the month."""
    reg = _regional(final_reports(spark, root))
    per_series = reg.groupBy("month", "region", *SERIES).agg(F.max("confirmed").alias("c"))
    wide = per_series.groupBy("month").pivot("region", list(REGION_COLUMNS)).agg(F.sum("c"))
    return wide.select("month", *[F.col(f"`{r}`").cast("long").alias(c) for r, c in REGION_COLUMNS.items()])


# Regions spread by the multi-aggregate pivot.
MULTI_PIVOT_REGIONS = {"Africa": "africa", "Asia": "asia", "Europe": "europe", "North America": "north_america"}


def case_region_pivot_multi(spark: SparkSession, root: str) -> DataFrame:
    """Report counts and largest confirmed per region and month, empty cells 0."""
    reg = _regional(final_reports(spark, root))
    wide = reg.groupBy("month").pivot("region", list(MULTI_PIVOT_REGIONS)).agg(
        F.count(F.lit(1)).alias("n"), F.max("confirmed").alias("max"))
    cols = [F.coalesce(F.col(f"`{r}_n`"), F.lit(0)).cast("long").alias(f"n_{c}") for r, c in MULTI_PIVOT_REGIONS.items()]
    cols += [F.coalesce(F.col(f"`{r}_max`"), F.lit(0)).cast("long").alias(f"max_{c}")
             for r, c in MULTI_PIVOT_REGIONS.items()]
    return wide.select("month", *cols)


def case_reports_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the reports as a CSV folder with a header and read them back with the
    table's own schema (microsecond timestamps, quoted text, nulls distinct from
    empty text)."""
    df = case_reports(spark, root)
    target = target or output_path(spark, "case_reports_csv", root)
    # Nulls are written as \N so that they stay distinct from empty text and from
    # the text "NA"; a text that begins with a backslash gets one more, so that it is
    # never taken for a null; quotes are doubled; timestamps keep microseconds.
    texts = [c for c, kind in df.dtypes if kind == "string"]
    options = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "nullValue": "\\N", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    marked = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts}
    df.withColumns(marked).write.mode("overwrite").options(**options).csv(target)
    plain = {c: F.when(F.startswith(c, F.lit("\\")), F.expr(f"substring({c}, 2)")).otherwise(F.col(c)) for c in texts}
    return spark.read.schema(df.schema).options(**options).csv(target).withColumns(plain)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FINAL_REPORTS_SQL = """SELECT * FROM (SELECT try_strptime(report_date, '%m/%d/%Y')::DATE AS report_date,
   trim(country_region) AS country_region, province, confirmed, recovered, deaths, loaded_at,
   row_number() OVER (PARTITION BY try_strptime(report_date, '%m/%d/%Y')::DATE, trim(country_region), province
     ORDER BY loaded_at DESC, confirmed DESC NULLS LAST, recovered DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
 FROM case_reports) WHERE report_date IS NOT NULL AND rn = 1"""

CASE_REPORTS_STREAM_UPSERT_SQL = f"""SELECT report_date, country_region, province, confirmed, recovered, deaths,
 loaded_at FROM ({FINAL_REPORTS_SQL})"""

CASE_COUNT_EVALUATION_SQL = """SELECT report_date,
 trim(CASE WHEN strpos(country_region, ';') > 0 THEN split_part(country_region, ';', 1) ELSE country_region END) AS country,
 CASE WHEN strpos(country_region, ';') > 0 THEN trim(substr(country_region, strpos(country_region, ';') + 1)) END AS region,
 CASE CASE WHEN strpos(country_region, ';') > 0 THEN trim(substr(country_region, strpos(country_region, ';') + 1)) END
   WHEN 'Africa' THEN 'AF' WHEN 'Asia' THEN 'AS' WHEN 'Europe' THEN 'EU' WHEN 'South America' THEN 'SA'
   WHEN 'North America' THEN 'NA' END AS region_code,
 province, confirmed,
 CASE WHEN confirmed >= 0 AND confirmed <= 3000 THEN 'normal' WHEN confirmed > 3000 AND confirmed <= 5000 THEN 'medium'
      WHEN confirmed > 5000 THEN 'worst' END AS evaluation
FROM case_reports"""

WORLDWIDE_DAILY_TOTALS_SQL = f"""WITH d AS (SELECT report_date, coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
  coalesce(sum(recovered), 0)::BIGINT AS recovered, coalesce(sum(deaths), 0)::BIGINT AS deaths
  FROM ({FINAL_REPORTS_SQL}) GROUP BY report_date)
SELECT d.report_date, d.confirmed, d.recovered, d.deaths,
 CASE WHEN p.confirmed <> 0 THEN 100.0 * (d.confirmed - p.confirmed) / p.confirmed END AS increase_rate
FROM d LEFT JOIN d p ON p.report_date = d.report_date - INTERVAL 1 DAY"""

CASE_GROWTH_BY_COUNTRY_SQL = f"""WITH f AS ({FINAL_REPORTS_SQL})
SELECT f.country_region, f.province, f.report_date, f.confirmed, f.confirmed - p.confirmed AS new_cases
FROM f LEFT JOIN f p ON p.country_region = f.country_region AND p.province IS NOT DISTINCT FROM f.province
 AND p.report_date = f.report_date - INTERVAL 1 DAY"""

CASE_CALENDAR_REINDEX_SQL = f"""WITH f AS ({FINAL_REPORTS_SQL}),
s AS (SELECT country_region, province, min(report_date) AS a, max(report_date) AS b FROM f GROUP BY ALL),
d AS (SELECT country_region, province, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.country_region, d.province, d.day, f.confirmed, f.deaths, f.report_date IS NOT NULL AS reported
FROM d LEFT JOIN f ON f.country_region = d.country_region AND f.province IS NOT DISTINCT FROM d.province
 AND f.report_date = d.day"""

_REGIONAL_SQL = f"""(SELECT *, strftime(report_date, '%Y-%m') AS month,
   trim(substr(country_region, strpos(country_region, ';') + 1)) AS region
 FROM ({FINAL_REPORTS_SQL}) WHERE strpos(country_region, ';') > 0)"""

CASE_MONTHLY_PIVOT_SQL = f"""WITH s AS (SELECT month, region, country_region, province, max(confirmed) AS c
  FROM {_REGIONAL_SQL} GROUP BY ALL)
SELECT month,
 sum(c) FILTER (WHERE region = 'Africa')::BIGINT AS africa, sum(c) FILTER (WHERE region = 'Asia')::BIGINT AS asia,
 sum(c) FILTER (WHERE region = 'Europe')::BIGINT AS europe,
 sum(c) FILTER (WHERE region = 'South America')::BIGINT AS south_america,
 sum(c) FILTER (WHERE region = 'North America')::BIGINT AS north_america,
 sum(c) FILTER (WHERE region = 'Oceania')::BIGINT AS oceania
FROM s GROUP BY month"""

CASE_REGION_PIVOT_MULTI_SQL = f"""SELECT month,
 count(*) FILTER (WHERE region = 'Africa') AS n_africa, count(*) FILTER (WHERE region = 'Asia') AS n_asia,
 count(*) FILTER (WHERE region = 'Europe') AS n_europe, count(*) FILTER (WHERE region = 'North America') AS n_north_america,
 coalesce(max(confirmed) FILTER (WHERE region = 'Africa'), 0) AS max_africa,
 coalesce(max(confirmed) FILTER (WHERE region = 'Asia'), 0) AS max_asia,
 coalesce(max(confirmed) FILTER (WHERE region = 'Europe'), 0) AS max_europe,
 coalesce(max(confirmed) FILTER (WHERE region = 'North America'), 0) AS max_north_america
FROM {_REGIONAL_SQL} GROUP BY month"""

CASE_REPORTS_CSV_EXPORT_SQL = "SELECT * FROM case_reports"


def case_reports_stream_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Read the case-report table as a stream and keep the upserted latest-report
    table; returns its final state. Each file is read once: new reports must come in
    new files, as rows added to a file that was read before are not seen."""
    from tessera.sources.tables import table_path
    from tessera.streaming.case_upsert import run_case_upsert

    work = work or output_path(spark, "case_reports_upsert", root)
    # As a pattern, the path may be one file or a folder of files; a stream takes no single file otherwise.
    schema = spark.read.parquet(table_path(root, "case_reports")).schema
    final = run_case_upsert(spark, f"{root.rstrip('/')}/case_reports.parque[t]", work, schema)
    if final is None:
        return spark.createDataFrame([], "report_date date, country_region string, province string, "
                                         "confirmed long, recovered long, deaths long, loaded_at timestamp_ntz")
    return final.select("report_date", "country_region", "province", "confirmed", "recovered", "deaths", "loaded_at")
