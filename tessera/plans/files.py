"""Delivered text files held as (path, line number, text) rows: integer fields
separated by letters, and colour-count files mixed with comments and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.combine import join_group_table
from tessera.sources.lines import digit_runs, strict_int
from tessera.sources.tables import read_table

COLOR_HEADER = "white,red,blue,green,animal"
COLOR_FIELDS = ("white", "red", "blue", "green")


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_lines")


def digit_line_scan(spark: SparkSession, root: str, folder: str = "/digits/") -> DataFrame:
    """The first three runs of digits of every non-empty line, as 64-bit integers."""
    lines = file_lines(spark, root).where(F.col("path").contains(folder) & (F.col("line") != ""))
    runs = digit_runs(F.col("line"))
    return lines.select("path", "line_no", *[F.get(runs, i).try_cast("bigint").alias(n)
                                              for i, n in enumerate(("a", "b", "c"))])


def _color_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    lines = file_lines(spark, root).where(F.col("path").contains(folder))
    headers = lines.where(F.col("line") == COLOR_HEADER).groupBy("path").agg(F.min("line_no").alias("header_no"))
    with_header = join_group_table(lines, headers, ["path"])
    f = F.split(F.col("line"), ",", -1)
    counts_ok = F.forall(F.slice(f, 1, 4), lambda x: x.rlike("^[0-9]*$"))
    is_data = ((F.col("line_no") > F.col("header_no")) & (F.size(f) == 5) & counts_ok
               & (F.get(f, 4) != ""))
    return with_header.withColumn("__f", f).withColumn("is_data", F.coalesce(is_data, F.lit(False)))


def color_log_scan(spark: SparkSession, root: str, folder: str = "/colors/") -> DataFrame:
    """Typed rows under the header line; comments, log lines and blanks are skipped."""
    lines = _color_lines(spark, root, folder).where("is_data")
    return lines.select("path", "line_no",
                        *[strict_int(F.get(F.col("__f"), i)).alias(n) for i, n in enumerate(COLOR_FIELDS)],
                        F.get(F.col("__f"), 4).alias("animal"))


def color_log_skipped(spark: SparkSession, root: str, folder: str = "/colors/") -> DataFrame:
    """Lines skipped per file (everything that is not a data line)."""
    return _color_lines(spark, root, folder).groupBy("path").agg(
        F.count_if(~F.col("is_data")).alias("n_skipped"), F.count_if(F.col("is_data")).alias("n_rows"))


# The ten tables of the course domains.
COURSE_TABLES = ("applicants", "pulse_lines", "case_reports", "passengers", "reviews", "books", "digit_images",
                 "car_listings", "tobacco_tests", "file_lines")


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and top-level column counts of every table (row counts come from the
    Parquet footers)."""
    parts = []
    for t in COURSE_TABLES:
        df = read_table(spark, root, t)
        parts.append(df.groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("n_rows"),
                                                 F.lit(len(df.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIGIT_LINE_SCAN_SQL = """SELECT path, line_no,
 TRY_CAST(regexp_extract_all(line, '[0-9]+')[1] AS BIGINT) AS a,
 TRY_CAST(regexp_extract_all(line, '[0-9]+')[2] AS BIGINT) AS b,
 TRY_CAST(regexp_extract_all(line, '[0-9]+')[3] AS BIGINT) AS c
FROM file_lines WHERE contains(path, '/digits/') AND line <> ''"""

COLOR_LOG_SCAN_SQL = """WITH l AS (SELECT * FROM file_lines WHERE contains(path, '/colors/')),
h AS (SELECT path, min(line_no) AS header_no FROM l WHERE line = 'white,red,blue,green,animal' GROUP BY path),
s AS (SELECT l.path, l.line_no, string_split(l.line, ',') AS f FROM l JOIN h ON l.path = h.path
      WHERE l.line_no > h.header_no)
SELECT path, line_no, TRY_CAST(nullif(f[1], '') AS INTEGER) AS white, TRY_CAST(nullif(f[2], '') AS INTEGER) AS red,
 TRY_CAST(nullif(f[3], '') AS INTEGER) AS blue, TRY_CAST(nullif(f[4], '') AS INTEGER) AS green, f[5] AS animal
FROM s WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]*') AND regexp_full_match(f[2], '[0-9]*')
 AND regexp_full_match(f[3], '[0-9]*') AND regexp_full_match(f[4], '[0-9]*') AND f[5] <> ''"""

TABLE_SHAPES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS n_columns FROM {t}" for t in COURSE_TABLES)


def color_log_skip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per colour file: lines skipped (comments, log lines, blanks, malformed rows,
    everything up to the header) and data rows kept."""
    return color_log_skipped(spark, root)

COLOR_LOG_SKIP_COUNTS_SQL = """WITH l AS (SELECT * FROM file_lines WHERE contains(path, '/colors/')),
h AS (SELECT path, min(line_no) AS header_no FROM l WHERE line = 'white,red,blue,green,animal' GROUP BY path),
s AS (SELECT l.path, coalesce(l.line_no > h.header_no AND len(string_split(l.line, ',')) = 5
        AND regexp_full_match(string_split(l.line, ',')[1], '[0-9]*') AND regexp_full_match(string_split(l.line, ',')[2], '[0-9]*')
        AND regexp_full_match(string_split(l.line, ',')[3], '[0-9]*') AND regexp_full_match(string_split(l.line, ',')[4], '[0-9]*')
        AND string_split(l.line, ',')[5] <> '', false) AS is_data
      FROM l LEFT JOIN h ON l.path = h.path)
SELECT path, count(*) FILTER (WHERE NOT is_data) AS n_skipped, count(*) FILTER (WHERE is_data) AS n_rows FROM s GROUP BY path"""
