"""A catalogue of the columns of all tables, built from their schemas."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

TABLES = ("applicants", "pulse_lines", "case_reports", "passengers", "reviews", "books", "digit_images", "car_listings",
          "tobacco_tests", "file_lines")
# Sketches of 2**14 cells: exact for a few hundred values, then off by about 0.6%.
SKETCH_BITS = 14


def kind_of(stored: T.DataType) -> str:
    """quantitative for numbers, qualitative for text, other for everything else."""
    if isinstance(stored, T.NumericType):
        return "quantitative"
    return "qualitative" if isinstance(stored, T.StringType) else "other"


def columns_of_kind(df: DataFrame, kind: str) -> DataFrame:
    """Only the columns of one kind, in their order."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema if kind_of(f.dataType) == kind])


def _summary(field: T.StructField) -> Column:
    """One struct of figures about a column; all columns are summed up in the same pass."""
    value, kind = F.col(f"`{field.name}`"), kind_of(field.dataType)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(~F.isnan(value), value)
    number = value.cast("double") if kind == "quantitative" else F.lit(None).cast("double")
    # A hash of all that a value holds counts arrays and nested values too.
    sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
    return F.struct(F.lit(field.name).alias("column_name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(value.isNull()).alias("n_null"), F.hll_sketch_estimate(sketch).alias("n_distinct"),
                    F.min(number).alias("min_value"), F.max(number).alias("max_value"))


def catalogue(df: DataFrame, name: str) -> DataFrame:
    """One row per column: kind, rows, nulls, distinct values (within 5%) and range."""
    figures = df.agg(F.array(*[_summary(field) for field in df.schema]).alias("columns"))
    return figures.select(F.lit(name).alias("table_name"), F.inline("columns"))


def variable_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every table: quantitative or qualitative, missing and distinct values, and range."""
    return functools.reduce(DataFrame.unionByName, [catalogue(read_table(spark, root, t), t) for t in TABLES])
