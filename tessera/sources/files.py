"""Readers for delimited files and folders of text documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
                   missing: Sequence[str] = ("",), sep: str = ",") -> DataFrame:
    """CSV files with or without a header. ``missing`` lists the texts that mean a
    missing value (for example "" and "NA"); with a schema they apply before the
    typed conversion, so "NA" in a numeric column becomes null instead of failing.
    Without a schema, columns are read as text."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("multiLine", "true") \
        .option("escape", '"')
    if schema is None:
        raw = reader.csv(path)
        return raw.select(*[F.when(~F.col(c).isin(list(missing)), F.col(c)).alias(c) for c in raw.columns])
    target = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    text_schema = StructType([f.__class__(f.name, StringType(), True) for f in target.fields])
    raw = reader.schema(text_schema).csv(path)
    return raw.select(*[
        F.when(~F.col(f.name).isin(list(missing)), F.col(f.name)).try_cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def read_corpus(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """One row per text file matching ``pattern``: ``fileid`` (the path below
    ``root`` when given), ``category`` (the name of the file's folder) and the whole
    ``text``. Files are read in parallel, one file per row."""
    df = spark.read.text(pattern, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                                         F.col("value").alias("text"))
    path = F.regexp_replace("path", "^file:", "")
    fileid = path if root is None else F.regexp_replace(path, "^" + root.rstrip("/").replace(".", r"\.") + "/", "")
    category = F.element_at(F.split(path, "/"), -2)
    return df.select(fileid.alias("fileid"), category.alias("category"), "text")
