"""Stream case reports into an upserted table holding the latest report per
(report_date, country_region, province).

The table is partitioned by report month. Each micro-batch is reduced to its
best row per key and merged, by the same associative reduce, with the current
rows of only the months it touches; those months are then replaced in place
(dynamic partition overwrite), so a batch of late rows rewrites a few months,
not the table. Arrival order and lateness never change the final state, and no
late row is dropped.

Restarts: the merged months of batch ``n`` are first written complete to
``staging/batch=n``; only then are the table's partitions replaced. A replayed
batch reuses a complete staging folder, or recomputes it from a table the batch
has not touched yet, so every input row takes effect exactly once. Rows whose
date does not parse go to ``quarantine/batch=n``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.cases import keyed_reports, latest_per_key
from tessera.session import path_exists

MONTH = "report_month"
COLUMNS = ["report_date", "country_region", "province", "confirmed", "recovered", "deaths", "loaded_at"]


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_upserted(spark: SparkSession, table: str) -> DataFrame | None:
    """The upserted table without its partition column, or None before the first batch."""
    if not path_exists(spark, table):
        return None
    return spark.read.parquet(table).select(*COLUMNS)


def distinct_versions(reports: DataFrame) -> DataFrame:
    """Every different version of the reports, for a table that keeps their history."""
    return reports.select(*COLUMNS).distinct()


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str,
                reduce: Callable[[DataFrame], DataFrame] = latest_per_key) -> None:
    table, staging = f"{work}/table", f"{work}/staging/batch={batch_id}"
    keyed = keyed_reports(batch)
    bad = batch.withColumn("__date", F.try_to_date(F.col("report_date"), "M/d/yyyy")).where(
        F.col("__date").isNull()).drop("__date")
    bad.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
    wrote = False
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        fresh = keyed.where(F.col("report_date").isNotNull()).select(*COLUMNS)
        months = [r[0] for r in fresh.select(F.date_format("report_date", "yyyy-MM")).distinct().collect()]
        if not months:
            return
        if path_exists(spark, table):
            current = spark.read.parquet(table).where(F.col(MONTH).isin(months)).select(*COLUMNS)
            fresh = current.unionByName(fresh)
        merged = reduce(fresh).withColumn(MONTH, F.date_format("report_date", "yyyy-MM"))
        merged.write.mode("overwrite").parquet(staging)
        wrote = True
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table)
    if wrote:
        _delete(spark, staging)


def run_case_upsert(spark: SparkSession, source_dir: str, work: str, schema,
                    max_files_per_trigger: int | None = None,
                    reduce: Callable[[DataFrame], DataFrame] = latest_per_key) -> DataFrame | None:
    """Process every file now in ``source_dir`` (and nothing twice across restarts),
    then return the upserted table. ``work`` holds the table, the stream checkpoint,
    staging and quarantine folders. ``reduce`` says which rows the table keeps; applied
    to its own results and new rows it must give what it gives for all rows at once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, work, reduce))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, f"{work}/table")
