"""Incremental refresh of the scored admissions table.

Newly arrived applicant records are compared with the stored table by a
fingerprint of their input columns; only new or changed records are filled and
scored. Gaps are filled with the column means stored when the table was first
built, so a record's scores change only when the record does; rebuild the table
to refit the means.

The table is partitioned into blocks of consecutive record numbers. A refresh
reads only the blocks its arrivals fall in, stages the merged rows of the
blocks that change under ``staging/<refresh_id>``, and then replaces just those
blocks (dynamic partition overwrite). Running the same refresh id again after a
failure reuses a complete staging folder, so the table ends as if the refresh
had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import ENTRANCE_COLUMNS, MARK_COLUMNS
from tessera.operators.clean import column_means
from tessera.plans.admissions import fill_applicant_gaps, score_applicants
from tessera.session import path_exists

FILL_COLUMNS = list(MARK_COLUMNS + ENTRANCE_COLUMNS)
BLOCK = "stt_block"
# Record numbers per stored block.
BLOCK_SIZE = 100_000


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """One row per record, with its fingerprint ``row_hash``. Of several versions of a record, the one with
    the most filled values stays; between equally filled ones the fingerprint decides, so that reruns agree."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in arrivals.columns), F.lit(0))
    rows = arrivals.withColumn("row_hash", F.xxhash64(*arrivals.columns))
    return rows.groupBy("stt").agg(F.max_by(F.struct(*rows.columns), F.struct(filled, "row_hash")).alias("row")).select("row.*")


def refresh_scored_table(spark: SparkSession, arrivals: DataFrame, table: str, refresh_id: str) -> DataFrame:
    """Merge ``arrivals`` (applicant records) into the scored table at ``table`` and
    return the table. ``refresh_id`` names this batch of arrivals; a batch that was
    merged before changes nothing, so it can't undo what later ones did. An interrupted
    batch is to be run again before the next one."""
    data, staging, means_path = f"{table}/data", f"{table}/staging/{refresh_id}", f"{table}/fill_means"
    finished = f"{table}/finished/{refresh_id}"
    if path_exists(spark, f"{finished}/_SUCCESS"):
        return spark.read.parquet(data)
    arrivals = latest_versions(arrivals).withColumn(BLOCK, F.floor(F.col("stt") / F.lit(BLOCK_SIZE)).cast("long"))
    if not path_exists(spark, f"{means_path}/_SUCCESS"):
        means = column_means(arrivals, FILL_COLUMNS)
        spark.createDataFrame([(c, means[c]) for c in FILL_COLUMNS], "column_name string, mean double") \
            .write.mode("overwrite").parquet(means_path)
    means = {r["column_name"]: r["mean"] for r in spark.read.parquet(means_path).collect()}
    wrote = False
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        if path_exists(spark, data):
            blocks = [r[0] for r in arrivals.select(BLOCK).distinct().collect()]
            current = spark.read.parquet(data).where(F.col(BLOCK).isin(blocks))
            changed = arrivals.join(current.select("stt", "row_hash"), ["stt", "row_hash"], "left_anti")
            touched = [r[0] for r in changed.select(BLOCK).distinct().collect()]
            if not touched:
                return spark.read.parquet(data)
            rescored = score_applicants(fill_applicant_gaps(changed, means))
            kept = current.where(F.col(BLOCK).isin(touched)).join(changed.select("stt"), "stt", "left_anti")
            merged = kept.unionByName(rescored.select(*kept.columns))
        else:
            merged = score_applicants(fill_applicant_gaps(arrivals, means))
        merged.write.mode("overwrite").parquet(staging)
        wrote = True
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(data)
    spark.range(1).write.mode("overwrite").parquet(finished)
    if wrote:
        _delete(spark, staging)
    return spark.read.parquet(data)
