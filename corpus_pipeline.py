"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents; the last
returns the packed pieces. Between stages, documents are written to shared storage
and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources
from tessera.llm.near_documents import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.private_data import mask_private_data
from tessera.llm.quality import clean_labels, judge_documents
from tessera.operators.combine import join_stored_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents judged clean: well written and not toxic."""
    used = ("doc_id", "text", "source", "lang")
    aside = {c: c if c in used else f"__{c}" for c in docs.columns}  # names that the verdict's columns can't take
    judged = judge_documents(docs.withColumnsRenamed(aside), clean_labels(read_table(spark, root, "labels")))
    return judged.where("kept").select([F.col(own).alias(c) for c, own in aside.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; of repeated rows, one."""
    # Rows are told by id and text: those without an id take part, and different texts under one id are judged apart.
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(key.alias("row"), "doc_id", "text")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    stay = groups.join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    surplus = groups.join(stay, "row", "left_anti").select(F.col("row").alias("__row")).distinct().checkpoint()
    # Up to about a million rows to drop go to every task, which spares the texts a shuffle.
    kept = join_stored_table(docs.withColumn("__row", key), surplus, ["__row"], "left_anti", row_limit=1 << 20)
    repeated = groups.groupBy(F.col("row").alias("__row")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__row")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(repeated, "__row", "left_anti").unionByName(once).select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return mask_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix takes them, which may be twice or not at all."""
    # Rows are told by id and text, so that those without an id take part.
    key = F.xxhash64("doc_id", "text", "source")
    copies = mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("copies > 0").groupBy(
        F.col("doc_id").alias("__row")).agg(F.max("copies").alias("__copies"))
    return docs.withColumn("__row", key).join(copies, "__row").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of tokenised documents with their token ids and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
