"""Exact search for the largest inner products, with vectors grouped by length.

An inner product is at most the product of two lengths. Vectors are therefore put
into buckets of similar length, cut into lots of bounded size. One lot of the longest
vectors gives every query a first bound: its k-th best score there. In each other lot
the bound, divided by the query's length and the lot's largest, is the cosine a vector
must reach. If none can, the lot is skipped. If the cosine is high, one coordinate of
the query tells which vectors can reach it; otherwise only vectors that are long enough
are tried. What remains is verified by its product.

Queries and vectors meet lot by lot, so no task holds either side whole. Vectors that
are null, empty or hold null or non-finite numbers take no part. Shorter vectors
count as filled up with zeros. Scores are exact below 2**53. Rows repeated under one
id are separate candidates; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import deal_to_lots, matrix, usable
from tessera.sources.tables import read_table

LOT = 4096
STEEP = 0.7  # from this local cosine on, a coordinate prunes better than length


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= bound)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


class Lot:
    """Vectors of similar length, longest first, with what pruning needs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in order of the unit vectors' coordinate, and the coordinates."""
        if axis not in self.sorted:
            unit = self.vectors[:, axis] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(unit)
            self.sorted[axis] = order, unit[order]
        return self.sorted[axis]

    def candidates(self, query: np.ndarray, bound: float) -> np.ndarray:
        """Places of all vectors whose product with the query can reach ``bound``."""
        length = np.linalg.norm(query)
        if bound <= 0 or not len(self.ids):
            return np.arange(len(self.ids))
        if length == 0:
            return np.arange(0)
        cosine = bound / length / max(self.lengths[0], 1e-300) - 1e-9
        if cosine > 1:
            return np.arange(0)
        long_enough = np.searchsorted(-self.lengths, -bound / length * (1 - 1e-9), side="right")
        if cosine < STEEP:
            return np.arange(long_enough)
        axis = int(np.argmax(np.abs(query)))
        angle, apart = np.arccos(np.clip(query[axis] / length, -1, 1)), np.arccos(cosine)
        order, unit = self.by_coordinate(axis)
        low = np.searchsorted(unit, np.cos(min(np.pi, angle + apart)) - 1e-9, side="left")
        high = np.searchsorted(unit, np.cos(max(0.0, angle - apart)) + 1e-9, side="right")
        near = order[low:high]
        return near[near < long_enough]

    def search(self, query_id: int, query: np.ndarray, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own that reach ``bound``."""
        at = self.candidates(query, bound)
        at = at[self.ids[at] != query_id]
        scores = self.vectors[at] @ query
        at, scores = at[scores >= bound], scores[scores >= bound]
        top = best(scores, self.ids[at], k)
        return self.ids[at[top]], scores[top]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, lot: int = LOT) -> DataFrame:
    """The k highest inner products of each query (id, v) with all vectors (id, v) but its own:
    query_id, rank, vec_id, score."""
    valid = vectors.where(usable("v")).withColumn("squares", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    bucket = F.coalesce(F.ceil(F.log2("squares") * 2).cast("int"), F.lit(-1 << 20))
    dealt = deal_to_lots(valid.withColumn("bucket", bucket), "bucket", "id", lot)
    seed = dealt.orderBy(F.desc("bucket"), F.desc("squares"), "id").limit(lot).select("id", "v").toPandas()
    first = Lot(seed["id"].to_numpy(np.int64), matrix(seed["v"]))

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            width = first.vectors.shape[1]
            found = [first.search(i, np.pad(np.asarray(v, float), (0, max(0, width - len(v))))[:width], -np.inf, k)[1]
                     if len(v) <= width else [] for i, v in zip(rows["id"], rows["v"])]
            yield rows.assign(bound=[s[-1] if len(s) == k else -np.inf for s in found])

    def search(key, lot_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(lot_rows) and len(query_rows):
            both = matrix(pd.concat([lot_rows["v"], query_rows["v"]]))
            here = Lot(lot_rows["id"].to_numpy(np.int64), both[:len(lot_rows)])
            for i, v, bound in zip(query_rows["id"], both[len(lot_rows):], query_rows["bound"]):
                ids, scores = here.search(i, v, bound, k)
                out.append(pd.DataFrame({"query_id": i, "vec_id": ids, "score": np.clip(scores, -2.0**63, 2.0**63 - 1024).astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(np.int64)

    # One row per length class: the number of classes is bounded by the range of a double.
    classes = dealt.groupBy("bucket").agg(F.max("lots").alias("lots"), F.sqrt(F.max("squares")).alias("longest")).collect()
    n_blocks = max(1, -(-queries.count() // lot))
    if not classes:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # A query goes to every lot of the classes that can reach its bound, and a lot to every block of queries.
    reach = F.array(*[F.struct(*[F.lit(c[n]).alias(n) for n in ("bucket", "lots", "longest")]) for c in classes])
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    asked = (
        queries.where(usable("v")).select("id", "v").mapInPandas(bounds, "id long, v array<double>, bound double")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .withColumn("class", F.explode(reach))
        .where((F.col("bound") <= 0) | (length * F.col("class.longest") * (1 + 1e-9) >= F.col("bound")))
        .select("id", "v", "bound", "block", "class.bucket", F.explode(F.sequence(F.lit(0), F.col("class.lots") - 1)).alias("lot"))
    )
    sent = dealt.select("bucket", "lot", "id", "v", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    found = sent.groupBy("bucket", "lot", "block").cogroup(asked.groupBy("bucket", "lot", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products, over components rounded down to 64ths, of every twentieth embedding with all others."""
    stored = read_table(spark, root, "embeddings")
    scaled = stored.where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("v"))
    return top_products(scaled.where(F.col("id") % 20 == 0), scaled)
