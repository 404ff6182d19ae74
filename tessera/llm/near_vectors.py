"""Near-duplicate embeddings by randomised binary codes with correction factors.

Vectors are turned by a random rotation, and each keeps one bit per coordinate: its
sign. The stored correction factor says how well the code points along the vector.
With it, a code and a rotated vector give an unbiased estimate of their cosine, and
the error is bounded with a confidence that grows with ``width``. Only pairs whose
bound reaches the threshold are computed exactly.

Vectors are compared within their label. Equal vectors are one row with a number of
copies. A label of any size is cut into lots, every two lots meet in one task, and a
task returns link counts and one edge per linked vector, never pairs. Comparing all
lots of a label with each other grows with the square of its distinct vectors.

Vectors that are null, empty, zero or hold null or non-finite numbers, and those
without a label, link with nothing and are kept. An empty table gives an empty result.
"""

from __future__ import annotations

import copy

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.vectors import deal_to_lots, matrix, usable
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

LOT = 2048


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, width]).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


class Codes:
    """Unit vectors, rotated, with their sign codes and correction factors."""

    def __init__(self, vectors: np.ndarray):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        self.turned = (self.unit @ rotation(vectors.shape[1])).astype(np.float32)
        self.bits = np.packbits(self.turned > 0, axis=1)
        self.factor = np.abs(self.turned).sum(axis=1) / np.sqrt(vectors.shape[1])

    def pick(self, at: np.ndarray) -> Codes:
        """The codes of the vectors at the given places."""
        part = copy.copy(self)
        vars(part).update({name: value[at] for name, value in vars(self).items()})
        return part

    def signs(self) -> np.ndarray:
        width = self.unit.shape[1]
        return (np.unpackbits(self.bits, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))


def linked(a: Codes, b: Codes, threshold: float, width: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs with cosine >= ``threshold``, computed exactly where the estimate can't rule them out."""
    dims = a.unit.shape[1]
    rows, columns = [], []
    error = width * np.sqrt(np.maximum(1 - b.factor ** 2, 0)) / b.factor / np.sqrt(max(dims - 1, 1)) + 1e-5
    signs = b.signs().T
    for at in range(0, len(a.unit), 256):
        estimate = (a.turned[at:at + 256] @ signs) / b.factor
        i, j = np.nonzero(estimate >= threshold - error)
        for k in range(0, len(i), 1 << 16):
            left, right = i[k:k + (1 << 16)] + at, j[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", a.unit[left], b.unit[right]) >= threshold
            rows.append(left[near])
            columns.append(right[near])
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(columns or [np.zeros(0, int)])


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1, the smallest node reachable by the links (a, b)."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def link_vectors(vectors: DataFrame, threshold: float = 0.93, lot: int = LOT) -> DataFrame:
    """Links of vectors (id, label, v): id, n_links, component_id (smallest id reachable), kept."""
    checkpoint_root(vectors.sparkSession)
    valid = usable("v") & F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
    able = vectors.where(valid).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    distinct = able.groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    dealt = deal_to_lots(distinct, "label", "id", lot)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))).select(
        "label", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"), "lot", "id", "copies", "v")

    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        codes = Codes(matrix(rows["v"]))
        if key[1] == key[2]:
            a, b = linked(codes, codes, threshold)
            a, b = a[a < b], b[a < b]
        else:
            first, second = (np.flatnonzero(rows["lot"].to_numpy() == k) for k in key[1:])
            a, b = linked(codes.pick(first), codes.pick(second), threshold)
            a, b = first[a], second[b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = smallest_reachable(len(ids), a, b)
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    found = met.groupBy("label", "low", "high").applyInPandas(compare, "id long, links long, root long").checkpoint()
    classes = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id"))
    out = able.select("id", "label", "v").join(classes, ["label", "v"]).select("id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(valid, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with equal label and cosine of 0.93 or more."""
    stored = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    return link_vectors(stored).withColumnRenamed("id", "vec_id")
