"""Whiten embeddings: turn them so that their leading components are uncorrelated and equally wide.

Entries become whole numbers, 64 steps to a unit, so that their sums and products are
exact in any order and a rerun gives the same result. Each task multiplies its vectors,
centred on the whole number nearest the mean, and only matrices of dimension by dimension
are added up; the rest of the mean is taken off afterwards. Four passes read the table,
and it is never shuffled.

The driver finds the components of the covariance. Eigenvectors in single precision are
a cheap start. Each step of Ogita and Aishima's refinement, a few matrix products in
extended precision, doubles their correct digits. Where eigenvalues lie too close
together for that, the small matrix of their group is solved by itself first.

Vectors that are null or hold null or non-finite numbers are left out. Shorter vectors
count as filled up with zeros. Entries beyond 2**34 count as 2**34. Directions without
any variance have no component. Repeated rows count each. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 32
LARGEST = 2.0 ** 40
BATCH = 4096


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """floor(STEPS * entry) of lists of doubles, as rows of whole numbers filled up to ``width``."""
    values = np.floor(np.clip(vectors.flatten().to_numpy(zero_copy_only=False) * STEPS, -LARGEST, LARGEST)).astype(np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def sum_cells(vectors: DataFrame, width: int, cells: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of an array that ``cells`` makes from a block of them, added up by task and then by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = cells(whole_numbers(batch.column("v").slice(at, BATCH), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(float))], ["cell", "value"])

    sums = vectors.select("v").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("cell")["value"].to_numpy()


def refine(matrix: np.ndarray, vectors: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix in extended precision, from approximate vectors."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, one = np.sqrt((a * a).sum()), np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        rest, turned = one - x.T @ x, x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(rest))
        off = turned - np.diag(np.diag(turned))
        bound = 2 * (np.sqrt((off * off).sum()) + size * np.sqrt((rest * rest).sum()))
        gap = values[None] - values[:, None]
        close = np.abs(gap) <= bound
        change = np.where(close, rest / 2, (turned + values[None] * rest) / np.where(close, 1, gap))
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        groups = np.split(order, np.flatnonzero(values[order][:-1] - values[order][1:] > bound) + 1)
        for group in (g for g in groups if len(g) > 1):
            # Taking off the common value first leaves the small differences their digits.
            own = x[:, group]
            inner = own.T @ (a - values[group].mean() * one) @ own
            x[:, group] = own @ np.linalg.eigh(inner.astype(float))[1].astype(np.longdouble)
        if np.abs(change).max() < 1e-17 or bound <= 1e-18 * size:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


class Whitening:
    """Sums, mean and leading components of a table of vectors."""

    def __init__(self, vectors: DataFrame, components: int):
        self.width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
        sums = sum_cells(vectors, self.width, lambda x: np.append(x.sum(axis=0), len(x)))
        self.n = int(sums[-1]) if len(sums) else 0
        self.sums = [int(s) for s in sums[:-1]]
        self.centre = np.array([round(s / max(self.n, 1)) for s in self.sums], np.int64)
        self.rest = np.array([(s - self.n * int(c)) / max(self.n, 1) for s, c in zip(self.sums, self.centre)])
        self.scaled, self.explained = np.zeros((self.width, 0)), np.zeros(0)
        if self.n and self.width:
            self.fit(vectors, components)

    def fit(self, vectors: DataFrame, components: int) -> None:
        centre = self.centre

        def products(x: np.ndarray) -> np.ndarray:
            centred = (x - centre).astype(float)
            return centred.T @ centred

        rest = self.rest.astype(np.longdouble)
        covariance = sum_cells(vectors, self.width, products).reshape(self.width, self.width).astype(np.longdouble) / self.n - np.outer(rest, rest)
        values, turned = refine(covariance, np.linalg.eigh(covariance.astype(np.float32))[1])
        total = np.trace(covariance)
        some = np.flatnonzero(values[:components] > 1e-12 * total)
        self.scaled = (turned[:, some] / np.sqrt(values[some])).astype(float)
        self.explained = (values[some] / total).astype(float)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of whole-number vectors."""
        return ((x - self.centre) - self.rest) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * entry - sum)**2."""
        apart = [self.n * int(c) - s for c, s in zip(self.centre, self.sums)]
        near = x - self.centre
        if self.n * (int(np.abs(near).max(initial=0)) + 1) < 1 << 31 - self.width.bit_length() // 2:
            return ((self.n * near + np.array(apart, np.int64)) ** 2).sum(axis=1).tolist()
        return ((self.n * near.astype(object) + np.array(apart, object)) ** 2).sum(axis=1).tolist()

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the covariance of the whitened vectors, as measured, and the identity."""
        k = self.scaled.shape[1]
        if not k:
            return 0.0
        measured = sum_cells(vectors, self.width, lambda x: (lambda w: w.T @ w)(self.apply(x))).reshape(k, k) / self.n
        return float(np.abs(measured - np.eye(k)).max())


def whiten(table: DataFrame, vector: str, components: int = COMPONENTS) -> DataFrame:
    """The rows with a usable vector, less that vector, with ``n`` (rows used), ``deviation`` (a decimal), ``whitened`` and
    ``explained`` (arrays by component) and ``identity_error``. These replace columns of the same names."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = table.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    others = [c for c in table.columns if c not in (vector, "n", "deviation", "whitened", "explained", "identity_error")]
    rows = usable.select(F.struct(*others).alias("row"), F.col(vector).cast("array<double>").alias("v"))
    model = Whitening(rows, components)
    error = model.identity_error(rows)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                x = whole_numbers(part.column("v"), model.width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array([str(d) for d in model.deviations(x)], pa.string()),
                     pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(apply, f"row {row}, deviation string, whitened array<double>").select(
        "row.*", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each."""
    rows = whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    parts = rows.select("*", F.posexplode("whitened").alias("place", "part"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                        F.col("part").alias("whitened"), F.col("explained")[F.col("place")].alias("explained"), "identity_error")
