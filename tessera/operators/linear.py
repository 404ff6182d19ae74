"""Least squares from distributed sufficient statistics.

The cross products X'X, X'y and y'y are summed in each task and then by Spark, so
only a p x p system reaches the driver, whatever the row count."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class NormalEquations:
    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    def solve(self) -> np.ndarray:
        """Minimum-norm least-squares coefficients (unique predictions even when
        columns are collinear)."""
        return np.linalg.pinv(self.xtx, rcond=1e-12, hermitian=True) @ self.xty


def grouped_cross_products(df: DataFrame, group: Column, columns: Sequence[Column]) -> dict[int, np.ndarray]:
    """Per group number the summed products of every two columns, a column of ones standing first (no nulls).

    Each task multiplies its rows as matrices and hands on one matrix per group; Spark adds these up. Groups must be few."""
    width = len(columns) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, *values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = np.column_stack([np.ones(batch.num_rows), *values])
            for g in np.unique(groups).tolist():
                part = rows[groups == g]
                totals[g] = totals.get(g, 0.0) + part.T @ part
        for g, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, g)), pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["group", "cell", "value"])

    values = df.select(group.cast("long").alias("group"), *[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    sums = values.mapInArrow(multiply, "group long, cell long, value double").groupBy("group", "cell").agg(F.sum("value").alias("value"))
    found: dict[int, np.ndarray] = {}
    for r in sums.collect():
        found.setdefault(r["group"], np.zeros(width * width))[r["cell"]] = r["value"]
    return {g: total.reshape(width, width) for g, total in found.items()}


def cross_products(df: DataFrame, columns: Sequence[Column]) -> tuple[int, np.ndarray]:
    """The number of rows and the matrix of summed products of every two columns (no nulls)."""
    total = grouped_cross_products(df, F.lit(0), columns).get(0, np.zeros((len(columns) + 1,) * 2))
    return int(round(total[0, 0])), total[1:, 1:]


def normal_equations(df: DataFrame, features: Sequence[Column], y: Column) -> NormalEquations:
    """Sum the cross products of ``features`` (an intercept column included when
    wanted) and ``y`` over all rows."""
    n, products = cross_products(df, [*features, y])
    return NormalEquations(n=n, xtx=products[:-1, :-1], xty=products[:-1, -1], yty=float(products[-1, -1]))


def subset_fits(correlations: np.ndarray, target: float) -> list[tuple[tuple[int, ...], float | None]]:
    """R squared of the least-squares fit with an intercept on every non-empty subset of the features.

    ``correlations`` holds the features' correlations with each other and, last, with the target; a constant
    column has zeros. ``target`` is the target's deviation: without any, R squared is null. Redundant features
    neither break a fit nor change it."""
    p, fits = len(correlations) - 1, []
    for size in range(1, p + 1):
        for chosen in itertools.combinations(range(p), size):
            own, with_y = correlations[np.ix_(chosen, chosen)], correlations[list(chosen), p]
            r2 = float(with_y @ np.linalg.pinv(own, rcond=1e-10, hermitian=True) @ with_y)
            fits.append((chosen, min(max(r2, 0.0), 1.0) if target > 0 else None))
    return fits


def linear_prediction(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    out = None
    for b, f in zip(coefficients, features):
        term = F.lit(float(b)) * f
        out = term if out is None else out + term
    return out
