"""Matrix and vector operations on array columns, one small matrix per row.

Everything is written with Spark's higher-order array functions so it runs in
the JVM next to the scan, with no Python workers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_scalar(m: Column, c: int | float) -> Column:
    return F.transform(m, lambda row: F.transform(row, lambda x: x + F.lit(c)))


def add_row_vector(m: Column, y: Sequence[int | float]) -> Column:
    vec = F.array(*[F.lit(v) for v in y])
    return F.transform(m, lambda row: F.zip_with(row, vec, lambda a, b: a + b))


def binarize(m: Column, t: int | float) -> Column:
    return F.transform(m, lambda row: F.transform(row, lambda x: F.when(x >= F.lit(t), 1).otherwise(0)))


def any_cell(m: Column, pred) -> Column:
    return F.exists(m, lambda row: F.exists(row, pred))


def all_cells(m: Column, pred) -> Column:
    return F.forall(m, lambda row: F.forall(row, pred))


def crop(m: Column, row0: int, col0: int, n_rows: int, n_cols: int) -> Column:
    """Rows row0..row0+n_rows-1 and columns col0..col0+n_cols-1 (0-based)."""
    return F.transform(F.slice(m, row0 + 1, n_rows), lambda row: F.slice(row, col0 + 1, n_cols))


def row_sums(m: Column) -> Column:
    return F.transform(m, lambda row: F.aggregate(row, F.lit(0).cast("long"), lambda acc, x: acc + x))


def col_sums(m: Column) -> Column:
    n_cols = F.size(F.get(m, 0))
    return F.transform(F.sequence(F.lit(0), n_cols - 1),
                       lambda j: F.aggregate(m, F.lit(0).cast("long"), lambda acc, row: acc + F.get(row, j)))


def transpose(m: Column) -> Column:
    n_cols = F.size(F.get(m, 0))
    return F.transform(F.sequence(F.lit(0), n_cols - 1), lambda j: F.transform(m, lambda row: F.get(row, j)))


def dot(a: Column, b: Column, zero=0.0) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(zero), lambda acc, v: acc + v)


def gram(m: Column) -> Column:
    """m times its transpose: entry (i, k) is the dot product of rows i and k."""
    return F.transform(m, lambda ri: F.transform(
        m, lambda rk: F.aggregate(F.zip_with(ri, rk, lambda a, b: a.cast("long") * b), F.lit(0).cast("long"),
                                  lambda acc, v: acc + v)))


def reshape(flat: Column, n_cols: int) -> Column:
    """Row-major reshape of a flat array into rows of ``n_cols``."""
    n_rows = F.size(flat) / F.lit(n_cols)
    return F.transform(F.sequence(F.lit(0), n_rows.cast("int") - 1),
                       lambda i: F.slice(flat, i * F.lit(n_cols) + 1, n_cols))
