"""Columns and matrices of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.combine import join_group_table


def usable(vector: str) -> Column:
    """Whether a vector is not null and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    rows = [np.asarray(v, float) for v in vectors]
    width = max(map(len, rows), default=0)
    if any(len(v) < width for v in rows):
        rows = [np.pad(v, (0, width - len(v))) for v in rows]
    return np.stack(rows) if rows else np.zeros((0, width))


def deal_to_lots(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Add ``lots``, the number of lots of about ``size`` rows a group needs, and each row's ``lot``.

    Lots depend on the key alone, and a group of any size is spread over many.
    """
    counts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias("lots"))
    return join_group_table(rows, counts, [group]).withColumn("lot", F.pmod(F.xxhash64(key), F.col("lots")).cast("int"))
