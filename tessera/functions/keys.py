"""Repeatable pseudo-random numbers derived from a seed and a row key.

``rand()`` and ``randomSplit`` depend on how rows are partitioned; a hash of
(seed, key) does not, so splits and samples repeat on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_uniform(key: Column | str, seed: int) -> Column:
    """A value in [0, 1) fixed by ``seed`` and ``key``: the first 32 bits of
    md5('<seed>:<key>') divided by 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def key_uniform_sql(key_sql: str, seed: int) -> str:
    """The same number written as DuckDB SQL, for cross-checks."""
    return (
        f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / 4294967296.0)"
    )


def split_label(key: Column | str, seed: int, test_fraction: float) -> Column:
    """'test' for about ``test_fraction`` of keys, 'train' for the rest."""
    return F.when(key_uniform(key, seed) < F.lit(test_fraction), F.lit("test")).otherwise(
        F.lit("train")
    )
