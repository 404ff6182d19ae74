"""Joining per-group results back to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-group table that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 100_000


def join_group_table(rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "left",
                     row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a per-group table (one row per key) back to the rows.

    At most ``row_limit + 1`` group rows are fetched first. When the table fits,
    those fetched rows are broadcast as a local table, so the aggregate is not
    recomputed and a group holding a large share of the rows never concentrates in
    one reducer. Beyond the limit a shuffle join runs, and adaptive execution
    splits skewed partitions. Keys match null-safely, so a null key finds the null
    group.
    """
    spark = rows.sparkSession
    renamed = groups.select(*[F.col(k).alias(f"__k_{k}") for k in on],
                            *[F.col(c) for c in groups.columns if c not in on])
    fetched = renamed.limit(row_limit + 1).collect()
    if len(fetched) <= row_limit:
        side = F.broadcast(spark.createDataFrame(fetched, renamed.schema))
    else:
        side = renamed
    cond = None
    for k in on:
        c = rows[k].eqNullSafe(side[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(side, cond, how).drop(*[f"__k_{k}" for k in on])


def join_stored_table(rows: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "inner",
                      row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a table read from storage (cheap to count, cheap to re-read) to the rows:
    broadcast when its counted size is within ``row_limit``, otherwise shuffled."""
    side = F.broadcast(stored) if stored.count() <= row_limit else stored
    return rows.join(side, list(on), how)
