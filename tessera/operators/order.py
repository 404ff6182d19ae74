"""Ordering: positions, top-k per group, head and tail, position slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """Number rows 0..N-1 in ``order`` without moving them into one partition.

    Rows are range-partitioned, sorted on the order keys and checkpointed to the
    shared checkpoint folder, so every later pass (and any retry after a lost
    executor) reads the same partitions in the same order; range boundaries come
    from a sample and would not repeat across recomputations. A first pass counts
    the rows of each partition (one number per partition reaches the driver); the
    running offsets go back into the plan as a literal map keyed by partition id,
    so the numbering pass needs no join. ``order`` must be a total order. Unless
    ``partitions`` is given, Spark's shuffle settings and the data's size set their number.
    """
    from tessera.session import checkpoint_root

    cols = _as_cols(order)
    checkpoint_root(df.sparkSession)
    ranged = (
        (df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols))
        .sortWithinPartitions(*cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["__pid"], r["c"]) for r in ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, running = [], 0
    for pid, c in counts:
        offsets += [F.lit(pid), F.lit(running)]
        running += c
    offset = F.element_at(F.create_map(*offsets), F.col("__pid")) if offsets else F.lit(0)
    first_id = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ranged.select(*[F.col(c) for c in df.columns], (offset.cast("long") + first_id).alias(name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    Written as row_number <= k so the optimizer inserts a partial group limit before
    the shuffle: each map task forwards at most k rows per group, so even a group
    holding a large share of the table reaches the final task as k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*_as_cols(order))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def head(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """First ``n`` rows in ``order``: a per-partition top-n, then a merge of n rows each."""
    return df.orderBy(*_as_cols(order)).limit(n)


def slice_by_position(df: DataFrame, order: Sequence[Column | str], start: int, stop: int,
                      name: str = "position") -> DataFrame:
    """Rows at positions start..stop-1 (0-based) in ``order``.

    Shallow slices take the first ``stop`` rows per partition and merge them;
    deep slices number all rows with :func:`row_index` instead, so no task ever
    holds more than its own partition.
    """
    if stop <= start:
        return row_index(df.limit(0), order, name)
    if stop <= 100_000:
        w = Window.orderBy(*_as_cols(order))
        first = df.orderBy(*_as_cols(order)).limit(stop)
        return first.withColumn(name, (F.row_number().over(w) - 1).cast("long")).where(F.col(name) >= start)
    return row_index(df, order, name).where((F.col(name) >= start) & (F.col(name) < stop))


def running_offset(df: DataFrame, group: Sequence[str], order: str, weight: Column | str,
                   name: str = "offset", block_size: int = 4096) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows of the same group with a smaller
    ``order`` (a non-negative integer, unique within the group).

    Rows are cut into blocks of ``block_size`` consecutive order values. Block
    totals are prefix-summed with a window over one row per block, and rows are
    prefix-summed within their block, so no window partition holds more than one
    block of rows or one group's block totals.
    """
    from tessera.operators.combine import join_group_table

    w = F.col(weight) if isinstance(weight, str) else weight
    d = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block_size)).cast("long")).withColumn("__w", w)
    d = d.repartition(*[F.col(g) for g in group], F.col("__blk"))
    totals = d.groupBy(*group, "__blk").agg(F.sum("__w").alias("__bw"))
    before_block = Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__boff", F.coalesce(F.sum("__bw").over(before_block), F.lit(0))).drop("__bw")
    before_row = Window.partitionBy(*group, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__roff", F.coalesce(F.sum("__w").over(before_row), F.lit(0)))
    out = join_group_table(d, offsets, list(group) + ["__blk"], "left")
    return out.withColumn(name, (F.col("__boff") + F.col("__roff")).cast("long")).drop(
        "__blk", "__w", "__boff", "__roff")


def exact_split(df: DataFrame, key: str, seed: int, fraction: float, name: str = "split") -> DataFrame:
    """Label exactly ceil(fraction * N) rows 'test' and the rest 'train': the rows
    whose seeded hash of ``key`` (unique) ranks lowest. The choice depends only on
    seed and keys, not on partitioning or row order."""
    import math

    from tessera.functions.keys import key_uniform

    n = df.count()
    n_test = math.ceil(fraction * n)
    ranked = row_index(df.withColumn("__u", key_uniform(key, seed)), ["__u", key], "__r")
    return ranked.withColumn(name, F.when(F.col("__r") < n_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "__u", "__r")
