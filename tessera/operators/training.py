"""Data-parallel training of a small network on Spark.

Training rows are hash-partitioned into a fixed number of shards, a number that
depends only on the row count, so runs repeat on any cluster. Each epoch the
current weights and optimizer state travel to every shard as part of the task
closure (a few thousand numbers); each shard runs mini-batches over its rows in
a fixed order and returns its weights, optimizer state and loss sums; the epoch's
model is their row-weighted average (parameter averaging in the manner of
Zinkevich et al., 2010). Only shard results, bounded by shards x parameters,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform
from tessera.operators.network import Architecture, Optimizer

SHARD_SCHEMA = "shard int, n long, batches long, loss_sum double, params array<double>, state array<double>"


@dataclass
class TrainingResult:
    params: np.ndarray
    history: list[dict]


def shard_count(n_rows: int, min_rows_per_shard: int) -> int:
    """Shards grow with the data; each keeps at least ``min_rows_per_shard`` rows so
    its local optimisation makes real progress within an epoch."""
    return int(max(1, n_rows // max(1, min_rows_per_shard)))


def prepare_shards(rows: DataFrame, key: str, n_shards: int, seed: int) -> DataFrame:
    """Hash rows into shards, one to a partition, fix their order inside each, and checkpoint the
    result so every epoch (and any retried task) reads the same shard contents."""
    u = key_uniform(key, seed)
    sharded = rows.withColumn("__u", u).withColumn("__shard", F.floor(F.col("__u") * n_shards).cast("int")).repartitionById(
        n_shards, "__shard").sortWithinPartitions("__shard", "__u", key)
    from tessera.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    return sharded.checkpoint(eager=True)


def _mini_batches(frames, batch_size: int):
    """Fixed-size batches carved from a stream of pandas frames."""
    pending = None
    for pdf in frames:
        if len(pdf) == 0:
            continue
        pending = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
        while len(pending) >= batch_size:
            yield pending.iloc[:batch_size]
            pending = pending.iloc[batch_size:].reset_index(drop=True)
    if pending is not None and len(pending) > 0:
        yield pending


def _epoch_average(results: DataFrame, n_params: int, n_state: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Row-weighted means of the shards' parameters and optimizer state, plus the
    mean batch loss, summed by Spark in one job (cells -1 and -2 carry the loss and
    batch totals, -3 the row total). Each cell adds its shard contributions in shard
    order, so the result does not depend on which task finishes first."""
    both = F.concat(F.col("params"), F.col("state"))
    weighted = results.select("shard", F.posexplode(both).alias("i", "v"), "n").select(
        "shard", "i", (F.col("v") * F.col("n")).alias("v"))
    totals = results.select("shard", F.explode(F.array(
        F.struct(F.lit(-1).alias("i"), F.col("loss_sum").alias("v")),
        F.struct(F.lit(-2).alias("i"), F.col("batches").cast("double").alias("v")),
        F.struct(F.lit(-3).alias("i"), F.col("n").cast("double").alias("v")))).alias("t")).select(
        "shard", "t.i", "t.v")
    ordered_sum = F.aggregate(F.array_sort(F.collect_list(F.struct("shard", "v"))), F.lit(0.0),
                              lambda acc, x: acc + x["v"])
    cells = {r["i"]: r["s"] for r in weighted.unionByName(totals).groupBy("i").agg(ordered_sum.alias("s")).collect()}
    n = cells[-3]
    flat = np.array([cells[i] / n for i in range(n_params + n_state)])
    return flat[:n_params], flat[n_params:], cells[-1] / max(1.0, cells[-2])


def train_data_parallel(shards: DataFrame, to_xy: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]],
                        arch: Architecture, opt: Optimizer, epochs: int, batch_size: int, seed: int,
                        evaluate: Callable[[np.ndarray, int], dict] | None = None) -> TrainingResult:
    params = arch.init(seed)
    state = opt.init_state(arch.n_params)
    history = []
    for epoch in range(1, epochs + 1):
        p0, s0 = params.copy(), state.copy()

        def run_shard(frames, p0=p0, s0=s0):
            p, s = p0.copy(), s0.copy()
            loss_sum, nb, n, shard = 0.0, 0, 0, None
            for batch in _mini_batches(frames, batch_size):
                shard = int(batch["__shard"].iloc[0])
                x, y = to_xy(batch)
                loss, grad = arch.loss_and_grad(p, x, y)
                opt.step(p, grad, s)
                loss_sum += loss
                nb += 1
                n += len(batch)
            if n:
                yield pd.DataFrame({"shard": [shard], "n": [n], "batches": [nb], "loss_sum": [loss_sum],
                                    "params": [p], "state": [s]})

        results = shards.mapInPandas(run_shard, SHARD_SCHEMA)
        params, state, loss = _epoch_average(results, arch.n_params, opt.state_size(arch.n_params))
        entry = {"epoch": epoch, "loss": loss}
        if evaluate is not None:
            entry.update(evaluate(params, epoch))
        history.append(entry)
    return TrainingResult(params, history)


def score_rows(rows: DataFrame, to_x: Callable[[pd.DataFrame], np.ndarray], arch: Architecture,
               params: np.ndarray, keep: list[str], schema: str,
               emit: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]) -> DataFrame:
    """Apply the network to every row, batch by batch, in the tasks that read them."""
    frozen = params.copy()

    def score(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out, _ = arch.forward(frozen, to_x(pdf))
            yield emit(pdf[keep].reset_index(drop=True), out)

    return rows.mapInPandas(score, schema)


def stack_column(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype="float64") for v in series])
