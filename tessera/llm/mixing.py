"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source gets the same expected number of copies, the source's
target divided by its size. The whole part is taken as is. The fractional part is
an inclusion probability, and the cube method turns it into a yes or no: it moves
the probabilities of a few documents at a time along directions that change
neither their sum nor their token total, until each reaches 0 or 1.

The flight runs in random groups of bounded size. Each group leaves at most two
documents undecided, which meet again in the next, much smaller level; the last
two of a source are settled by the landing, which then takes or leaves single
documents while that brings the token total nearer to its target. A source holding any share of the
rows is thus spread over many tasks.

Null text counts as no tokens, and a null source is a source of its own. Repeated
rows are separate units. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.combine import join_group_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

GROUP_SIZE = 4096


def token_count(text: str = "text") -> F.Column:
    """Number of words between ASCII white space; null text has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its size, number of documents and target.

    Targets share ``share`` times all sizes by weight; none exceeds ``most`` times
    its source's size, and what a capped source can't take goes to the others by
    weight. With sources in order of cap per weight, the level at which the rest
    share is the largest that stays within the next source's cap.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    ranked = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        by_source.withColumn("weight", weight)
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum(cap).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("before")) / F.col("rest"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.col("level"))).over(everything))
        .select("source", "source_size", "n_docs",
                F.least(cap, F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target"))
    )


def close_gap(taken: np.ndarray, size: np.ndarray, free: np.ndarray, wanted: float) -> np.ndarray:
    """Take or leave one of the ``free`` documents at a time, as long as that brings the token total nearer to ``wanted``."""
    while True:
        gap = wanted - taken @ size
        left = np.where(free, np.abs(gap - np.where(taken == 1, -size, size)), np.inf)
        k = int(np.argmin(left))
        if left[k] > abs(gap) - 1e-6:
            return taken
        taken[k] = 1 - taken[k]


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and the token total.

    At most two stay in between; ``land`` settles those too, and then closes what gap this leaves in the token total.
    """
    chance, size = chance.astype(float), size.astype(float)
    wanted, free = chance @ size, (chance > 0) & (chance < 1)
    window: list[int] = []
    draws = rng.random(len(chance) + 4)

    def move(units: list[int], along: tuple[float, ...], draw: float) -> None:
        up = min((1 - chance[k]) / a if a > 0 else -chance[k] / a for k, a in zip(units, along) if a)
        down = min(chance[k] / a if a > 0 else (chance[k] - 1) / a for k, a in zip(units, along) if a)
        step = up if draw * (up + down) < down else -down
        for k, a in zip(units, along):
            value = chance[k] + step * a
            chance[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value

    for i in np.flatnonzero((chance > 0) & (chance < 1)):
        window.append(int(i))
        if len(window) == 3:
            a, b, c = (size[k] for k in window)
            scale = max(abs(c - b), abs(a - c), abs(b - a))
            along = ((c - b) / scale, (a - c) / scale, (b - a) / scale) if scale else (1.0, -1.0, 0.0)
            move(window, along, draws[i])
            window = [k for k in window if 0 < chance[k] < 1]
    if land:
        if len(window) == 2:
            move(window, (1.0, -1.0), draws[-1])
            window = [k for k in window if 0 < chance[k] < 1]
        for k in window:
            chance[k] = float(draws[-2] < chance[k])
        if free.any():
            # One document may be as large as many others: the nearest total with it, or without it.
            other = chance.copy()
            largest = int(np.argmax(np.where(free, size, -1)))
            other[largest], free[largest] = 1 - other[largest], False
            chance = min((close_gap(c, size, free, wanted) for c in (chance, other)), key=lambda c: abs(wanted - c @ size))
    return chance


def _fly_group(seed: int, level: int):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "unit"], kind="stable")
        rng = np.random.default_rng([seed, level, int(key[1]), len(rows), int(rows["order"].iloc[0]) & 0xFFFFFFFF])
        rows["chance"] = fly(rows["chance"].to_numpy(), rows["size"].to_numpy(), rng, bool(rows["land"].iloc[0]))
        return rows[["unit", "source", "size", "order", "chance"]]
    return run


def balanced_sample(units: DataFrame, seed: int = 7, group_size: int = GROUP_SIZE) -> DataFrame:
    """Decide units (unit, source, size, order, chance) with a chance strictly between 0
    and 1: the same rows with ``chance`` 0 or 1. ``order`` is a random key fixed by the row."""
    decided, level = None, 0
    checkpoint_root(units.sparkSession)
    while True:
        counts = units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / F.lit(group_size)).alias("groups"))
        dealt = join_group_table(units, counts, ["source"]).withColumn("land", F.col("groups") == 1).withColumn(
            "group", F.pmod(F.xxhash64("order", F.lit(level)), F.col("groups")))
        moved = dealt.groupBy("source", "group").applyInPandas(
            _fly_group(seed, level), "unit long, source string, size long, order long, chance double").checkpoint()
        done = moved.where(F.col("chance").isin(0.0, 1.0))
        decided = done if decided is None else decided.unionByName(done)
        units = moved.where(~F.col("chance").isin(0.0, 1.0))
        if units.isEmpty():
            return decided
        level += 1


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Number of copies each document gives to the mix.

    Sources in code point order (null last) weigh ``weights``, repeating, and share
    ``share`` times all tokens; no source gives more than ``most`` times its size.
    Returns doc_id, size, source, source_size, target, copies. Reruns agree: every
    draw depends on the seed and the documents alone.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), token_count().alias("size")).withColumn(
        "unit", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = join_group_table(sizes, targets, ["source"]).withColumn("rate", F.round(rate, 9)).withColumn(
        "whole", F.floor("rate"))
    chance = F.col("rate") - F.col("whole")
    open_units = rated.where(chance > 0).select(
        "unit", "source", "size", F.xxhash64("doc_id", "size", F.lit(seed)).alias("order"), chance.alias("chance"))
    extra = balanced_sample(open_units, seed).where(F.col("chance") == 1).select("unit", F.lit(1).alias("extra"))
    return rated.join(extra, "unit", "left").select(
        "doc_id", "size", "source", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: size, source size and target, and the tokens taken from each document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
