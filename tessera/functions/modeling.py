"""Fitted preprocessing stored as plain parameters and applied as Column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """z = (x - mean) / deviation with the population deviation; 0 counts as 1."""
    means: dict[str, float]
    deviations: dict[str, float]

    @staticmethod
    def fit(df: DataFrame, cols: Sequence[str]) -> "Standardizer":
        row = df.agg(*[a for c in cols for a in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
        means = {c: row[f"m_{c}"] for c in cols}
        devs = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in cols}
        return Standardizer(means, devs)

    def z(self, c: str, x: Column | None = None) -> Column:
        x = F.col(c) if x is None else x
        return (x - F.lit(self.means[c])) / F.lit(self.deviations[c])

    def inverse(self, c: str, z: Column) -> Column:
        return z * F.lit(self.deviations[c]) + F.lit(self.means[c])

    def parameters(self, spark: SparkSession) -> DataFrame:
        rows = [(c, float(self.means[c]) if self.means[c] is not None else None, float(self.deviations[c]))
                for c in self.means]
        return spark.createDataFrame(rows, "column_name string, mean double, deviation double")


# Most levels a categorical input may have; each becomes one indicator column.
LEVEL_LIMIT = 10_000


@dataclass
class LinearPipeline:
    """Mean fill and standardisation for numeric inputs, mode fill and one
    indicator per level for categorical inputs, then a linear model with an
    intercept. Everything fitted is kept together so scoring needs only this."""
    numeric: list[str]
    categorical: list[str]
    fill: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    deviations: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    coefficients: list[float] = field(default_factory=list)

    def fit_preprocessing(self, train: DataFrame) -> "LinearPipeline":
        row = train.agg(*[F.avg(c).alias(c) for c in self.numeric]).first()
        self.fill = {c: row[c] for c in self.numeric}
        filled = train.select(*[F.coalesce(F.col(c), F.lit(self.fill[c])).alias(c) for c in self.numeric])
        st = filled.agg(*[a for c in self.numeric for a in (F.avg(c).alias(f"m_{c}"),
                                                            F.stddev_pop(c).alias(f"s_{c}"))]).first()
        self.means = {c: st[f"m_{c}"] for c in self.numeric}
        self.deviations = {c: (st[f"s_{c}"] if st[f"s_{c}"] else 1.0) for c in self.numeric}
        for c in self.categorical:
            counts = train.where(F.col(c).isNotNull()).groupBy(c).count().limit(LEVEL_LIMIT + 1).collect()
            if len(counts) > LEVEL_LIMIT:
                raise ValueError(f"{c} has more than {LEVEL_LIMIT} levels")
            self.levels[c] = sorted(r[c] for r in counts)
            top = sorted(counts, key=lambda r: (-r["count"], r[c]))
            self.modes[c] = top[0][c] if top else None
        return self

    def features(self) -> list[Column]:
        cols = [F.lit(1.0)]
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.fill[c]))
            cols.append((x - F.lit(self.means[c])) / F.lit(self.deviations[c]))
        for c in self.categorical:
            v = F.coalesce(F.col(c), F.lit(self.modes[c]))
            for lv in self.levels[c]:
                cols.append(F.coalesce((v == F.lit(lv)).cast("double"), F.lit(0.0)))
        return cols

    def predict(self) -> Column:
        out = None
        for b, f in zip(self.coefficients, self.features()):
            term = F.lit(float(b)) * f
            out = term if out is None else out + term
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "LinearPipeline":
        return LinearPipeline(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearPipeline":
        return LinearPipeline.from_json(spark.read.text(path).first()[0])
