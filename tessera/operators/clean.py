"""Missing values, repeats and placeholder cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.types import DoubleType, FloatType


def distinct_records(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    When rows that agree on ``key`` are known to be full copies, deduplicating on
    the key alone gives the same rows while hashing far fewer bytes; the partial
    aggregate before the shuffle collapses a hot key's copies on the map side.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column, in one aggregation (one row back)."""
    row = df.selectExpr(*[f"avg(`{c}`) AS `{c}`" for c in cols]).first()
    return {c: row[c] for c in cols}


def sql_double(v: float) -> str:
    """A double literal for SQL text that round-trips exactly."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def fill_means(df: DataFrame, cols: Sequence[str], means: dict[str, float | None] | None = None) -> DataFrame:
    """Replace nulls in ``cols`` with each column's mean (computed when not given)."""
    means = column_means(df, cols) if means is None else means
    return df.withColumns(
        {c: F.expr(f"coalesce(`{c}`, CAST({sql_double(means[c])} AS {df.schema[c].dataType.simpleString()}))")
         for c in cols if means.get(c) is not None}
    )


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest value.

    The columns are stacked as (name, value) text pairs and counted in one
    aggregation, so the table is read once whatever the number of columns.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.name", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("name", "value").count()
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, NumericType)]
    number = F.when(F.col("name").isin(numeric), F.col("value").try_cast("double"))
    w = Window.partitionBy("name").orderBy(F.col("count").desc(), number.asc(), F.col("value").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").collect()
    found = {r["name"]: r["value"] for r in top}
    out: dict[str, object] = {}
    for c in cols:
        v = found.get(c)
        out[c] = None if v is None else _cast_back(v, df.schema[c].dataType.typeName())
    return out


def _cast_back(v: str, type_name: str) -> object:
    if type_name in ("integer", "long", "short", "byte"):
        return int(v)
    if type_name in ("double", "float"):
        return float(v)
    return v


def fill_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    modes = column_modes(df, cols)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)) for c in cols
         if modes[c] is not None}
    )


def present_count(cols: Sequence[str]) -> Column:
    """Number of non-null values among ``cols`` in each row."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def dropna_rows(df: DataFrame, mode: str = "any", subset: Sequence[str] | None = None,
                k: int | None = None) -> DataFrame:
    """Keep rows by missing values: ``any`` keeps rows with no null in the subset,
    ``all`` drops rows whose subset is entirely null, ``thresh`` keeps rows with at
    least ``k`` non-null subset values."""
    subset = list(subset or df.columns)
    if mode == "any":
        return df.dropna(how="any", subset=subset)
    if mode == "all":
        return df.dropna(how="all", subset=subset)
    if mode == "thresh":
        if k is None:
            raise ValueError("mode 'thresh' needs k")
        return df.where(present_count(subset) >= F.lit(k))
    raise ValueError(f"unknown mode {mode!r}")


def present_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_present) for every column, from one aggregation."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_present")) for c in cols]))
        .alias("p")
    ).select("p.column_name", "p.n_present")


def dropna_columns(df: DataFrame, mode: str = "any", k: int | None = None) -> DataFrame:
    """Drop columns with any null (``any``), only nulls (``all``) or fewer than ``k``
    non-null values (``thresh``). The column list depends on the data, so one small
    aggregation runs first."""
    counts = {r["column_name"]: r["n_present"] for r in present_counts(df).collect()}
    total = df.count()
    keep = [c for c in df.columns if column_kept(counts[c], total, mode, k)]
    return df.select(*keep)


def column_kept(n_present: int, n_rows: int, mode: str, k: int | None) -> bool:
    if mode == "any":
        return n_present == n_rows
    if mode == "all":
        return n_present > 0
    if mode == "thresh":
        return n_present >= (k or 0)
    raise ValueError(f"unknown mode {mode!r}")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_missing, share) for every column; NaN counts as missing,
    empty text does not. Cells are stacked as (column, missing) flags and counted
    per column name."""
    def missing_sql(c: str) -> str:
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            return f"(`{c}` IS NULL OR isnan(`{c}`))"
        return f"(`{c}` IS NULL)"

    pairs = ", ".join(f"'{c}', {missing_sql(c)}" for c in df.columns)
    flags = df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, missing)")
    return flags.groupBy("column_name").agg(
        F.count_if(F.col("missing")).cast("long").alias("n_missing"),
        F.avg(F.col("missing").cast("double")).alias("share"),
    )


def mask_cells(df: DataFrame, cols: Sequence[str], keep_if) -> DataFrame:
    """Null every cell of ``cols`` failing ``keep_if(column)``; nulls stay null."""
    return df.withColumns({c: F.when(keep_if(F.col(c)), F.col(c)) for c in cols})


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key (nulls compare equal) in the given order.

    ``dropDuplicates`` would keep an arbitrary row; this picks the first one by
    ``order`` through a min over a struct, so it aggregates partially on the map side.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*order, F.struct(*[F.col(c) for c in cols]).alias("__row"))
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.min(packed).alias("__best"))
        .select("__best.__row.*")
    )
