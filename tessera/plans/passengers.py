"""Passenger list: feature engineering, rates with intervals, cross tabulations,
outliers, lookups and a JSON round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.operators.clean import fill_modes
from tessera.operators.combine import join_group_table
from tessera.operators.order import slice_by_position
from tessera.session import output_path
from tessera.sources.tables import read_table

# Titles kept as a feature; any other title gives null.
TITLES = ("Mr", "Mrs", "Miss", "Master")
# Sex recoding: stored value -> code.
SEX_CODES = {"male": "M", "female": "F"}
# Age groups, each closed on the right: (label, upper bound).
AGE_GROUPS = (("Kid", 12.0), ("Teen", 18.0), ("Adult", 60.0), ("Older", None))


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def name_parts(name: F.Column) -> tuple[F.Column, F.Column]:
    """Surname before the first comma and the given part after it, both trimmed."""
    comma = F.instr(name, ",")
    surname = F.trim(F.when(comma > 0, F.substring_index(name, ",", 1)).otherwise(name))
    given = F.when(comma > 0, F.trim(F.expr("substring(name, instr(name, ',') + 1)")))
    return surname, given


def title_of(name: F.Column) -> F.Column:
    t = F.regexp_extract(name, r"\b(" + "|".join(TITLES) + r")\.", 1)
    return F.when(t != "", t)


def age_group(age: F.Column) -> F.Column:
    expr = None
    for label, upper in AGE_GROUPS:
        cond = age.isNotNull() if upper is None else age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def passenger_features(df: DataFrame) -> DataFrame:
    """Source columns plus the derived features."""
    surname, given = name_parts(F.col("name"))
    class_medians = df.groupBy("pclass").agg(F.median("age").alias("__class_median"))
    overall = df.agg(F.median("age").alias("m")).first()["m"]
    with_median = join_group_table(df, class_medians, ["pclass"])
    age_filled = F.coalesce(F.col("age"), F.col("__class_median"), F.lit(overall).cast("double"))
    sex_map = F.create_map(*[F.lit(x) for kv in SEX_CODES.items() for x in kv])
    family = F.lit(1) + F.col("sibsp") + F.col("parch")
    out = with_median.withColumns({
        "surname": surname,
        "given": given,
        "title": title_of(F.col("name")),
        "sex_code": F.try_element_at(sex_map, F.col("sex")),
        "age_filled": age_filled,
    })
    out = out.withColumns({
        "age_group": age_group(F.col("age_filled")),
        "cabin_type": F.when(F.length("cabin") > 0, F.substring("cabin", 1, 1)).otherwise(F.lit("Unknown")),
        "family_size": family.cast("int"),
    })
    return out.withColumn("alone", F.col("family_size") == 1).drop("__class_median")


FEATURE_COLUMNS = ["passenger_id", "surname", "given", "title", "sex_code", "age_filled", "age_group",
                   "cabin_type", "family_size", "alone"]


def passenger_feature_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole passenger job: derive the features, write them with the source columns,
    and return the feature columns read back."""
    target = target or output_path(spark, "passenger_features", root)
    passenger_features(passengers(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*FEATURE_COLUMNS)


def passenger_survival_rates(spark: SparkSession, root: str,
                             keys: Sequence[str] = ("pclass", "sex", "embarked")) -> DataFrame:
    return stats.group_rate(passengers(spark, root), "survived", list(keys))


def passenger_title_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate with a 95% normal interval per title taken from the name, and class."""
    titled = passengers(spark, root).withColumn("title", title_of(F.col("name"))).where("title is not null")
    return titled.groupBy("title", "pclass").agg(F.count_if(F.col("survived") == 1).alias("survivors"), *stats.rate_figures(
        "survived")).select("title", "pclass", "n", "survivors", "rate", "lo", "hi")


def passenger_survival_factors(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate with an interval by age group within each sex, by family size and by fare quarter.

    The quarters are cut at exact fares: equal fares share a quarter, however skewed fares are."""
    df = passengers(spark, root)
    cuts = stats.quantiles(df, "fare", (0.25, 0.5, 0.75), interpolate=False).first()
    quarter = F.when(F.col("fare").isNotNull(), sum(((F.col("fare") > c).cast("int") for c in (cuts["q"] if cuts else ())), F.lit(1)))
    sex = F.coalesce("sex_code", "sex")
    levels = {"age_group": (F.col("age_group"), sex), "family_size": (F.col("family_size"), None), "fare_quarter": (quarter, None)}
    factors = F.array(*[F.struct(F.lit(name).alias("factor"), level.cast("string").alias("level"),
                                 (F.lit(None).cast("string") if by is None else by).alias("sex"))
                        for name, (level, by) in levels.items()])
    stacked = passenger_features(df).select("survived", F.explode(factors).alias("f")).select("survived", "f.*")
    return stacked.where("level is not null").groupBy("factor", "level", "sex").agg(*stats.rate_figures("survived"))


def passenger_class_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    counts = stats.value_counts_by(passengers(spark, root), "pclass", "sex")
    w = Window.partitionBy("value")
    return counts.select(
        F.col("value").cast("int").alias("pclass"), "sex", "n",
        F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)).alias("share_in_class"),
    )


def passenger_mode_fill(spark: SparkSession, root: str) -> DataFrame:
    df = passengers(spark, root).select("passenger_id", "embarked", "cabin")
    return fill_modes(df, ["embarked", "cabin"])


def passenger_any_field_match(spark: SparkSession, root: str, pattern: str = "Mme") -> DataFrame:
    """Passengers with any field whose text form contains a match of ``pattern``."""
    df = passengers(spark, root)
    texts = F.array(*[F.col(c).cast("string") for c in df.columns])
    hit = F.exists(texts, lambda t: F.coalesce(t.rlike(pattern), F.lit(False)))
    return df.where(hit).select("passenger_id", "name")


def passenger_lookup_by_key(spark: SparkSession, root: str, ids: Sequence[int] | None = None,
                            lo: int = 100, hi: int = 199) -> DataFrame:
    df = passengers(spark, root)
    cond = F.col("passenger_id").isin(list(ids)) if ids is not None else F.col("passenger_id").between(lo, hi)
    return df.where(cond).select("passenger_id", "name", "fare")


def passenger_position_slice(spark: SparkSession, root: str, a: int = 1000, b: int = 1010) -> DataFrame:
    df = passengers(spark, root).select("passenger_id", "age")
    return slice_by_position(df, ["passenger_id"], a, b).select("position", "passenger_id", "age")


def passenger_ticket_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger with the size and mean fare of the party sharing the ticket.

    The per-ticket table is joined back rather than computed with a window, so a
    ticket shared by a large share of passengers is not sorted inside one task."""
    df = passengers(spark, root).select("passenger_id", "ticket", "fare")
    parties = df.groupBy("ticket").agg(F.count(F.lit(1)).alias("party_size"), F.avg("fare").alias("party_fare"))
    return df.join(parties, "ticket").select("passenger_id", "ticket", "party_size", "party_fare")


def passenger_json_roundtrip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the list as JSON lines and read it back with the table's own schema."""
    df = passengers(spark, root)
    target = target or output_path(spark, "passengers_json", root)
    df.write.mode("overwrite").json(target)
    return spark.read.schema(df.schema).json(target)


def passenger_age_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(passengers(spark, root), "age", ["pclass"]).select(
        "pclass", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "whisker_low", "whisker_high",
        "n_outliers")


def fare_outliers(spark: SparkSession, root: str, rule: str = "iqr") -> DataFrame:
    """Passengers whose fare lies strictly outside their class's bounds: the IQR
    fences (``iqr``) or mean -/+ K sample deviations (``sigma2``, ``sigma3``)."""
    df = passengers(spark, root).select("passenger_id", "pclass", "fare")
    if rule == "iqr":
        bounds = stats.box_stats(df, "fare", ["pclass"]).select(
            "pclass", F.col("lower_fence").alias("lower"), F.col("upper_fence").alias("upper"))
    elif rule in ("sigma2", "sigma3"):
        k = float(rule[-1])
        bounds = df.where(F.col("fare").isNotNull()).groupBy("pclass").agg(
            (F.avg("fare") - F.lit(k) * F.stddev_samp("fare")).alias("lower"),
            (F.avg("fare") + F.lit(k) * F.stddev_samp("fare")).alias("upper"))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    joined = join_group_table(df.where(F.col("fare").isNotNull()), bounds, ["pclass"], "inner")
    return joined.where((F.col("fare") < F.col("lower")) | (F.col("fare") > F.col("upper"))).select(
        "passenger_id", "pclass", "fare", "lower", "upper")


def passenger_fare_by_class(spark: SparkSession, root: str) -> DataFrame:
    df = passengers(spark, root).where(F.col("pclass").isNotNull())
    return df.groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n"), F.count("fare").alias("n_fare"), F.sum("fare").alias("sum_fare"),
        F.max("fare").alias("max_fare"), F.min("fare").alias("min_fare"), F.avg("fare").alias("mean_fare"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PASSENGER_SURVIVAL_RATES_SQL = """SELECT pclass, sex, embarked, count(*) AS n, avg(survived) AS rate,
 avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS lo,
 avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS hi
FROM passengers WHERE pclass IS NOT NULL AND sex IS NOT NULL AND embarked IS NOT NULL
GROUP BY pclass, sex, embarked"""

PASSENGER_TITLE_SURVIVAL_SQL = """WITH t AS (SELECT *, nullif(regexp_extract(name, '\\b(Mr|Mrs|Miss|Master)\\.', 1), '') AS title FROM passengers)
SELECT title, pclass, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS survivors, avg(survived) AS rate,
 avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS lo, avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS hi
FROM t WHERE title IS NOT NULL GROUP BY title, pclass"""

PASSENGER_CLASS_SEX_CROSSTAB_SQL = """WITH d AS (SELECT * FROM passengers),
c AS (SELECT DISTINCT pclass FROM d WHERE pclass IS NOT NULL), s AS (SELECT DISTINCT sex FROM d WHERE sex IS NOT NULL),
n AS (SELECT pclass, sex, count(*) AS n FROM d GROUP BY 1, 2),
g AS (SELECT c.pclass, s.sex, coalesce(n.n, 0)::BIGINT AS n FROM c CROSS JOIN s
      LEFT JOIN n ON n.pclass = c.pclass AND n.sex = s.sex)
SELECT pclass, sex, n, n / sum(n) OVER (PARTITION BY pclass) AS share_in_class FROM g"""

PASSENGER_MODE_FILL_SQL = """WITH e AS (SELECT embarked AS v FROM passengers WHERE embarked IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
c AS (SELECT cabin AS v FROM passengers WHERE cabin IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT passenger_id, coalesce(embarked, (SELECT v FROM e)) AS embarked, coalesce(cabin, (SELECT v FROM c)) AS cabin
FROM passengers"""

PASSENGER_LOOKUP_BY_KEY_SQL = "SELECT passenger_id, name, fare FROM passengers WHERE passenger_id BETWEEN 100 AND 199"

PASSENGER_POSITION_SLICE_SQL = """SELECT position, passenger_id, age FROM (
 SELECT row_number() OVER (ORDER BY passenger_id) - 1 AS position, passenger_id, age FROM passengers)
WHERE position >= 1000 AND position < 1010"""

PASSENGER_TICKET_GROUPS_SQL = """SELECT passenger_id, ticket, count(*) OVER (PARTITION BY ticket) AS party_size,
 avg(fare) OVER (PARTITION BY ticket) AS party_fare FROM passengers"""

PASSENGER_JSON_ROUNDTRIP_SQL = "SELECT * FROM passengers"

PASSENGER_AGE_BOX_STATS_SQL = """WITH q AS (SELECT pclass, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
  quantile_cont(age, 0.75) AS q3 FROM passengers WHERE age IS NOT NULL GROUP BY pclass),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.pclass, q1, median, q3, iqr, lower_fence, upper_fence,
 min(CASE WHEN p.age >= lower_fence THEN p.age END) AS whisker_low,
 max(CASE WHEN p.age <= upper_fence THEN p.age END) AS whisker_high,
 count(*) FILTER (WHERE p.age < lower_fence OR p.age > upper_fence) AS n_outliers
FROM f JOIN passengers p ON p.pclass = f.pclass AND p.age IS NOT NULL
GROUP BY ALL"""

FARE_OUTLIERS_SQL = """WITH q AS (SELECT pclass, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3
  FROM passengers WHERE fare IS NOT NULL GROUP BY pclass),
b AS (SELECT pclass, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT p.passenger_id, p.pclass, p.fare, b.lower, b.upper FROM passengers p JOIN b ON p.pclass = b.pclass
WHERE p.fare < b.lower OR p.fare > b.upper"""

PASSENGER_FARE_BY_CLASS_SQL = """SELECT pclass, count(*) AS n, count(fare) AS n_fare, sum(fare) AS sum_fare,
 max(fare) AS max_fare, min(fare) AS min_fare, avg(fare) AS mean_fare FROM passengers
WHERE pclass IS NOT NULL GROUP BY pclass"""

PASSENGER_FEATURE_TABLE_SQL = """WITH m AS (SELECT pclass, median(age) AS cm FROM passengers GROUP BY pclass),
g AS (SELECT median(age) AS gm FROM passengers),
b AS (SELECT p.*, coalesce(p.age, m.cm, g.gm) AS age_filled FROM passengers p
      LEFT JOIN m ON p.pclass IS NOT DISTINCT FROM m.pclass CROSS JOIN g)
SELECT passenger_id,
 trim(CASE WHEN strpos(name, ',') > 0 THEN split_part(name, ',', 1) ELSE name END) AS surname,
 CASE WHEN strpos(name, ',') > 0 THEN trim(substr(name, strpos(name, ',') + 1)) END AS given,
 nullif(regexp_extract(name, '\\b(Mr|Mrs|Miss|Master)\\.', 1), '') AS title,
 CASE sex WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS sex_code,
 age_filled,
 CASE WHEN age_filled <= 12 THEN 'Kid' WHEN age_filled <= 18 THEN 'Teen' WHEN age_filled <= 60 THEN 'Adult'
      WHEN age_filled IS NOT NULL THEN 'Older' END AS age_group,
 CASE WHEN length(cabin) > 0 THEN substr(cabin, 1, 1) ELSE 'Unknown' END AS cabin_type,
 CAST(1 + sibsp + parch AS INTEGER) AS family_size, 1 + sibsp + parch = 1 AS alone
FROM b"""

PASSENGER_ANY_FIELD_MATCH_SQL = "SELECT passenger_id, name FROM passengers WHERE " + " OR ".join(
    f"coalesce(regexp_matches(CAST({c} AS VARCHAR), 'Mme'), false)" for c in
    ("passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"))

PASSENGER_SURVIVAL_FACTORS_SQL = f"""WITH q AS (SELECT quantile_disc(fare, 0.25) AS c1, quantile_disc(fare, 0.5) AS c2, quantile_disc(fare, 0.75) AS c3
  FROM passengers),
f AS (SELECT p.survived, p.sex, p.fare, t.sex_code, t.age_group, t.family_size, q.* FROM passengers p
  JOIN ({PASSENGER_FEATURE_TABLE_SQL}) t ON t.passenger_id = p.passenger_id CROSS JOIN q),
s AS (SELECT 'age_group' AS factor, age_group AS level, coalesce(sex_code, sex) AS sex, survived FROM f
 UNION ALL SELECT 'family_size', CAST(family_size AS VARCHAR), NULL, survived FROM f
 UNION ALL SELECT 'fare_quarter', CASE WHEN fare <= c1 THEN '1' WHEN fare <= c2 THEN '2' WHEN fare <= c3 THEN '3' WHEN fare > c3 THEN '4' END,
  NULL, survived FROM f)
SELECT factor, level, sex, count(*) AS n, avg(survived) AS rate, avg(survived) - 1.96 * stddev_samp(survived) / sqrt(count(*)) AS lo,
 avg(survived) + 1.96 * stddev_samp(survived) / sqrt(count(*)) AS hi FROM s WHERE level IS NOT NULL GROUP BY ALL"""
