"""Digit images stored as 28 x 28 arrays: element-wise arithmetic, thresholds,
crops, axis sums, per-label totals and templates, summaries and matrix products."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import arrays as A
from tessera.sources.tables import read_table

SIDE = 28
# Largest number of label templates held in the plan as a literal.
TEMPLATE_LIMIT = 1000


def digit_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_images")


def image_pixel_arithmetic(spark: SparkSession, root: str, c: int = 2,
                           y: Sequence[int] | None = None) -> DataFrame:
    y = list(range(SIDE)) if y is None else list(y)
    return digit_images(spark, root).select(
        "image_id", A.add_scalar(F.col("pixels"), c).alias("plus_scalar"),
        A.add_row_vector(F.col("pixels"), y).alias("plus_vector"))


def image_threshold_checks(spark: SparkSession, root: str, t: int = 128) -> DataFrame:
    p = F.col("pixels")
    return digit_images(spark, root).select(
        "image_id", A.binarize(p, t).alias("binary"),
        A.any_cell(p, lambda x: x > F.lit(t)).alias("any_over"),
        A.all_cells(p, lambda x: x < F.lit(t)).alias("all_under"))


def image_crop_and_reshape(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("pixels")
    return digit_images(spark, root).select(
        "image_id", A.crop(p, 4, 4, 20, 20).alias("crop"), F.flatten(p).alias("flat"),
        F.size(p).alias("n_rows"), F.size(F.get(p, 0)).alias("n_cols"),
        (F.size(p) * F.size(F.get(p, 0))).alias("size"))


def image_axis_sums(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("pixels")
    out = digit_images(spark, root).select("image_id", A.row_sums(p).alias("row_sums"), A.col_sums(p).alias("col_sums"))
    return out.withColumn("profile", F.concat("row_sums", "col_sums"))


def _flat_pixels(df: DataFrame) -> DataFrame:
    return df.select("image_id", "label", "split", F.posexplode(F.flatten("pixels")).alias("pos", "v"))


def label_pixel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pixel-by-pixel sums over all images of each label. Pixels are exploded to
    (label, position) cells and summed with partial aggregation, so no task holds
    more than one label's 784 totals."""
    df = digit_images(spark, root)
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    cells = _flat_pixels(df).groupBy("label", "pos").agg(F.sum(F.col("v").cast("long")).alias("t"))
    per_label = cells.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "t"))).alias("cells"))
    total = A.reshape(F.transform("cells", lambda c: c["t"]), SIDE)
    return per_label.join(counts, "label").select("label", "n", total.alias("total"))


def label_templates(df: DataFrame) -> dict[int, list[float]]:
    """Mean flattened training image per label (bounded: labels x 784 values)."""
    train = df.where(F.col("split") == "train")
    means = _flat_pixels(train).groupBy("label", "pos").agg(F.avg("v").alias("m"))
    per_label = means.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("c"))
    rows = per_label.limit(TEMPLATE_LIMIT + 1).collect()
    if len(rows) > TEMPLATE_LIMIT:
        raise ValueError(f"more than {TEMPLATE_LIMIT} labels; templates are kept in the plan")
    return {r["label"]: [c["m"] for c in r["c"]] for r in rows}


def image_dot_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Inner product of every test image with each label's mean training image.
    The templates travel inside the plan as one literal map, so each test image is
    scored where it is read."""
    df = digit_images(spark, root)
    templates = label_templates(df)
    literal = json.dumps({str(lab): [float(v) for v in vec] for lab, vec in sorted(templates.items())})
    tmap = F.transform_keys(F.from_json(F.lit(literal), "map<string, array<double>>"), lambda k, v: k.cast("int"))
    test = df.where(F.col("split") == "test").select("image_id", F.flatten("pixels").cast("array<double>")
                                                     .alias("flat"))
    pairs = F.transform(F.map_entries(tmap), lambda e: F.struct(
        e["key"].alias("label"), A.dot(F.col("flat"), e["value"]).alias("dot")))
    return test.select("image_id", F.explode(pairs).alias("r")).select("image_id", "r.label", "r.dot")


def image_pixel_summaries(spark: SparkSession, root: str) -> DataFrame:
    flat = F.flatten("pixels")
    out = digit_images(spark, root).select("image_id", flat.alias("flat"))
    flat_c = F.col("flat")
    positions = F.filter(F.sequence(F.lit(0), F.size(flat_c) - 1), lambda i: F.get(flat_c, i) != 0)
    total = F.aggregate(flat_c, F.lit(0).cast("long"), lambda acc, x: acc + x)
    squares = F.aggregate(flat_c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return out.select("image_id", (total / F.size(flat_c)).alias("mean"), F.array_max(flat_c).alias("max"),
                      F.size(positions).alias("n_nonzero"), positions.alias("nonzero_positions"),
                      F.sqrt(squares / F.size(flat_c)).alias("rms"))


def image_matrix_product(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("pixels")
    return digit_images(spark, root).select("image_id", A.transpose(p).alias("transpose"), A.gram(p).alias("gram"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

IMAGE_PIXEL_ARITHMETIC_SQL = """SELECT image_id, list_transform(pixels, lambda r: list_transform(r, lambda x: x + 2)) AS plus_scalar,
 list_transform(pixels, lambda r: list_transform(range(len(r)), lambda j: r[j + 1] + j)) AS plus_vector FROM digit_images"""

IMAGE_THRESHOLD_CHECKS_SQL = """SELECT image_id,
 list_transform(pixels, lambda r: list_transform(r, lambda x: CASE WHEN x >= 128 THEN 1 ELSE 0 END)) AS binary,
 len(list_filter(flatten(pixels), lambda x: x > 128)) > 0 AS any_over,
 len(list_filter(flatten(pixels), lambda x: x >= 128)) = 0 AS all_under FROM digit_images"""

IMAGE_CROP_AND_RESHAPE_SQL = """SELECT image_id, list_transform(pixels[5:24], lambda r: r[5:24]) AS crop, flatten(pixels) AS flat,
 CAST(len(pixels) AS INTEGER) AS n_rows, CAST(len(pixels[1]) AS INTEGER) AS n_cols,
 CAST(len(pixels) * len(pixels[1]) AS INTEGER) AS size FROM digit_images"""

IMAGE_AXIS_SUMS_SQL = """SELECT image_id, list_transform(pixels, lambda r: CAST(list_sum(r) AS BIGINT)) AS row_sums,
 list_transform(range(len(pixels[1])), lambda j: CAST(list_sum(list_transform(pixels, lambda r: r[j + 1])) AS BIGINT)) AS col_sums,
 list_concat(list_transform(pixels, lambda r: CAST(list_sum(r) AS BIGINT)),
   list_transform(range(len(pixels[1])), lambda j: CAST(list_sum(list_transform(pixels, lambda r: r[j + 1])) AS BIGINT))) AS profile
FROM digit_images"""

IMAGE_PIXEL_SUMMARIES_SQL = """WITH f AS (SELECT image_id, flatten(pixels) AS v FROM digit_images)
SELECT image_id, list_sum(v) / len(v) AS mean, list_max(v) AS max,
 CAST(len(list_filter(v, lambda x: x <> 0)) AS INTEGER) AS n_nonzero,
 list_transform(list_filter(range(len(v)), lambda i: v[i + 1] <> 0), lambda i: CAST(i AS INTEGER)) AS nonzero_positions,
 sqrt(list_sum(list_transform(v, lambda x: x::DOUBLE * x)) / len(v)) AS rms FROM f"""

IMAGE_MATRIX_PRODUCT_SQL = """SELECT image_id,
 list_transform(range(len(pixels[1])), lambda j: list_transform(pixels, lambda r: r[j + 1])) AS transpose,
 list_transform(pixels, lambda ri: list_transform(pixels, lambda rk:
   CAST(list_sum(list_transform(range(len(ri)), lambda j: ri[j + 1]::BIGINT * rk[j + 1])) AS BIGINT))) AS gram
FROM digit_images"""

LABEL_PIXEL_TOTALS_SQL = """WITH c AS (SELECT label, pos, sum(v)::BIGINT AS t FROM (
   SELECT label, generate_subscripts(flatten(pixels), 1) - 1 AS pos, unnest(flatten(pixels)) AS v FROM digit_images)
   GROUP BY label, pos),
n AS (SELECT label, count(*) AS n FROM digit_images GROUP BY label),
f AS (SELECT label, list(t ORDER BY pos) AS flat FROM c GROUP BY label)
SELECT f.label, n.n, list_transform(range(28), lambda i: flat[i * 28 + 1:i * 28 + 28]) AS total
FROM f JOIN n ON f.label = n.label"""

IMAGE_DOT_SIMILARITY_SQL = """WITH p AS (SELECT image_id, label, split, generate_subscripts(flatten(pixels), 1) AS pos,
   unnest(flatten(pixels)) AS v FROM digit_images),
t AS (SELECT label, pos, avg(v) AS m FROM p WHERE split = 'train' GROUP BY label, pos)
SELECT p.image_id, t.label, sum(p.v * t.m) AS dot FROM p JOIN t ON p.pos = t.pos
WHERE p.split = 'test' GROUP BY p.image_id, t.label"""
