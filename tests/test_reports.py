"""Reports whose rows are not fixed exactly: checked by their laws, or against a
plain-Python version."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from tessera.plans import applicants as AP
from tessera.plans import passengers as PS
from tessera.plans import reviews as RV
from tessera.plans import text as TX
from tests.conftest import data_root

TOKEN = regex.compile(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+")


@pytest.fixture(scope="module")
def root():
    return data_root("odd")


def test_any_field_match(spark, root):
    pdf = pq.read_table(f"{root}/passengers.parquet").to_pandas()

    def text(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return str(v)

    want = sorted(int(r.passenger_id) for r in pdf.itertuples()
                  if any(t is not None and re.search("Mme", t) for t in map(text, r[1:])))
    got = sorted(r.passenger_id for r in PS.passenger_any_field_match(spark, root).collect())
    assert got == want


def test_scatter_points_take_min_k_per_group(spark, root):
    a = pq.read_table(f"{root}/applicants.parquet").to_pandas().drop_duplicates("stt")
    a = a.dropna(subset=["kt", "t1", "dh1"])
    got = AP.score_scatter_points(spark, root, k=50).toPandas()
    assert got["stt"].is_unique
    sizes = a.groupby("kt").size()
    assert got.groupby("kt").size().to_dict() == {k: min(50, n) for k, n in sizes.items()}
    merged = got.merge(a[["stt", "kt", "t1", "dh1"]], on="stt", suffixes=("", "_src"))
    assert (merged["kt"] == merged["kt_src"]).all() and np.allclose(merged["dh1"], merged["dh1_src"])
    again = AP.score_scatter_points(spark, root, k=50).toPandas()
    assert sorted(again["stt"]) == sorted(got["stt"])


def test_shuffled_sample_is_seeded_and_exact(spark, root):
    got = RV.shuffled_sample(spark, root, n=50).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 51)) and len({r.review_id for r in got}) == 50
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = RV.shuffled_sample(spark, root, n=50).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [r.review_id for r in again] == [r.review_id for r in got]
    n_all = pq.read_metadata(f"{root}/reviews.parquet").num_rows
    assert RV.shuffled_sample(spark, root, n=10 ** 6).count() == n_all


def test_random_marks_laws(spark, root):
    got = AP.random_marks_table(spark, root, n=4000, seed=9).toPandas()
    assert got["id"].tolist() == list(range(4000)) or sorted(got["id"]) == list(range(4000))
    assert got["u"].between(0, 10).all()
    assert abs(got["g"].mean() - 6.5) < 4 * 1.5 / math.sqrt(4000)
    kts = set(pq.read_table(f"{root}/applicants.parquet").column("kt").drop_null().to_pylist())
    assert set(got["kt"]) <= kts
    again = AP.random_marks_table(spark, root, n=4000, seed=9).toPandas().sort_values("id")
    assert np.allclose(again["g"].to_numpy(), got.sort_values("id")["g"].to_numpy())


def test_approx_quantiles_rank_error(spark, root):
    a = pq.read_table(f"{root}/applicants.parquet").to_pandas()
    got = AP.score_quantiles_approx(spark, root).toPandas()
    for col, grp in got.groupby("column_name"):
        x = np.sort(a[col].dropna().to_numpy())
        n = len(x)
        grp = grp.sort_values("p")
        assert (np.diff(grp["value"]) >= 0).all()
        for p, v in zip(grp["p"], grp["value"]):
            lo, hi = np.searchsorted(x, v, "left") + 1, np.searchsorted(x, v, "right")
            assert lo - 0.01 * n <= p * n + 1e-9 and hi + 0.01 * n >= p * n - 1e-9


def test_distribution_shape_consistent(spark, root):
    shape = {r.column_name: r for r in AP.score_distribution_shape(spark, root).collect()}
    moments = {r.column_name: r for r in AP.score_shape_moments(spark, root).collect()}
    assert len(shape) == 48
    for c, r in shape.items():
        if r.mean is None:
            continue
        if round(r.mean, 6) == round(r.median, 6):
            assert r.shape == "symmetric"
        else:
            assert r.shape == ("right" if r.mean > r.median else "left")
        if moments[c].skewness is not None:
            assert r.skew_flag == (abs(moments[c].skewness) > 1)


def test_review_index_and_presence(spark, root):
    revs = pq.read_table(f"{root}/reviews.parquet").to_pylist()
    idx = {r.folder: r for r in RV.review_corpus_index(spark, root).collect()}
    folders = Counter(r["fileid"].split("/")[0] for r in revs)
    for f, n in folders.items():
        assert idx[f].n_files == n
        assert idx[f].n_tokens == sum(len(TOKEN.findall(r["text"])) for r in revs if r["fileid"].split("/")[0] == f)
    got = sorted(tuple(r) for r in RV.review_presence_features(spark, root).collect())
    want = sorted((r["review_id"], t) for r in revs for t in {x.lower() for x in TOKEN.findall(r["text"])})
    assert got == want


def test_long_and_suffix_words(spark):
    root = data_root("sf0.001")
    books = pq.read_table(f"{root}/books.parquet").to_pylist()
    c = Counter(t for b in books for t in TOKEN.findall(b["text"]) if regex.search(r"\p{L}", t))
    want = sorted((w, len(w), n) for w, n in c.items() if len(w) > 12 or "ious" in w)
    got = sorted((r.word, r.n_chars, r.n) for r in TX.long_and_suffix_words(spark, root).collect())
    assert got == want
