"""Edge cases of the building blocks on small tables built here."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.functions import distributions as D
from tessera.functions.keys import key_uniform, key_uniform_sql
from tessera.functions.scores import admission_score, grade, pass_flag, weighted_average
from tessera.operators import stats
from tessera.operators.clean import column_modes, dropna_rows, keep_first, null_profile
from tessera.operators.order import row_index, running_offset, slice_by_position, top_k_per_group
from tessera.plans.applicants import equal_width_edges
from tessera.plans.cases import evaluated_reports, keyed_reports, latest_per_key


def test_grade_bands_are_left_closed(spark):
    vals = [4.99, 5.0, 6.49, 6.5, 7.999, 8.000000000000002, 8.0, 8.99, 9.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = [r[0] for r in df.select(grade(F.col("s"))).collect()]
    assert got == ["Y", "TB", "TB", "K", "K", "G", "G", "G", "XS", None]


def test_weighted_average_adds_left_to_right(spark):
    row = (0.1, 0.2, 0.3, 0.7, 0.1, 0.9, 0.4, 0.6)
    df = spark.createDataFrame([row], ", ".join(f"{s}1 double" for s in "tlhsvxdn"))
    got = df.select(weighted_average(1)).first()[0]
    t, l, h, s, v, x, d, n = row
    assert got == (2 * t + l + h + s + 2 * v + x + d + n) / 10


def test_admission_decision_by_group(spark):
    rows = [("A", 6.0, 4.0, 4.0), ("A1", 6.0, 4.0, 4.0), ("B", 4.0, 6.0, 4.0), ("B", 6.0, 4.0, 4.0),
            ("C", 5.0, 5.0, 5.0), (None, 4.0, 5.0, 5.0), (" A", 6.0, 4.0, 4.0), ("a", 6.0, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "kt string, dh1 double, dh2 double, dh3 double")
    got = [r[0] for r in df.select(pass_flag(admission_score(F.col("kt")))).collect()]
    # A/A1 weight dh1 twice (5.0 passes); B weighs dh2 twice; others and null use the plain mean
    assert got == [1, 1, 1, 0, 1, 0, 0, 0]


def test_row_index_is_dense_across_partitions(spark):
    keys = list(range(0, 3000, 3))
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = row_index(df, ["k"], "i", partitions=5).collect()
    assert sorted((r["k"], r["i"]) for r in got) == [(k, i) for i, k in enumerate(sorted(keys))]


def test_running_offset_matches_prefix_sums(spark):
    rng = random.Random(2)
    rows = [(g, o, rng.randint(0, 5)) for g in range(3) for o in range(0, 500, 1 + g)]
    df = spark.createDataFrame(rows, "g int, o long, w long")
    got = {(r["g"], r["o"]): r["off"] for r in running_offset(df, ["g"], "o", "w", "off", 16).collect()}
    for g in range(3):
        acc = 0
        for _, o, w in [r for r in rows if r[0] == g]:
            assert got[(g, o)] == acc
            acc += w


def test_top_k_with_one_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", i, rng.random()) for i in range(5000)] + [("cold", i, rng.random()) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(6)
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 10).collect()
    want_hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[2], r[1]))[:10]
    assert [r["id"] for r in sorted(got, key=lambda r: r["rank"]) if r["g"] == "hot"] == [r[1] for r in want_hot]
    assert sum(1 for r in got if r["g"] == "cold") == 4


def test_slice_by_position(spark):
    df = spark.createDataFrame([(k, float(k)) for k in range(100, 0, -1)], "k long, v double")
    got = slice_by_position(df, ["k"], 10, 15).orderBy("position").collect()
    assert [(r["position"], r["k"]) for r in got] == [(i, i + 1) for i in range(10, 15)]


def test_keep_first_treats_null_keys_as_equal(spark):
    rows = [(1, 2, None, "x"), (1, 1, None, "y"), (2, 1, "a", "z")]
    df = spark.createDataFrame(rows, "sheet long, line long, k string, v string")
    got = sorted(keep_first(df, ["k"], [F.col("sheet"), F.col("line")]).collect(), key=lambda r: r["v"])
    assert [r["v"] for r in got] == ["y", "z"]


def test_dropna_modes(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, 2.0)], "id int, a double, b double")
    assert [r.id for r in dropna_rows(df, "any", ["a", "b"]).collect()] == [3]
    assert sorted(r.id for r in dropna_rows(df, "all", ["a", "b"]).collect()) == [2, 3]
    assert sorted(r.id for r in dropna_rows(df, "thresh", ["a", "b"], 1).collect()) == [2, 3]


def test_null_profile_counts_nan_not_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, None), (None, "x")], "a double, b string")
    got = {r.column_name: r.n_missing for r in null_profile(df).collect()}
    assert got == {"a": 2, "b": 1}


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("S",), ("C",), ("C",), ("S",), (None,), (None,), (None,)], "e string")
    assert column_modes(df, ["e"]) == {"e": "C"}


def test_histogram_rules(spark):
    vals = [0.0, 1.0, 1.0, 2.5, 3.0, 10.0, None]
    got = stats.histogram(spark.createDataFrame([(v,) for v in vals], "v double"), "v", 4).orderBy("bin").collect()
    assert [r.n for r in got] == [3, 2, 0, 1]
    same = stats.histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 3).orderBy("bin").collect()
    assert [r.n for r in same] == [2, 0, 0] and all(r.lo == r.hi == 5.0 for r in same)


def test_equal_width_edges():
    e = equal_width_edges(1.0, 7.0, 3)
    assert e[1:] == [3.0, 5.0, 7.0] and math.isclose(e[0], 1.0 - 0.006)
    e0 = equal_width_edges(0.0, 0.0, 2)
    assert e0[0] == -0.001 and e0[-1] == 0.001


def test_kde_and_qq_against_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(6, 1.5, 300), 1)
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = stats.kde(df, "v", 200).orderBy("point").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want)
    qq = stats.qq_normal(df, "v", 100).orderBy("i").toPandas()
    ps = (np.arange(1, 101) - 0.5) / 100
    assert np.allclose(qq["sample"], np.quantile(x, ps)) and math.isclose(qq["theoretical"][0], -2.5758293, rel_tol=1e-6)


def test_shape_moments_bias_corrected(spark):
    x = np.array([1.0, 2.0, 2.0, 3.0, 7.0, 9.0, 4.0])
    got = stats.shape_moments(spark.createDataFrame([(float(v),) for v in x], "v double"), ["v"]).first()
    n, m = len(x), x - x.mean()
    m2, m3, m4 = (m ** 2).mean(), (m ** 3).mean(), (m ** 4).mean()
    g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    assert math.isclose(got.skewness, g1 * math.sqrt(n * (n - 1)) / (n - 2))
    assert math.isclose(got.kurtosis, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(200, 3))
    data[rng.random((200, 3)) < 0.2] = np.nan
    data[:, 2] = np.where(np.isnan(data[:, 2]), np.nan, 1.0)  # constant column: no correlation
    pdf = pd.DataFrame(data, columns=["a", "b", "c"])
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in data],
                               "a double, b double, c double").repartition(3)
    got = {(r.a, r.b): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    cov, corr = pdf.cov(), pdf.corr()
    assert math.isclose(got[("a", "b")].covariance, cov.loc["a", "b"], rel_tol=1e-9)
    assert math.isclose(got[("b", "a")].correlation, corr.loc["a", "b"], rel_tol=1e-9)
    assert got[("a", "a")].n == pdf["a"].notna().sum() and math.isclose(got[("a", "a")].correlation, 1.0)
    assert got[("a", "c")].correlation is None


def test_key_uniform_agrees_with_duckdb(spark):
    import duckdb

    got = [r[0] for r in spark.range(20).select(key_uniform("id", 42)).collect()]
    want = [r[0] for r in duckdb.sql(f"SELECT {key_uniform_sql('i', 42)} FROM range(20) t(i) ORDER BY i").fetchall()]
    assert np.allclose(got, want) and all(0 <= v < 1 for v in got)


def test_distribution_functions():
    assert math.isclose(D.t_two_sided_p(2.0, 10), 0.0733880347, rel_tol=1e-7)
    assert math.isclose(D.t_quantile(0.975, 10), 2.2281388520, rel_tol=1e-8)
    assert math.isclose(D.f_upper_tail(3.0, 2, 20), 1.3 ** -10, rel_tol=1e-9)


def test_case_fields_and_bands(spark):
    rows = [("1/2/2020", "Kenya;Africa", None, 0), ("1/2/2020", "Peru; South America", "Lima", 3001),
            ("1/2/2020", "Canada;North America", None, 5001), ("1/2/2020", "Fiji;Oceania", None, -1),
            ("1/2/2020", "Nowhere", None, None), ("1/2/2020", "Spain;europe", None, 3000)]
    df = spark.createDataFrame(rows, "report_date string, country_region string, province string, confirmed long")
    got = [(r.country, r.region, r.region_code, r.evaluation) for r in evaluated_reports(df).collect()]
    assert got == [("Kenya", "Africa", "AF", "normal"), ("Peru", "South America", "SA", "medium"),
                   ("Canada", "North America", "NA", "worst"), ("Fiji", "Oceania", None, None),
                   ("Nowhere", None, None, None), ("Spain", "europe", None, "normal")]


def test_latest_report_tie_order(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2020, 1, 3, 1), dt.datetime(2020, 1, 3, 2)
    rows = [("1/2/2020", " X;Asia", None, 5, 1, 1, t1), ("1/2/2020", "X;Asia", None, None, 9, 9, t1),
            ("1/2/2020", "X;Asia", None, 50, 9, 9, t0), ("01/02/2020", "X;Asia", "P", 1, None, 0, t0),
            ("1/2/2020", "X;Asia", "P", 1, 2, None, t0), ("2020-01-02", "X;Asia", None, 1, 1, 1, t0)]
    schema = ("report_date string, country_region string, province string, confirmed long, recovered long, "
              "deaths long, loaded_at timestamp_ntz")
    keyed = keyed_reports(spark.createDataFrame(rows, schema))
    got = {r.province: r for r in latest_per_key(keyed.where(F.col("report_date").isNotNull())).collect()}
    assert got[None].confirmed == 5 and got[None].loaded_at == t1
    assert got["P"].recovered == 2
    assert keyed.where(F.col("report_date").isNull()).count() == 1


# The heart-rate sheet below is made up for the test.
SHEET = [
    "﻿1,Ana Maria Lopez,31,154.89lbs,70,72,74,-,-,-",
    "2,Émile Zola,40,70kgs,-,-,-,60,,66",
    "",
    ",,,,,,,,,",
    "3,Ana Maria Lopez,31,154.89lbs,71,72,73,-,-,-",
    "4,Solo,,,,,,-,-,-",
    "5,Bad,x1,70kgs,1,2,3,-,-,-",
    "6,Short,20",
    "7,,50,80kgs,,80,,-,-,-",
]


def test_mode_ties_compare_numbers_as_numbers(spark):
    df = spark.createDataFrame([(10, "10"), (9, "9")], "n long, t string")
    assert column_modes(df, ["n", "t"]) == {"n": 9, "t": "10"}


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(7.3, 1.0), (7.3, 2.0), (7.3, 4.0), (9.0, None)], "a double, b double")
    got = {(r.a, r.b): r.correlation for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "a")] is None  # a is constant where b is known
    assert math.isclose(got[("a", "a")], 1.0) and math.isclose(got[("b", "b")], 1.0)
