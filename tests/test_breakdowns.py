"""Breakdowns, curves, logs and fits on small tables made up for these tests, with results worked out by hand."""

import datetime
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.modeling import LinearPipeline
from tessera.operators import stats
from tessera.operators.linear import subset_fits
from tessera.plans import admissions, catalogue, outbreak, passenger_model
from tessera.streaming.case_upsert import distinct_versions, run_case_upsert
from tests.conftest import data_root


def day(n):
    return datetime.date(2020, 1, n)


def test_breakdown_subtotals_and_missing_values(spark, tmp_path):
    columns = spark.read.parquet(f"{data_root('odd')}/applicants.parquet").schema
    blank = {c.name: None for c in columns}
    marks = {"dh1": 9.0, "dh2": 9.0, "dh3": 9.0}
    rows = [blank | marks | {"stt": 1, "kt": "A", "kv": "1", "gt": "F"}, blank | marks | {"stt": 2, "kt": "A", "kv": None, "gt": "F"},
            blank | {"stt": 3, "kt": "B", "kv": "1", "gt": "M", "dh1": 0.0, "dh2": 0.0, "dh3": 0.0}]
    spark.createDataFrame([tuple(r[c.name] for c in columns) for r in rows], columns).write.parquet(f"{tmp_path}/applicants.parquet")
    found = {(r.breakdown, r.kt, r.kv, r.gt): (r.n, r.admitted, r.rejected)
             for r in admissions.admissions_outcome_breakdown(spark, str(tmp_path)).collect()}
    assert found["all", None, None, None] == (3, 2, 1)
    assert found["kv", None, None, None] == (1, 1, 0) and found["kv", None, "1", None] == (2, 1, 1)
    assert found["kt,gt", "A", None, "F"] == (2, 2, 0)
    assert len({b for b, *_ in found}) == 16


def test_country_curve_bridges_gaps(spark):
    final = spark.createDataFrame([
        (day(1), "Land;Asia", "east", 5, 1), (day(3), "Land;Asia", "east", None, 2), (day(10), "Land;Asia", "east", 4, 2),
        (day(2), "Land", None, 10, None)], "report_date date, country_region string, province string, confirmed long, deaths long")
    found = {r.day: (r.confirmed, r.deaths, r.weekly_new) for r in outbreak.country_curve(final).collect()}
    assert sorted(found) == [day(n) for n in range(1, 11)]
    assert found[day(1)] == (5, 1, 5) and found[day(2)] == found[day(2)] == (15, 1, 15)
    assert found[day(3)] == (15, 2, 15) == found[day(7)]
    assert found[day(8)] == (15, 2, 10) and found[day(9)] == (15, 2, 0) and found[day(10)] == (14, 2, -1)


REPORTS = "report_date string, country_region string, province string, confirmed long, recovered long, deaths long, loaded_at timestamp_ntz"


def report(hour, confirmed, deaths=0, date="1/5/2020"):
    return date, "Land ", None, confirmed, None, deaths, datetime.datetime(2020, 1, 6, hour)


def test_correction_log_over_restarts(spark, tmp_path):
    """Made-up reports: a late version in the last file stands between two that were read before."""
    files = [[report(1, 10), report(1, 10), report(2, 10), report(5, 30)], [report(6, 30, 1), report(1, 1, date="13/45/2020")], [report(4, 20)]]
    logs = []
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, REPORTS).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
        schema = spark.read.parquet(f"{tmp_path}/in/{n}").schema
        versions = run_case_upsert(spark, f"{tmp_path}/in/*", f"{tmp_path}/work", schema, reduce=distinct_versions)
        logs.append([(r.change_no, r.old_confirmed, r.new_confirmed, r.old_deaths, r.new_deaths)
                     for r in outbreak.correction_log(versions).orderBy("change_no").collect()])
    assert logs == [[(1, 10, 30, 0, 0)], [(1, 10, 30, 0, 0), (2, 30, 30, 0, 1)], [(1, 10, 20, 0, 0), (2, 20, 30, 0, 0), (3, 30, 30, 0, 1)]]
    assert spark.read.parquet(f"{tmp_path}/work/quarantine").count() == 1


def test_columns_by_kind(spark):
    df = spark.createDataFrame([(1, "2", float("nan"), None, [1]), (1, "", 2.5, None, [1]), (None, None, -1.0, None, None)],
                               "a int, `b c` string, d double, e long, f array<int>")
    assert catalogue.columns_of_kind(df, "quantitative").columns == ["a", "d", "e"]
    found = {r.column_name: tuple(r)[2:] for r in catalogue.catalogue(df, "t").collect()}
    assert found == {"a": ("quantitative", 3, 1, 1, 1.0, 1.0), "b c": ("qualitative", 3, 1, 2, None, None), "d": ("quantitative", 3, 1, 2, -1.0, 2.5),
                     "e": ("quantitative", 3, 3, 0, None, None), "f": ("other", 3, 1, 1, None, None)}


def test_fits_with_redundant_and_constant_features():
    draw = np.random.default_rng(1).standard_normal((50, 3))
    x = np.column_stack([draw[:, 0], draw[:, 1], draw[:, 0] * 2, draw[:, 0] * 3 + draw[:, 1] + draw[:, 2]])
    correlations = np.corrcoef(x.T)
    correlations = np.insert(np.insert(correlations, 3, 0, axis=0), 3, 0, axis=1)  # a constant feature before the target
    fits = {chosen: r2 for chosen, r2 in subset_fits(correlations, 1.0)}
    assert len(fits) == 15 and fits[3,] == 0
    assert fits[0,] == pytest.approx(fits[0, 2, 3]) == pytest.approx(correlations[0, 4] ** 2)
    assert fits[0, 1] == pytest.approx(fits[0, 1, 2, 3]) and fits[0, 1] > fits[0,]
    assert {r2 for _, r2 in subset_fits(correlations, 0.0)} == {None}


def test_quantiles_across_ranges(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(0, 40, 500) ** 2]
    df = spark.createDataFrame([("a" if i % 3 else None, v) for i, v in enumerate(values)] + [("a", None)], "g string, v double")
    exact = {r.g: r.q for r in stats.quantiles(df, "v", (0.1, 0.5, 0.75), ["g"]).collect()}
    lowest = {r.g: r.q for r in stats.quantiles(df, "v", (0.1, 0.5, 0.75), ["g"], interpolate=False).collect()}
    for g in ("a", None):
        own = [v for i, v in enumerate(values) if (i % 3 > 0) == (g == "a")]
        assert exact[g] == pytest.approx(np.quantile(own, (0.1, 0.5, 0.75)))
        assert lowest[g] == pytest.approx(np.quantile(own, (0.1, 0.5, 0.75), method="inverted_cdf"))
    assert stats.quantiles(df.limit(0), "v", (0.5,)).first().q == [None]


def test_survival_model_is_the_penalised_optimum(spark, tmp_path):
    root = data_root("odd")
    found = passenger_model.passenger_survival_model(spark, root, str(tmp_path)).toPandas().sort_values("passenger_id")
    model = LinearPipeline.load(spark, f"{tmp_path}/model")
    rows = passenger_model.survival_rows(spark, root).select(
        "passenger_id", "split", "survived", F.array(*model.features()).alias("x")).toPandas().sort_values("passenger_id")
    x, y = np.stack(rows["x"]), rows["survived"].to_numpy(float)
    train = (rows["split"] == "train").to_numpy()
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[train] @ w))
        w -= np.linalg.lstsq((x[train].T * (p * (1 - p))) @ x[train] + penalty, x[train].T @ (p - y[train]) + penalty @ w, rcond=None)[0]
    assert np.abs(1 / (1 + np.exp(-x @ w)) - found["p"].to_numpy()).max() < 1e-3


LATER = """
import sys
from tessera.plans.admissions_models import admissions_pass_flags
from tessera.session import local_session, output_path, path_exists
spark = local_session("2", 2)
spark.sparkContext.setCheckpointDir(sys.argv[2])
before = path_exists(spark, output_path(spark, "admissions_pass_flags", sys.argv[1]))
print("FOUND", before, admissions_pass_flags(spark, sys.argv[1]).count())
"""


def test_written_tables_outlive_a_session(tmp_path):
    def run():
        said = subprocess.run([sys.executable, "-c", LATER, data_root("sf0.001"), str(tmp_path)], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
        return said.stdout.split("FOUND")[-1].split()
    first, second = run(), run()
    assert first[0] == "False" and second == ["True", first[1]]
