"""Fits, folds and scores against plain NumPy versions and hand-worked rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import admissions_models, cars, scorecard
from tests.conftest import data_root


def test_price_check_against_hat_matrix(spark):
    root = data_root("odd")
    table = pq.read_table(f"{root}/car_listings.parquet").to_pandas().dropna(subset=[*cars.FEATURES, "price"])
    x = np.column_stack([np.ones(len(table)), table[cars.FEATURES].to_numpy(float)])
    x[:, 1:] = (x[:, 1:] - x[:, 1:].mean(axis=0)) / np.maximum(x[:, 1:].std(axis=0), 1e-9)
    hat = x @ np.linalg.pinv(x)
    price = table["price"].to_numpy(float)
    off = price - hat @ price
    z = off / np.sqrt(off @ off / (len(x) - np.linalg.matrix_rank(x)) * (1 - np.diag(hat)))
    got = cars.car_price_check(spark, root).toPandas().set_index("listing_id").loc[table["listing_id"]]
    assert np.allclose(got["expected"], hat @ price) and np.allclose(got["z"].astype(float), z, atol=1e-7)
    assert (got["sigma"] == np.where(abs(z) > 3, 3, np.where(abs(z) > 2, 2, 0))).all()


@pytest.mark.parametrize("prices", [[10, 20, 30], [5] * 12, []])
def test_price_check_without_an_error_to_measure(spark, tmp_path, prices):
    """Too few listings, equal prices, and none at all: no price stands out. The listings are made up."""
    rows = [(i, p, i, 10 * i, 900, 70, 1, 1300 + i % 3, 3) for i, p in enumerate(prices)]
    spark.createDataFrame(rows, "listing_id long, price int, age int, km int, weight int, hp int, met_color int, cc int, doors int").write.parquet(
        str(tmp_path / "car_listings.parquet"))
    got = cars.car_price_check(spark, str(tmp_path)).collect()
    assert len(got) == len(prices) and all(r.z is None and r.sigma == 0 and abs(r.expected - r.price) < 1e-6 for r in got)


def test_cross_validation_against_row_by_row_fits(spark):
    root = data_root("odd")
    table = pq.read_table(f"{root}/applicants.parquet").to_pandas().drop_duplicates().dropna(subset=["dh1"])
    y, fold = table["dh1"].to_numpy(float), table["stt"].to_numpy() % 5
    got = {r.marks: r for r in admissions_models.entrance_mark_cross_validation(spark, root).collect()}
    assert set(got) == {*"123456", "all"}
    for marks, row in got.items():
        names = [f"{s}{year}" for year in (range(1, 7) if marks == "all" else [marks]) for s in "tlhsvxdn"]
        errors = 0.0
        for f in range(5):
            train, x = fold != f, table[names].to_numpy(float)
            means = np.array([np.nanmean(c) if (~np.isnan(c)).any() else 0.0 for c in x[train].T])
            x = np.where(np.isnan(x), means, x)
            deviation = x[train].std(axis=0)
            x = (x - means) / np.where(deviation > 1e-9, deviation, 1)
            w = np.linalg.solve(x[train].T @ x[train] + np.eye(len(names)), x[train].T @ (y[train] - y[train].mean()))
            errors += ((y - y[train].mean() - x @ w)[~train] ** 2).sum()
        assert row.n == len(y) and row.rmse == pytest.approx((errors / len(y)) ** 0.5)
        assert row.r2 == pytest.approx(1 - errors / ((y - y.mean()) ** 2).sum())


def test_scores_of_predictions(spark):
    """Hand-worked: of the six pairs of a positive and a negative, four are in order and one is tied."""
    rows = [("m", "test", 1, 0.9, 1), ("m", "test", 1, 0.4, 0), ("m", "test", 0, 0.4, 0), ("m", "test", 0, 0.6, 1), ("m", "test", 0, 0.1, 0),
            ("m", "train", 0, 0.5, 0), ("m", "train", 0, 0.5, 0)]
    schema = "model string, split string, actual int, p double, predicted int"
    spark.createDataFrame(rows, schema).createOrReplaceTempView("made_up_predictions")
    got = {r.split: r for r in scorecard.score_predictions(spark.table("made_up_predictions")).collect()}
    test, train = got["test"], got["train"]
    assert (test.n, test.positives, test.precision, test.recall) == (5, 2, 0.5, 0.5) and test.auc == pytest.approx(4.5 / 6)
    assert test.log_loss == pytest.approx(-np.log([0.9, 0.4, 0.6, 0.4, 0.9]).mean())
    assert (train.positives, train.precision, train.recall, train.auc) == (0, None, None, None) and train.log_loss == pytest.approx(np.log(2))
    squared = scorecard.score_predictions(spark.table("made_up_predictions").selectExpr("model", "split", "actual", "p * p p", "predicted"))
    assert {r.split: r.auc for r in squared.collect()} == {r.split: r.auc for r in got.values()}


def test_scorecard_has_both_models(spark):
    got = scorecard.classifier_scorecard(spark, data_root("sf0.001")).collect()
    assert {(r.model, r.split) for r in got} == {(m, s) for m in ("admissions_pass_logistic", "passenger_survival_model") for s in ("train", "test")}
    assert all(0.5 < r.auc <= 1 for r in got)
