"""Model jobs checked by refitting with NumPy on the rows each job marks as training."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tessera.functions.text import ENGLISH_STOP_WORDS
from tessera.operators.network import Architecture, Optimizer
from tessera.operators.training import shard_count
from tessera.plans import admissions_models as AM
from tessera.plans import cars, digits, reviews, tobacco
from tests.conftest import data_root

TOKEN = regex.compile(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+")


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def _applicants(root):
    return pq.read_table(f"{root}/applicants.parquet").to_pandas().drop_duplicates("stt")


def test_pass_flags_written_once(spark, root, tmp_path):
    target = str(tmp_path / "flags")
    first = AM.admissions_pass_flags(spark, root, target).orderBy("stt").collect()
    again = AM.admissions_pass_flags(spark, root, target).orderBy("stt").collect()
    assert first == again and len(first) == _applicants(root).shape[0]


def test_logistic_matches_penalised_newton(spark, root):
    got = AM.admissions_pass_logistic(spark, root).toPandas()
    test_share = (got["split"] == "test").mean()
    assert abs(test_share - 0.2) <= 0.01
    a = _applicants(root).set_index("stt")
    a["t1"] = a["t1"].fillna(a["t1"].mean())
    tr = got[got["split"] == "train"]
    x = np.column_stack([np.ones(len(tr)), a.loc[tr["stt"], ["t1", "l1", "h1"]].to_numpy()])
    y = tr["kqxt"].to_numpy(dtype=float)
    w = np.zeros(4)
    pen = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + pen @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    xa = np.column_stack([np.ones(len(got)), a.loc[got["stt"], ["t1", "l1", "h1"]].to_numpy()])
    assert np.allclose(got["p"], 1 / (1 + np.exp(-xa @ w)), atol=1e-5)
    assert ((got["p"] >= 0.5).astype(int) == got["predicted"]).all()


def test_dh1_regression_refit(spark, root):
    got = AM.admissions_dh1_regression(spark, root).toPandas().set_index("stt")
    a = _applicants(root).set_index("stt").loc[got.index]
    tr = a[got["split"] == "train"]
    feats = []
    for c in ["t1", "t2", "t3"]:
        m = tr[c].mean()
        filled = a[c].fillna(m)
        sd = tr[c].fillna(m).std(ddof=0) or 1.0
        feats.append((filled - m) / sd)
    for c in ["gt", "kv"]:
        for lv in sorted(tr[c].dropna().unique()):
            feats.append((a[c] == lv).astype(float))
    x = np.column_stack([np.ones(len(a))] + [f.to_numpy() for f in feats])
    mask = (got["split"] == "train").to_numpy()
    beta = np.linalg.lstsq(x[mask], a["dh1"].to_numpy()[mask], rcond=None)[0]
    assert np.allclose(got["predicted"].to_numpy(), x @ beta, atol=1e-8)
    metrics = {r.split: r for r in AM.regression_metrics(AM.admissions_dh1_regression(spark, root)).collect()}
    te = got[got["split"] == "test"]
    assert math.isclose(metrics["test"].mse, ((te["dh1"] - te["predicted"]) ** 2).mean(), rel_tol=1e-9)


def test_ols_against_numpy(spark, root):
    t = pq.read_table(f"{root}/tobacco_tests.parquet").to_pandas().dropna(subset=["kgnic", "kgtar", "kgco"])
    x = np.column_stack([np.ones(len(t)), t["kgtar"], t["kgco"]])
    y = t["kgnic"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = len(y), 2
    se = np.sqrt(np.diag(resid @ resid / (n - k - 1) * np.linalg.inv(x.T @ x)))
    got = {r.term: r for r in tobacco.tobacco_ols_coefficients(spark, root).collect()}
    for name, b, s in zip(["Intercept", "kgtar", "kgco"], beta, se):
        assert math.isclose(got[name].estimate, b, rel_tol=1e-7) and math.isclose(got[name].std_error, s, rel_tol=1e-6)
    fit = tobacco.tobacco_ols_fit_statistics(spark, root).first()
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(fit.r2, r2, rel_tol=1e-9) and fit.n == n
    assert math.isclose(fit.adj_r2, 1 - (1 - r2) * (n - 1) / (n - k - 1), rel_tol=1e-9)


def _nb_brute(revs, train_ids):
    terms = {r["review_id"]: {t.lower() for t in TOKEN.findall(r["text"])} for r in revs}
    vocab = set().union(*terms.values())
    labels = sorted({r["category"] for r in revs})
    train = [r for r in revs if r["review_id"] in train_ids]
    model = {}
    for c in labels:
        docs = [terms[r["review_id"]] for r in train if r["category"] == c]
        prior = len(docs) / len(train)
        p = {t: (sum(t in d for d in docs) + 0.5) / (len(docs) + 1) for t in vocab}
        model[c] = (prior, p)
    return terms, vocab, labels, model


def test_naive_bayes_brute_force(spark):
    root = data_root("sf0.001")
    revs = pq.read_table(f"{root}/reviews.parquet").to_pylist()
    got = reviews.review_sentiment_training(spark, root).toPandas().set_index("review_id")
    terms, vocab, labels, model = _nb_brute(revs, set(got.index[got["split"] == "train"]))
    for r in revs:
        scores = {c: math.log(model[c][0]) + sum(math.log(p) if t in terms[r["review_id"]] else math.log(1 - p)
                                                 for t, p in model[c][1].items()) for c in labels}
        best = max(labels, key=lambda c: (round(scores[c], 9), c == "neg"))
        assert got.loc[r["review_id"], "predicted"] == best


def test_informative_features_and_sentences(spark):
    root = data_root("sf0.001")
    revs = pq.read_table(f"{root}/reviews.parquet").to_pylist()
    terms, vocab, labels, model = _nb_brute(revs, {r["review_id"] for r in revs})
    rows = []
    for t in vocab:
        for present in (False, True):
            qs = {c: model[c][1][t] if present else 1 - model[c][1][t] for c in labels}
            rows.append((-max(qs.values()) / min(qs.values()), t, present))
    want = [(t, pr) for _, t, pr in sorted(rows)[:30]]
    got = reviews.review_informative_features(spark, root).orderBy("rank").collect()
    assert [(r.term, r.present) for r in got] == want
    books = pq.read_table(f"{root}/books.parquet").to_pylist()
    stop = set(ENGLISH_STOP_WORDS)
    got = {(r.book_id, r.sentence_no): r for r in reviews.sentence_sentiment(spark, root).collect()}
    for b in books:
        pieces = [p for p in b["text"].lower().split(".") if p != ""]
        for i, piece in enumerate(pieces):
            words = {w for w in piece.split(" ") if w != "" and w not in stop and w in vocab}
            scores = {c: math.log(model[c][0]) + sum(math.log(model[c][1][w]) for w in words) for c in labels}
            best = max(labels, key=lambda c: (round(scores[c], 9), c == "neg"))
            assert got[(b["book_id"], i)].label == best and got[(b["book_id"], i)].n_known == len(words)
        assert sum(1 for k in got if k[0] == b["book_id"]) == len(pieces)


def test_network_gradients_and_optimizers():
    rng = np.random.default_rng(0)
    for arch, y in [(Architecture((4, 3, 2), output="softmax"), np.eye(2)[rng.integers(0, 2, 5)]),
                    (Architecture((4, 3, 3, 1), output="linear"), rng.normal(size=(5, 1)))]:
        params = arch.init(1)
        x = rng.normal(size=(5, 4))
        _, grad = arch.loss_and_grad(params, x, y)
        eps = 1e-6
        for i in rng.choice(arch.n_params, 10, replace=False):
            up, down = params.copy(), params.copy()
            up[i] += eps
            down[i] -= eps
            num = (arch.loss_and_grad(up, x, y)[0] - arch.loss_and_grad(down, x, y)[0]) / (2 * eps)
            assert abs(num - grad[i]) < 1e-5
        for opt in (Optimizer("adam"), Optimizer("rmsprop")):
            p, s = params.copy(), opt.init_state(arch.n_params)
            before = arch.loss_and_grad(p, x, y)[0]
            for _ in range(200):
                opt.step(p, arch.loss_and_grad(p, x, y)[1], s)
            assert arch.loss_and_grad(p, x, y)[0] < before


def test_digit_network_laws(spark, root):
    hist = digits.digit_classifier_training(spark, root).orderBy("epoch").collect()
    assert [h.epoch for h in hist] == [1, 2, 3, 4, 5]
    assert all(h.loss > 0 and math.isfinite(h.loss) and 0 <= h.test_accuracy <= 1 for h in hist)
    pred = digits.digit_test_predictions(spark, root).toPandas()
    assert pred["predicted"].between(0, 9).all() and pred["probability"].between(0.1, 1).all()
    assert math.isclose((pred["predicted"] == pred["label"]).mean(), hist[-1].test_accuracy)


def test_car_scaling_inverse(spark, root, tmp_path):
    got = cars.car_feature_scaling(spark, root, str(tmp_path / "params")).toPandas()
    src = pq.read_table(f"{root}/car_listings.parquet").to_pandas().set_index("listing_id").loc[got["listing_id"]]
    assert np.allclose(got["restored_km"].dropna(), src["km"].dropna())
    assert abs(got["z_price"].mean()) < 1e-9 and math.isclose(got["z_price"].std(ddof=0), 1.0, rel_tol=1e-9)


def test_car_network_predicts_test_rows(spark, root):
    got = cars.car_price_network(spark, root).toPandas()
    assert got["predicted"].notna().all() and len(got) > 0
    assert pd.Series(got["listing_id"]).is_unique


def test_multi_shard_training_repeats(spark, root):
    from pyspark.sql import functions as F

    from tessera.operators.training import prepare_shards, train_data_parallel

    rows = cars.listings(spark, root).dropna(subset=cars.FEATURES).select(
        "listing_id", *[(F.col(c) / 1000.0).alias(f"z_{c}") for c in cars.FEATURES],
        (F.col("price") / 10000.0).alias("z_target"))
    runs = []
    for _ in range(2):
        shards = prepare_shards(rows, "listing_id", 4, 1)
        assert shards.rdd.getNumPartitions() == 4
        runs.append(train_data_parallel(shards, cars._zxy, cars.ARCH, cars.OPTIMIZER, 2, 20, 1))
    assert np.array_equal(runs[0].params, runs[1].params)
    assert runs[0].history[1]["loss"] < runs[0].history[0]["loss"]


def test_every_shard_trains_in_a_task_of_its_own(spark):
    from tessera.operators.training import prepare_shards

    shards = prepare_shards(spark.range(4000), "id", 8, 3)
    held = [{r["__shard"] for r in part} for part in shards.select("__shard").rdd.glom().collect()]
    assert held == [{i} for i in range(8)]


def _enlarged(spark, table, key, copies, alter, folder):
    """The table with ``copies`` slightly altered versions of every row, stored under ``folder``."""
    rows = spark.read.parquet(f"{data_root('sf0.1')}/{table}.parquet").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    rows.withColumn(key, F.col(key) * copies + F.col("copy")).withColumns(alter).drop("copy").repartition(8).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_digit_network_learns_in_several_tasks(spark, tmp_path):
    """Images shifted down by none to two rows: enough for two shards."""
    shifted = F.expr("concat(slice(pixels, 29 - copy % 3, copy % 3), slice(pixels, 1, 28 - copy % 3))")
    root = _enlarged(spark, "digit_images", "image_id", 12, {"pixels": shifted}, tmp_path)
    trained = spark.read.parquet(f"{root}/digit_images.parquet").where("split = 'train'").count()
    assert shard_count(trained, digits.MIN_ROWS_PER_SHARD) >= 2
    assert digits.digit_classifier_training(spark, root).where("epoch = 5").first()["test_accuracy"] > 0.5


def test_car_network_learns_in_several_tasks(spark, tmp_path):
    """Every advert three times with a slightly different odometer: three shards."""
    root = _enlarged(spark, "car_listings", "listing_id", 3, {"km": F.col("km") + F.col("copy").cast("int")}, tmp_path)
    got = cars.car_price_network(spark, root).toPandas()
    assert len(got) * 4 / cars.MIN_ROWS_PER_SHARD > 2
    off = ((got["price"] - got["predicted"]) ** 2).sum() / ((got["price"] - got["price"].mean()) ** 2).sum()
    assert 1 - off >= 0.7
