"""Image operations against NumPy on the small digit table."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import images as I
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data():
    root = data_root("sf0.001")
    rows = pq.read_table(f"{root}/digit_images.parquet").to_pylist()
    return root, {r["image_id"]: (np.array(r["pixels"], dtype=np.int64), r["label"], r["split"]) for r in rows}


def _by_id(df):
    return {r["image_id"]: r for r in df.collect()}


def test_elementwise(spark, data):
    root, imgs = data
    for i, r in _by_id(I.image_pixel_arithmetic(spark, root)).items():
        assert np.array_equal(r["plus_scalar"], imgs[i][0] + 2)
        assert np.array_equal(r["plus_vector"], imgs[i][0] + np.arange(28))
    for i, r in _by_id(I.image_threshold_checks(spark, root)).items():
        m = imgs[i][0]
        assert np.array_equal(r["binary"], (m >= 128).astype(int))
        assert r["any_over"] == bool((m > 128).any()) and r["all_under"] == bool((m < 128).all())


def test_shapes_and_sums(spark, data):
    root, imgs = data
    for i, r in _by_id(I.image_crop_and_reshape(spark, root)).items():
        m = imgs[i][0]
        assert np.array_equal(r["crop"], m[4:24, 4:24]) and np.array_equal(r["flat"], m.ravel())
        assert (r["n_rows"], r["n_cols"], r["size"]) == (28, 28, 784)
    for i, r in _by_id(I.image_axis_sums(spark, root)).items():
        m = imgs[i][0]
        assert np.array_equal(r["row_sums"], m.sum(1)) and np.array_equal(r["col_sums"], m.sum(0))
        assert np.array_equal(r["profile"], np.concatenate([m.sum(1), m.sum(0)]))


def test_label_totals_and_templates(spark, data):
    root, imgs = data
    for r in I.label_pixel_totals(spark, root).collect():
        ms = [m for m, lab, _ in imgs.values() if lab == r["label"]]
        assert r["n"] == len(ms) and np.array_equal(r["total"], sum(ms))
    templates = {}
    for m, lab, split in imgs.values():
        if split == "train":
            templates.setdefault(lab, []).append(m.ravel())
    got = I.image_dot_similarity(spark, root).collect()
    assert len(got) == sum(1 for v in imgs.values() if v[2] == "test") * len(templates)
    for r in got:
        want = float(imgs[r["image_id"]][0].ravel() @ np.mean(templates[r["label"]], axis=0))
        assert abs(r["dot"] - want) <= 1e-9 * max(1.0, abs(want))


def test_summaries_and_products(spark, data):
    root, imgs = data
    for i, r in _by_id(I.image_pixel_summaries(spark, root)).items():
        f = imgs[i][0].ravel()
        assert abs(r["mean"] - f.mean()) < 1e-12 and r["max"] == f.max() and r["n_nonzero"] == np.count_nonzero(f)
        assert r["nonzero_positions"] == list(np.nonzero(f)[0]) and abs(r["rms"] - np.sqrt((f ** 2).mean())) < 1e-9
    for i, r in _by_id(I.image_matrix_product(spark, root)).items():
        m = imgs[i][0]
        assert np.array_equal(r["transpose"], m.T) and np.array_equal(r["gram"], m @ m.T)
