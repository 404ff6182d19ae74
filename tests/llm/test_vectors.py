"""Vector search and linking against brute force, on small random vectors."""

import numpy as np

from tessera.llm.near_vectors import link_vectors
from tessera.llm.top_products import top_products


def vectors():
    draw = np.random.default_rng(3)
    rows = draw.integers(-40, 40, (300, 12)).astype(float) * draw.choice([0.1, 1, 8], (300, 1)).round(1)
    rows[50:60] = rows[40]
    rows[60:80] = rows[41] * 1.01 + draw.normal(0, 2, (20, 12))
    rows[5] = 0
    return rows


def test_top_products(spark):
    v = np.floor(vectors())
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [1.0, None])], "id long, v array<double>")
    found = top_products(table.where("id % 10 = 0"), table, k=7, lot=64).toPandas()
    for q in range(0, 300, 10):
        want = sorted((-int(s), i) for i, s in enumerate(v @ v[q]) if i != q)[:7]
        own = found[found["query_id"] == q].sort_values("rank")
        assert list(zip(-own["score"], own["vec_id"])) == want


def test_linked_vectors(spark):
    v = vectors()
    rows = [(i, i % 2 if i < 290 else None, x.tolist()) for i, x in enumerate(v)] + [(900, 1, None)]
    found = {r.id: (r.n_links, r.component_id) for r in link_vectors(
        spark.createDataFrame(rows, "id long, label int, v array<double>"), lot=32).collect()}
    unit = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    near[290:], near[:, 290:] = False, False
    np.fill_diagonal(near, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group[None], 300).min(axis=1))
    assert found == {i: (int(near[i].sum()), int(group[i])) for i in range(300)} | {900: (0, 900)}
