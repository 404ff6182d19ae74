"""Dataset manifest, whitened embeddings and shared phrases against brute force, on small rows made up for these tests."""

import collections
import functools
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle, shared_phrases, whitening

FIELDS = ["id", "name", "size"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest(spark, levels):
    rows = [(i, f"é{i % 5}", i * 3, "b" if i < 23 else "é") for i in range(30)]
    rows += [(40, None, None, "a"), (41, "x" * 5000, 1, None), (None, "", 2, None), (42, "", 2, None), (42, "", 2, None)]
    table = spark.createDataFrame(rows, "id long, name string, size long, kind string").withColumn("row", F.lit(1)).withColumn("tree", F.lit("t"))
    found = merkle.build_manifest(table, FIELDS, "kind", "id", ["tree"], levels)
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", merkle.fold(F.sha2(F.lit("changed"), 256), F.col("proof"))).collect()
    kinds = sorted({r[3] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    own = {k: sorted((r for r in rows if r[3] == k), key=lambda r: (r[0] is not None, r[0] or 0)) for k in kinds}
    roots = {k: tree_root([leaf(r[:3]) for r in own[k]]) for k in kinds}
    root = tree_root([roots[k] for k in kinds])
    assert collections.Counter(r.leaf for r in found) == collections.Counter(leaf(r[:3]) for r in rows)
    assert {r.root for r in found} == {root} and {r.subroot for r in found} == set(roots.values())
    assert all(r.folded == root and r.changed != root and r.tree == "t" for r in found)


def test_manifest_of_one_or_no_row(spark):
    table = spark.createDataFrame([(1, "a", 2, "k")], "id long, name string, size long, kind string")
    only = merkle.build_manifest(table, FIELDS, "kind", "id").first()
    assert only.leaf == only.subroot == only.root == leaf((1, "a", 2)) and only.proof == []
    assert merkle.build_manifest(table.limit(0), FIELDS, "kind", "id").count() == 0


@pytest.mark.parametrize("spread", [[9, 5, 4, 2, 1, .5], [5, 5, 5, 1, 1, 0.5], [3, 3 - 1e-9, 3 - 2e-9, 1, 1 - 1e-12, 1e-6]])
def test_refined_eigenvectors(spread):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))[0]
    matrix = (turn * spread) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-15
    assert np.allclose(values.astype(float), spread, rtol=1e-9)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 5)) @ draw.standard_normal((5, 5)) + [0, 3, -8, 100, 0]).astype(np.float32)
    vectors[:, 4] = 2.5  # no variance
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, 0, None), (901, 0, [1.0, None]), (902, 0, [float("nan")]), (903, 0, [float("-inf"), 1.0])]
    table = spark.createDataFrame(rows + rows[:4] + odd, "id long, n int, vec array<float>")
    found = whitening.whiten(table, "vec", components=9).toPandas().sort_values("id", kind="stable")
    x = np.floor(64 * np.array([v for _, _, v in sorted(rows + rows[:4])])) + whitening.SHIFT
    x = x.astype(np.int64)
    assert found["id"].tolist() == sorted(i for i, _, _ in rows + rows[:4]) and set(found["n"]) == {304}
    assert [int(d) for d in found["deviation"]] == ((304 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.stack(found["whitened"])
    assert white.shape == (304, 4) and np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ turn[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-6
    assert np.allclose(found["explained"].iloc[0], values[:0:-1] / values.sum()) and found["identity_error"].max() < 1e-9


def test_whitening_odd_tables(spark):
    schema = "id long, vec array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec").count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "vec").collect()
    assert [(r.deviation, r.whitened) for r in same] == [(0, []), (0, [])]
    long_and_short = whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [0.0, 1e12]), (3, [])], schema), "vec").collect()
    assert len(long_and_short) == 3 and all(np.isfinite(r.whitened).all() for r in long_and_short)


def without_repeats(rows, window):
    first, out = {}, {}
    words = {i: (text or "").encode().split() for i, text in rows}
    for i, own in words.items():
        for k in range(len(own) - window + 1):
            key = tuple(own[k:k + window])
            first[key] = min(first.get(key, i), i)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


@functools.cache
def phrases():
    """Made-up prose with copies, passages shared between documents, odd spaces and one word over and over."""
    draw = random.Random(8)
    prose = [" ".join(draw.choices(["a", "b", "été", "dd", "E", "e"], k=n)) for n in (0, 1, 12, 13, 14, 60, 200, 900)]
    passage = " ".join(f"w{draw.randint(0, 50)}" for _ in range(30))
    mixed = [f"{draw.random()} {passage} {draw.random()}" for _ in range(12)] + [passage.replace(" ", "\n\t"), passage.replace(" ", " ")]
    return [None, *prose, *prose[4:], *mixed, "so " * 400, "so " * 30, prose[7][300:900], prose[6] + " " + prose[5], "x" * 100_000]


@pytest.mark.parametrize("lot", [0, 4, 2048])
def test_shared_phrases(spark, lot):
    rows = [(i, t, "clash", 1) for i, t in enumerate(phrases())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string, at int").repartition(3)
    found = {r.doc_id: (r.n_words, sum(b - a for a, b in r.removed), r.remaining)
             for r in shared_phrases.without_shared_phrases(docs, lot=lot).collect()}
    assert found == without_repeats([r[:2] for r in rows], shared_phrases.WINDOW)


def test_shared_phrases_of_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, text + " more"), (9, "new " + text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.remaining) for r in shared_phrases.without_shared_phrases(docs).collect())
    assert found == [(0, ""), (5, text), (5, text), (5, text + " more"), (9, "new")]
    assert shared_phrases.without_shared_phrases(docs.limit(0)).count() == 0
