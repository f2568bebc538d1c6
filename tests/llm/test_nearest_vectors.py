"""Nearest vectors against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from builders import data_dir

from tradeflow.llm import nearest_vectors as nv
from tradeflow.llm import queries


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def plain_search(chosen, rows, k=5):
    """chosen, rows: {key: vector}; cosines in double precision."""
    out = []
    for q, v in chosen.items():
        v = np.array(v, float)
        near = []
        for key, w in rows.items():
            if key != q and len(w) == len(v):
                w = np.array(w, float)
                near.append((-(v * w).sum() / np.sqrt((v * v).sum() * (w * w).sum()), key))
        out += [(q, rank, key, -score) for rank, (score, key) in enumerate(sorted(near)[:k], 1)]
    return out


def assert_same(got, expected):
    got, expected = sorted(map(tuple, got)), sorted(expected)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=0, atol=1e-12)


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [1.0, None]), (8, [float("nan"), 1.0]),
        (9, [float("inf"), 1.0]), (10, [1.0, 1.0, 1.0]), (11, [-1e-30, 1e-30]), (12, [3e30, 1e30]), (None, [1.0, 0.0]), (13, [0.0, 2.0]), (13, [0.0, 2.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'clash' AS key", "'clash' AS vector", "'clash' AS width")
    known = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id is not None and usable(r.embedding)}
    assert_same(nv.nearest_vectors(vectors, vectors).collect(), plain_search(known, known))
    assert nv.nearest_vectors(vectors.where("false"), vectors).count() == 0
    assert nv.nearest_vectors(vectors, vectors.where("false")).count() == 0


def test_crowds_and_copies_in_small_blocks(monkeypatch):
    """A vector in a third of all rows, a crowd closer together than 8-bit codes can tell, and wide vectors."""
    monkeypatch.setattr(nv, "ROWS", 7)
    monkeypatch.setattr(nv, "COLUMNS", 32)
    monkeypatch.setattr(nv, "PAIRS", 50)
    random = np.random.default_rng(1)
    for width in (3, 1500):
        crowd = 1 + 1e-4 * random.normal(size=(100, width))
        vectors = np.concatenate([np.tile(random.normal(size=width), (100, 1)), crowd, random.normal(size=(100, width))])
        keys = random.permutation(len(vectors))
        own = np.arange(0, len(keys), 10)
        found = [np.concatenate(x) for x in zip(*nv.search_tile(keys[own], vectors[own], keys, vectors, 5), strict=True)]
        got = {q: [] for q in keys[own]}
        for q, key, score in zip(*found, strict=True):
            got[q].append((-score, key))
        for q, row in zip(keys[own], vectors[own], strict=True):
            scores = (vectors * row).sum(axis=1) / np.sqrt((vectors**2).sum(axis=1) * (row**2).sum())
            near = sorted((-s, key) for s, key in zip(scores, keys, strict=True) if key != q)[:5]
            assert np.allclose([s for s, _ in sorted(got[q])], [s for s, _ in near], rtol=0, atol=1e-12)
            if q in keys[:100]:  # copies tie, so the smallest keys win
                assert [key for _, key in sorted(got[q])] == sorted(set(keys[:100]) - {q})[:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    rows = {r.vec_id: r.embedding for r in table if usable(r.embedding)}
    assert_same(queries.nearest_embeddings(spark, data_dir(scale)).collect(), plain_search({k: v for k, v in rows.items() if k % 50 == 0}, rows))
