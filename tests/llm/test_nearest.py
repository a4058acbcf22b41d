"""Nearest vectors against all pairs in numpy."""

from __future__ import annotations

import numpy as np

from formaflow.llm import nearest as nn
from formaflow.llm import vectors
from formaflow.llm.near_vectors import near_vectors


def _brute(x, ids, queries, k):
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    out = {}
    for q in queries:
        s = np.round(u @ u[ids.index(q)], 10)
        out[q] = [i for _, i in sorted((-v, i) for v, i in zip(s.tolist(), ids) if i != q)[:k]]
    return out


def _got(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_hilbert_keys_visit_every_cell_step_by_step():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = nn.hilbert_keys(cells, bits)
        path = cells[np.argsort(keys)]
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_result_is_exact_and_curves_alone_find_most(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)
    monkeypatch.setattr(nn, "QUERIES_AT_ONCE", 30)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(60, 16)), 30, axis=0) + rng.normal(size=(1800, 16)) * 0.4
    x = np.concatenate([x, np.repeat(x[:1], 200, axis=0), x[5:8] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(x)]
    # Made-up damaged vectors and two of another length.
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 0.0], [1.0, 1.0]]
    rows += [(50 * (100 + i), v, "b", 1) for i, v in enumerate(odd)] + [rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, key string, curve int")
    want = _brute(x, list(range(len(x))), range(0, len(x), 50), 5) | {5250: [5300], 5300: [5250]}
    assert _got(nn.nearest(df, "vec_id % 50 = 0", 5)) == want
    near = _got(nn.nearest(df, "vec_id % 50 = 0", 5, exact=False))
    assert np.mean([len(set(near.get(q, [])) & set(ids)) / len(ids) for q, ids in want.items()]) > 0.8
    assert nn.nearest(df.limit(0), "vec_id % 50 = 0", 5).count() == 0


def test_a_repeated_id_keeps_its_usable_vector(spark):
    rows = [(1, None, None), (1, [1.0, 0.0], "a"), (1, [float("nan"), 1.0], "a"), (2, [1.0, 0.001], "a"), (2, [0.0, 0.0], None)] * 3
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(5)
    assert [(r.query_id, r.vec_id) for r in nn.nearest(df, asks="vec_id = 1", k=3).collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in near_vectors(df, 0.98).select("vec_id", "n_links", "component_id").collect()) == [(1, 1, 1), (2, 1, 1)]
