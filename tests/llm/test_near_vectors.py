"""Links, counts and groups of near vectors against all pairs in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from formaflow.llm import near_vectors as nv
from formaflow.llm import vectors
from tests.test_components import _groups


@pytest.mark.parametrize("block,fan", [(1024, 16), (32, 2)])
def test_links_equal_all_pairs(spark, monkeypatch, block, fan):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(nv, "FAN_OUT", fan)
    monkeypatch.setattr(nv, "LEAF", 8)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 20)) * np.linspace(3, 0.2, 20)
    crowd = base[7] + rng.normal(size=(150, 20)) * 0.05
    near = base[:150] + rng.normal(size=(150, 20)) * rng.uniform(0.01, 0.5, (150, 1))
    x = np.concatenate([base, crowd, near, base[:5] * 3]).astype(np.float32)
    labels = [None if i % 50 == 49 else i % 3 if i >= 650 else 1 for i in range(len(x))]
    rows = [(i * 2, v.tolist(), labels[i], "x") for i, v in enumerate(x)]
    # Made-up damaged vectors: null, empty, zero, null and non-finite parts, another length, a repeated row.
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0], [2.0, 4.0]]
    rows += [(10_001 + i, v, 1, "y") for i, v in enumerate(odd)] + [rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, size string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vectors(df, 0.98).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(u @ u.T >= 0.98, 1))
    pairs = [(2 * i, 2 * j) for i, j in zip(a.tolist(), b.tolist()) if labels[i] is not None and labels[i] == labels[j]]
    pairs.append((10_007, 10_008))
    groups = _groups(pairs)
    want = {r[0]: (sum(r[0] in p for p in pairs), groups.get(r[0], r[0])) for r in rows}
    assert got == want
    assert nv.near_vectors(df.limit(0), 0.98).count() == 0
