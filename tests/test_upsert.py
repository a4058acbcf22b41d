"""The upsert operator equals a row-by-row dictionary model, under any partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from formaflow.operators.upsert import upsert

rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 9))),
                max_size=12)


def model(target, batch):
    table = {k: {"v": v, "born": born} for k, v, born in target}
    for seq, (k, v) in enumerate(batch):
        if k in table:
            table[k]["v"] = v
        else:
            table[k] = {"v": v, "born": seq}
    return sorted((k, r["v"], r["born"]) for k, r in table.items())


@settings(max_examples=25, deadline=None)
@given(target_keys=st.lists(st.integers(0, 5), unique=True, max_size=4), batch=rows,
       parts=st.integers(1, 4))
def test_upsert_matches_model(spark, target_keys, batch, parts):
    target = [(k, k * 10, -1 - k) for k in target_keys]
    tdf = spark.createDataFrame(target, "k int, v int, born int")
    bdf = spark.createDataFrame([(k, v, seq, seq) for seq, (k, v) in enumerate(batch)],
                                "k int, v int, born int, seq int").repartition(parts)
    got = upsert(tdf, bdf.select("k", "v", "born", "seq"), ["k"], ["seq"], ["v"],
                 first=["born"]).collect()
    assert sorted(tuple(r) for r in got) == model(target, batch)


def test_incoming_null_overwrites(spark):
    tdf = spark.createDataFrame([(1, 5, 0)], "k int, v int, born int")
    bdf = spark.createDataFrame([(1, None, 9, 0)], "k int, v int, born int, seq int")
    assert upsert(tdf, bdf, ["k"], ["seq"], ["v"], first=["born"]).collect()[0].v is None
