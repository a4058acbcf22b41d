"""Source targets against a plain sharing loop, and the words taken against the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from formaflow.llm import mixing
from tests.llm.conftest import ODD_TEXTS


def _targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        above = {s: 3.0 * sizes[s] for s in rest if share[s] >= 3 * sizes[s]}
        if not above:
            return full | share
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rnd = random.Random(seed)
    rows = [(s, int(10 ** rnd.uniform(0, 5))) for s in [None, "", "b", "B", "é", "z", "\U0001F600", "a", "aa"]]
    rows += [("b", 0), ("empty", 0), ("b", 7), ("same1", 600), ("same2", 600), ("same3", 600)]
    sizes = defaultdict(int)
    for s, n in rows:
        sizes[s] += n
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(_targets(sizes))


@pytest.mark.parametrize("group", [50_000, 40])
def test_words_taken_come_near_the_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rnd = random.Random(1)
    rows = [(i, "w " * int(10 ** rnd.uniform(0, 2.3)), rnd.choice(["hot"] * 5 + ["b", "c", None]), 7) for i in range(2500)]
    rows += [(9000 + i, t, "odd", 7) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.plan_mix(docs).collect()
    assert sorted(r.doc_id for r in plan) == sorted(r[0] for r in rows)
    taken, target = Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    for source in ("hot", "b", "c", None):
        assert abs(taken[source] - target[source]) <= max(20, 0.002 * target[source]) + (group < 100) * 40
    again = {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in plan}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_long_documents_do_not_move_sources_off_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 400)
    rnd = random.Random(3)
    rows = [(i, "w " * rnd.randint(5, 300), "large" if i % 3 else f"small{i % 4}") for i in range(3000)]
    rows += [(5000 + i, "w " * 20_000, s) for i, s in enumerate(["large", "small0", "small1", "small2", "small3"])]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in plan:
        taken[r.source, r.target] += r.copies * r.size
    assert len(plan) == len(rows) and len(taken) == 5
    assert all(abs(words - target) <= 10 for (_, target), words in taken.items())


def test_word_counts_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, source string")
    got = {r.doc_id: r.size for r in mixing.plan_mix(docs).collect()}
    assert got == {i: len((t or "").encode().split()) for i, t in enumerate(ODD_TEXTS)}
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.filter("text IS NULL")).count() == 0


def test_null_and_repeated_ids_are_taken_as_planned(spark):
    rows = [(i % 7 or None, "w " * (10 + i), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned, taken = Counter(), Counter()
    for r in mixing.plan_mix(docs).collect():
        planned[r.source] += r.size * r.copies
    for r in mixing.mix(docs).collect():
        taken[r.source] += len(r.text.split())
    assert taken == planned
