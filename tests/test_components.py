"""Connected components against a plain union-find, long chains included."""

from __future__ import annotations

import random

from formaflow.operators.components import connected_components, linked_components


def _groups(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_random_links_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)]
    pairs += [(900, n) for n in range(901, 960)]  # one node with many links
    got = linked_components(spark.createDataFrame(pairs, "a long, b long"))
    want = {x: c for x, c in _groups(pairs).items() if any(x in p and p[0] != p[1] for p in pairs)}
    assert {r.node: r.component for r in got.collect()} == want


def test_a_chain_of_a_thousand_records_is_one_group(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    members = [(ids[i], f"k{i + d}") for i in range(1000) for d in (0, 1)] + [(5000, None)]
    got = connected_components(spark.createDataFrame(members, "id long, key string"), "id", "key")
    assert {r.id: r.group_id for r in got.collect()} == {**dict.fromkeys(ids, 0), 5000: 5000}


def test_no_links_give_no_components(spark):
    assert linked_components(spark.createDataFrame([(None, 1), (2, 2)], "a long, b long")).count() == 0
