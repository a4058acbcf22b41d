"""Generic operators on small made-up inputs, including one hot key."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from formaflow import schema as S
from formaflow.operators.running import running_total
from formaflow.operators.sequence import number_in_order
from formaflow.operators.sketches import heavy_hitters
from formaflow.plans.sessions import SessionRuns
from tests.session_model import run_model


@settings(max_examples=15, deadline=None)
@given(sizes=st.lists(st.integers(1, 30), min_size=1, max_size=8), parts=st.integers(1, 5))
def test_ids_follow_the_global_order(spark, sizes, parts):
    rows = [(f"f{b:02d}", ln) for b, n in enumerate(sizes) for ln in range(n, 0, -1)]
    df = spark.createDataFrame(rows, "file string, line long").repartition(parts)
    got = sorted((r.id, r.file, r.line) for r in number_in_order(df, ["file"], ["line"], "id", 10).collect())
    want = [(11 + i, f, ln) for i, (f, ln) in enumerate(sorted(rows))]
    assert got == want


def test_running_total_with_a_hot_client(spark):
    rows = [(i, 42 if i % 3 else i, dt.date(2025, 1, 1 + i % 5), i * 1.5) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, client long, d date, amount double")
    got = {r.id: r.total for r in
           running_total(df, ["client"], ["d", "id"], "amount", "total").collect()}
    for cid in {r[1] for r in rows}:
        acc = 0.0
        for r in sorted((r for r in rows if r[1] == cid), key=lambda r: (r[2], r[0])):
            acc += r[3]
            assert abs(got[r[0]] - acc) < 1e-9


def test_heavy_hitters_with_a_third_of_rows_on_one_key(spark):
    keys = [7] * 3000 + [i % 500 + 1000 for i in range(6000)] + [9] * 200 + [8] * 30
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    got = {r.k: r.est for r in heavy_hitters(df, "k", 50, 0.0075).collect()}
    exact = Counter(keys)
    n = len(keys)
    assert 7 in got and 9 in got and 8 not in got
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(exact[k] - got[k] <= n / 51 + 1 for k in got)


def _items(rows):
    cols = ["run_id", "pos", "fetched_at", "id", "code", "titre", "client_id",
            "client_raison_sociale", "date_debut", "date_fin", "duree_heures", "places_max"]
    return pd.DataFrame(rows, columns=cols)


def test_rejections_cascade_through_later_runs(spark):
    t = [dt.datetime(2025, 1, d, 9) for d in (1, 2, 3, 4)]
    ok = dict(titre="T", client_raison_sociale="Acme", date_debut="2025-03-01",
              date_fin="2025-03-10", duree_heures=7, places_max=5)

    def item(run, pos, ts, sid, code, **over):
        v = {**ok, **over}
        return (run, pos, ts, sid, code, v["titre"], 1, v["client_raison_sociale"], v["date_debut"],
                v["date_fin"], v["duree_heures"], v["places_max"])

    # Made-up runs: run 1 is invalid (capacity 0) and alone holds session 10;
    # run 2's trainees name session 10, so run 2 fails; run 3's trainees name
    # session 20, held only by run 2, so run 3 fails too; run 4 reuses run 2's
    # code for another id, which is fine once run 2 is rejected.
    items = _items([
        item(1, 0, t[0], 10, "AAA", places_max=0),
        item(2, 0, t[1], 20, "BBB"),
        item(3, 0, t[2], 30, "CCC"),
        item(4, 0, t[3], 40, "BBB"),
    ])

    def page(run, ts, session):
        return (run, 1, ts, None, 1, 1, [dict(id=run * 100, session_id=session, prenom="p",
                                              nom="n", email="e@example.org")])
    pages = pd.DataFrame([page(1, t[0], 10), page(2, t[1], 10), page(3, t[2], 20), page(4, t[3], 40)],
                         columns=["run_id", "page_no", "fetched_at", "next_cursor", "count", "total",
                                  "items"])
    runs = SessionRuns(spark.createDataFrame(items, S.SESSION_ITEMS),
                       spark.createDataFrame(pages, S.TRAINEE_PAGES))
    got = {r.run_id: r.accepted for r in runs.ingest_report().collect()}
    want = {r[0]: r[2] for r in run_model(items, pages)["report"]}
    assert got == want == {1: False, 2: False, 3: False, 4: True}


def test_crawl_page_gaps_on_made_up_pages(spark):
    from formaflow.sources.crawl import crawl_page_gaps
    ts = dt.datetime(2025, 1, 1)
    # Made-up crawl pages: run 1 misses page 2; run 2 has no last page.
    pages = spark.createDataFrame(
        [(1, 1, ts, "c1", 0, 0, []), (1, 3, ts, None, 0, 0, []), (1, 5, ts, "", 0, 0, []),
         (2, 2, ts, "x", 0, 0, [])], S.TRAINEE_PAGES)
    assert sorted(tuple(r) for r in crawl_page_gaps(pages).collect()) == [(1, 2)]
