"""Approximate and graph queries against exact brute-force answers on real data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formaflow import queries as q
from formaflow.plans import analytics as A
from formaflow.plans.catalog import Catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tables(spark, folder):
    cat = Catalog(spark, folder)
    return {
        "feedbacks": [r.asDict() for r in cat.feedbacks_table.collect()],
        "sessions": [r.asDict() for r in cat.sessions_table.collect()],
        "trainees": [r.asDict() for r in cat.trainees_table.collect()],
        "contracts": [r.asDict() for r in cat.contracts_table.collect()],
        "valid": [r.asDict() for r in cat.feedback_valid.select("session_id").collect()],
    }


def test_identity_groups_match_union_find(spark, folder, tables):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for t in tables["trainees"]:
        find(t["id"])
        keys = []
        if t["email"] is not None and t["email"].strip().lower():
            keys.append(("e", t["email"].strip().lower()))
        if None not in (t["session_id"], t["prenom"], t["nom"]):
            keys.append(("n", t["session_id"], t["prenom"].strip().lower(), t["nom"].strip().lower()))
        for k in keys:
            if k in first_by_key:
                union(t["id"], first_by_key[k])
            else:
                first_by_key[k] = t["id"]
    groups = defaultdict(list)
    for t in tables["trainees"]:
        groups[find(t["id"])].append(t["id"])
    want = {i: (min(m), len(m)) for m in groups.values() for i in m}
    got = {r.id: (r.group_id, r.group_size) for r in q.trainee_identity_groups(spark, folder).collect()}
    assert got == want


def test_heavy_sessions(spark, folder, tables):
    counts = Counter(r["session_id"] for r in tables["valid"])
    n = sum(counts.values())
    got = {r.session_id: r.est for r in q.heavy_feedback_sessions(spark, folder).collect()}
    assert all(s in got for s, c in counts.items() if c > 0.01 * n)
    assert all(counts[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_distinct_emails_within_bounds(spark, folder, tables):
    client_of = {s["id"]: s["client_id"] for s in tables["sessions"]}
    emails = defaultdict(set)
    for f in tables["feedbacks"]:
        if f["stagiaire_email"] is not None and f["session_id"] in client_of:
            emails[client_of[f["session_id"]]].add(f["stagiaire_email"])
    got = {r.client_id: r.distinct_emails for r in
           q.approx_feedback_emails_by_client(spark, folder).collect()}
    assert set(got) == set(emails)
    errors = sorted(abs(got[c] - len(e)) / len(e) for c, e in emails.items())
    assert errors[-1] <= 0.15
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_amount_quantiles_within_rank_error(spark, folder, tables):
    amounts = defaultdict(list)
    for c in tables["contracts"]:
        if c["montant_ht"] is not None:
            amounts[c["client_id"]].append(float(c["montant_ht"]))
    for r in q.approx_amount_quantiles(spark, folder).collect():
        vals = sorted(amounts[r.client_id])
        n = len(vals)
        assert r.contracts == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qq * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_sample_is_deterministic_and_near_one_percent(spark, folder, tables):
    a = sorted(tuple(r) for r in q.sample_feedback_for_review(spark, folder, seed=3).collect())
    b = sorted(tuple(r) for r in q.sample_feedback_for_review(spark, folder, seed=3).collect())
    assert a == b
    per_rating = Counter(f["note_globale"] for f in tables["feedbacks"])
    kept = Counter(note for _, note in a)
    for note, n in per_rating.items():
        assert abs(kept[note] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_near_duplicates_against_exact_jaccard(spark, folder, tables):
    import re
    docs = {}
    for f in tables["feedbacks"]:
        if f["commentaire"] is None:
            continue
        words = [w.lower() for w in re.findall(r"[^\W\d_]+", f["commentaire"])]
        if len(words) >= 50:
            docs[f["id"]] = {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
    ids = sorted(docs)
    true = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
            if len(docs[a] & docs[b]) / len(docs[a] | docs[b]) >= 0.8}
    got = {(r.id_a, r.id_b): r.similarity for r in q.near_duplicate_comments(spark, folder).collect()}
    assert len(true & set(got)) >= 0.9 * len(true)
    for (a, b), s in got.items():
        assert abs(s - len(docs[a] & docs[b]) / len(docs[a] | docs[b])) < 1e-9 and s >= 0.7


def test_histories_end_in_the_stored_tables(spark, folder, tables):
    last = {}
    for r in q.session_history(spark, folder).collect():
        if r.valid_to is None:
            last[r.id] = (r.code, r.titre, r.client_id, r.date_debut, r.date_fin, r.duree_heures,
                          r.places_max)
    assert last == {s["id"]: (s["code"], s["titre"], s["client_id"], s["date_debut"], s["date_fin"],
                              s["duree_heures"], s["places_max"]) for s in tables["sessions"]}
    names = {r.client_id: r.raison_sociale for r in q.client_name_history(spark, folder).collect()
             if r.valid_to is None}
    assert names == {r.id: r.raison_sociale for r in q.clients_table(spark, folder).collect()}


def test_topics_part_comments_by_their_words(spark):
    # Comments made up for the test: one theme is about food, the other about slides, at any length.
    themes = ["repas froid cantine dessert", "diapositives projecteur lisibles support"]
    rows = [(i, " ".join([themes[i % 2]] * (1 + i % 5))) for i in range(40)] + [(40, None)]
    got = A.comment_topic_clusters(spark.createDataFrame(rows, "id long, commentaire string"), k=2).collect()
    assert len(got) == 40 and len({(r.id % 2, r.topic) for r in got}) == 2
    assert all(set(r.leading_words.split()[:4]) == set(themes[r.id % 2].split()) for r in got)


@pytest.mark.parametrize("job", [A.low_rating_classifier, lambda rows: A.comment_topic_clusters(rows, k=2)])
def test_models_build_their_comments_once(spark, job):
    # Comments made up for the test.
    texts = ["salle trop froide", "formateur clair patient"]
    rows = spark.createDataFrame([(i, texts[i % 2], 1 + 4 * (i % 2)) for i in range(40)],
                                 "id long, commentaire string, note_globale int")
    built = spark.sparkContext.accumulator(0)

    def count(i):
        built.add(1)
        return i

    counted = rows.withColumn("id", F.udf(count, "long").asNondeterministic()("id"))
    assert job(counted).count() in (8, 40)
    assert built.value == 40
