"""The quality score on made-up good and bad texts that the model has not seen."""

from __future__ import annotations

import random

import numpy as np

from formaflow.llm.quality import fit_quality, keep_good, with_scores
from tests.llm.conftest import ODD_TEXTS


def _made_up(i: int) -> tuple[str, int]:
    rnd = random.Random(i)
    words = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randint(2, 9))) for _ in range(rnd.randint(30, 200))]
    return (" ".join(words).capitalize() + ".", 1) if i % 4 else ("!! ".join(w.upper() for w in words), 0)


def test_unseen_texts_are_told_apart(spark):
    rows = [(i, *_made_up(i)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000 + i, t, "x") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows[:800]] + [(3, None, 1), (9999, 1, 1), (None, 0, 1)],
                                   "doc_id long, quality int, text string")
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in with_scores(docs, model).collect()}
    assert len(got) == 1200 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows[800:]]) > 0.98
    kept = keep_good(docs, model, 0.3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.3}
    again = fit_quality(docs.repartition(7), labels.repartition(3))
    assert again.good == model.good and np.allclose(again.curve, model.curve)


def test_without_labels_of_both_kinds_the_score_is_their_share(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in with_scores(docs, fit_quality(docs, none)).collect()} == {0.5}
    good = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in with_scores(docs, fit_quality(docs, good)).collect()} == {1.0}
    assert with_scores(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0
