"""Restoring disguised words, and toxicity scores of texts the model has not seen. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from formaflow.llm.toxicity import Restorer, fit_toxicity, letter_counts, letter_model, restored_texts, with_toxicity
from tests.llm.conftest import ODD_TEXTS

PLAIN = ("the clown told a silly story while an idiot sat by the fire and the moron of the town ate his bread "
         "every loser has a better day and no trash lies in the street of the old village near the river").split()
INSULTS = ["idiot", "moron", "loser", "clown", "trash"]


def _disguise(word: str, rnd: random.Random) -> str:
    kind = rnd.randrange(3)
    if kind == 0:
        return rnd.choice(" .-").join(word)
    if kind == 1:
        return "".join({"i": "1", "o": "0", "a": "4", "s": "$", "e": "3"}.get(c, c) for c in word)
    return word[:2] + word[2] * rnd.randint(3, 7) + word[3:]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rnd, calm = random.Random(2), [w for w in PLAIN if w not in INSULTS]
    rows = []
    for i in range(900):
        words = rnd.choices(PLAIN if i % 5 == 0 else calm, k=rnd.randint(20, 60))
        if toxic := i % 5 == 0:
            words += rnd.choices(INSULTS, k=2)
            if i >= 600:
                words = [_disguise(w, rnd) if w in INSULTS else w for w in words]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_letters_are_counted_over_all_texts(spark):
    counts = letter_counts(spark.createDataFrame([(1, "ab Éc"), (2, None), (3, "abb!")], "doc_id long, text string"))
    assert counts[1, 2, 0, 27] == 1 and counts[2, 0, 27, 3] == 1 and counts[1, 2, 2, 0] == 1
    assert np.allclose(np.exp(letter_model(counts)).sum(-1), 1, atol=1e-5)


def test_disguised_words_are_restored(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows if i < 600], "doc_id long, text string")
    restore = Restorer(letter_model(letter_counts(docs)))
    for written, meant in [("1d10t", "idiot"), ("an i d i o t sat", "an idiot sat"), ("M.O.R.O.N", "moron"), ("l0$er!", "loser!"),
                           ("cloooown", "clown"), ("tr4$h", "trash"), ("The Clown", "the clown"), ("a a a a a", "a a a a a"), ("", "")]:
        assert restore(written) == meant
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in restored_texts(odd, restore).collect()}
    assert len(got) == len(ODD_TEXTS) and got[0] is None and got[4] == "one two three"


def test_unseen_disguised_insults_are_found(spark, rows):
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(5000 + i, t, 0.0) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(1, None), (None, 1), (99999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == len(rows) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.3) == y for i, _, y in rows if i >= 600]) > 0.95


def test_without_labels_of_both_kinds_the_score_is_their_share(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    one = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in with_toxicity(docs, fit_toxicity(docs, one)).collect()} == {1.0}
    assert {r.score for r in with_toxicity(docs, fit_toxicity(docs, one.limit(0))).collect()} == {0.5}
    assert with_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), one)).count() == 0
