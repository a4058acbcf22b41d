"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from formaflow.llm import spelling
from formaflow.llm.spelling import count_words, spelling_variants
from tests.llm.conftest import ODD_TEXTS


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: sorted((x for x in counts if _one_edit(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] for w, x in near.items() if x and counts[x[0]] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def _found(words) -> set[tuple]:
    rows = spelling_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_all_pairs_one_letter_apart_are_found(spark, monkeypatch):
    rnd = random.Random(3)
    counts = {"".join(rnd.choices("abeé", k=rnd.randint(5, 7))): rnd.choice([3, 4, 8, 20, 90]) for _ in range(900)}
    counts |= {"x" * 3000: 5, "x" * 3001: 10, "listen": 5, "silent": 50, "aaaaa": 7, "aaaaaa": 7, "aaaaaaa": 14, "ÿàâêî": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _found(words) == _expected(counts)
    # Blocks split into many parts give the same.
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 40)
    assert _found(words) == _expected(counts)


def test_words_of_whole_texts_with_slips(spark):
    texts = [*ODD_TEXTS, "Colour colour COLOUR color", "naïve×word ÉTÉS été Œuvre"] * 12
    counts: Counter[str] = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            if h % 3 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.word: r.n for r in count_words(docs, 4, 3, slips=3).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b")], "doc_id long, text string")
    assert spelling_variants(count_words(docs, 5, 3)).count() == 0
