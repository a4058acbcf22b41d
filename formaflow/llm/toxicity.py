"""Toxicity of texts whose insults may be disguised, as in "1d10t", "i d i o t" or "idiooot".

A disguise is noise on a channel. A word that may hold one becomes a lattice: a
figure or sign may stand for a letter or for itself, a space or dot between single
letters for nothing, and a letter written many times for one or two. A model of
how letters follow each other in the whole corpus finds the likeliest way through
(Viterbi). The words of the restored text and their beginnings go into a logistic
regression, which learned from labelled texts that were restored the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formaflow.runtime import materialize

# Letters that figures and signs often stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
# What it costs to read a sign as a letter, a gap as nothing, or a long run as one or two letters, in natural logarithms.
SIGN_COST, GAP_COST, RUN_COST = 2.0, 0.5, 0.5
_LETTER, _SIGN, _GAP = r"[^\W\d_]", "[" + re.escape("".join(SIGNS)) + "]", r"[ ._*-]"
# Three or more single characters with gaps between them.
_SPACED = re.compile(rf"(?<![^\s._*-])(?:{_LETTER}|{_SIGN})(?:{_GAP}(?:{_LETTER}|{_SIGN})){{2,}}(?![^\s.,;:!?_*-])")
# One or two signs next to letters, but not an exclamation at the end; or a letter three times in a row.
_DISGUISED = re.compile(rf"(?<!{_SIGN}){_SIGN}{{1,2}}{_LETTER}|{_LETTER}[013457@$]{{1,2}}(?!{_SIGN})|({_LETTER})\1\1")
_RUN = re.compile(r"(.)\1*", re.DOTALL)

# 0 stands for everything that isn't a letter, 27 for letters other than a to z.
SYMBOLS, ORDER = 28, 4
_CODES = np.zeros(256, np.uint8)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[0xC3:0xE0] = 27
CHUNK = 1 << 20

_WORD = re.compile(rf"{_LETTER}+")
BEGINNINGS = (3, 4, 5, 6)
BUCKETS = 1 << 20
SAMPLED_DOCS = 12_000
FEATURES = 500
LEAST_DOCS = 3
REMEMBERED = 300_000


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each four symbols follow each other in all texts; the driver holds 28^4 numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            nothing, gap = (pa.scalar(x, pa.large_string()) for x in ("", " "))
            texts = pc.binary_join_element_wise(batch["text"].fill_null("").cast(pa.large_string()), nothing, gap)
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            codes = _CODES[raw[(raw & 0xC0) != 0x80]]
            for i in range(0, len(codes) - ORDER + 1, CHUNK):
                a, b, c, d = (codes[i + k:][:min(CHUNK, len(codes) - i - ORDER + 1)].astype(np.int64) for k in range(ORDER))
                total += np.bincount(((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS + d, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["run", "n"])

    counts = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SYMBOLS**ORDER)
    total[counts["run"].to_numpy(int)] = counts["n"]
    return total.reshape((SYMBOLS,) * ORDER)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol after each three, leaning on shorter contexts where a longer one is rare."""
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for known in range(ORDER):
        n = counts.sum(axis=tuple(range(ORDER - 1 - known)))
        p = (n + 5 * p) / (n.sum(-1, keepdims=True) + 5)
    return np.log(p).astype(np.float32)


def _readings(written: str, times: int) -> list[tuple[str, float]]:
    """What a run of one character may mean, and the cost of each reading."""
    own = [(written * times, 0.0)]
    if written.isalpha():
        return own + [(written, RUN_COST), (written * 2, RUN_COST)] if times > 2 else own
    if written in SIGNS and times < 3:
        return own + [(letter * n, SIGN_COST) for letter in SIGNS[written] for n in range(1, times + 1)]
    return own + [("", GAP_COST)] if times == 1 and re.match(_GAP, written) else own


@dataclass
class Restorer:
    """Reads disguised words as ``model``, the log-probabilities of symbols, finds likeliest."""

    model: np.ndarray

    @cached_property
    def _costs(self) -> memoryview:
        return memoryview(np.ascontiguousarray(self.model).ravel())

    def __call__(self, text: str) -> str:
        """The text in lower case, its disguised words restored."""
        return re.sub(r"\S+", lambda found: self.word(found[0]), self.joined(text))

    def joined(self, text: str) -> str:
        """The text in lower case, words written in single letters joined. One letter over and over is no word."""
        return _SPACED.sub(lambda found: found[0] if len(set(found[0])) < 4 else self.decode(found[0]), text.lower())

    def word(self, written: str) -> str:
        return self.decode(written) if _DISGUISED.search(written) else written

    def decode(self, written: str) -> str:
        """Viterbi over the readings of each run of a character; a state is the last three symbols."""
        costs, wrap, states = self._costs, SYMBOLS ** (ORDER - 2), {0: (0.0, None)}
        for run in _RUN.finditer(written):
            after: dict[int, tuple] = {}
            for letters, cost in _readings(run[1], len(run[0])):
                codes = [int(_CODES[x.encode("utf-8", "replace")[0]]) for x in letters]
                for state, (score, path) in states.items():
                    score -= cost
                    for code in codes:
                        score += costs[state * SYMBOLS + code]
                        state = state % wrap * SYMBOLS + code
                    if state not in after or score > after[state][0]:
                        after[state] = score, (path, letters)
            states = after
        path = max((score + costs[state * SYMBOLS], state) for state, (score, _) in states.items())[1]
        path, parts = states[path][1], []
        while path:
            path, letters = path
            parts.append(letters)
        return "".join(reversed(parts))


def _buckets(restored: str) -> list[int]:
    """Numbers that stand for the words in a restored piece of text and for their beginnings."""
    return [crc32(part.encode("utf-8", "replace")) % BUCKETS for word in _WORD.findall(restored)
            for part in [f"{word} ", *(word[:n] for n in BEGINNINGS if n < len(word))]]


@dataclass
class ToxicityModel:
    """How to restore texts, and the weight of each bucket; without labels of both kinds, only the share of toxic ones."""

    share: float
    restorer: Restorer
    buckets: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()

    def features(self, texts: Iterator[str | None]) -> Iterator[Counter[int]]:
        """For each text, how often each of the model's buckets occurs, by place in ``buckets``."""
        place, known = {b: i for i, b in enumerate(self.buckets)}, {}
        for text in texts:
            found: Counter[int] = Counter()
            for written, n in Counter(self.restorer.joined(text or "").split()).items():
                if written not in known:
                    if len(known) > REMEMBERED:
                        known.clear()
                    known[written] = [place[b] for b in _buckets(self.restorer.word(written)) if b in place]
                for i in known[written]:
                    found[i] += n
            yield found

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        if not self.weights:
            return np.array([self.share for _ in texts])
        x = [sum(self.weights[i] * np.log1p(n) for i, n in found.items()) for found in self.features(texts)]
        return _logistic(np.array(x, float) + self.weights[-1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a pull to zero on all weights but the last, which stands alone."""
    x = np.c_[x, np.ones(len(x))]
    w, pull = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, 1e-3), 1e-6]
    for _ in range(15):
        p = _logistic(x @ w)
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + np.diag(pull), x.T @ (y - p) / len(y) - pull * w)
    return w


def _information(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """How much a bucket's documents say about the label: the log-likelihood ratio against no connection."""
    share = (toxic + clean) / F.lit(float(n_toxic + n_clean))
    cells = [(toxic, share * n_toxic), (clean, share * n_clean), (n_toxic - toxic, (1 - share) * n_toxic),
             (n_clean - clean, (1 - share) * n_clean)]
    return sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks 1 or 0.

    The letters are counted in all ``docs``. The regression uses at most
    ``SAMPLED_DOCS`` labelled documents, picked by a hash of their id, and the
    ``FEATURES`` buckets that tell most about them. Null labels are left out.
    """
    restorer = Restorer(letter_model(letter_counts(docs)))
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCS))
    # At most SAMPLED_DOCS rows of two numbers.
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    counts = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    share = n_toxic / (n_toxic + n_clean) if counts else 0.5

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                words = set(restorer.joined(text.as_py() or "").split())
                total[label, list({b for w in words for b in _buckets(restorer.word(w))})] += 1
        used = np.flatnonzero(total.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[1, used], total[0, used])], ["bucket", "toxic", "clean"])

    if not (n_toxic and n_clean):
        return ToxicityModel(share, restorer)
    found = (texts.mapInArrow(occurring, "bucket long, toxic long, clean long")
             .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter(F.col("toxic") + F.col("clean") >= LEAST_DOCS))
    told = _information(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    model = ToxicityModel(share, restorer, tuple(r.bucket for r in found.orderBy(told.desc(), "bucket").limit(FEATURES).collect()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted(f.items()) for f in model.features(t.as_py() for t in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([[i for i, _ in r] for r in rows], pa.list_(pa.int32())),
                 pa.array([[n for _, n in r] for r in rows], pa.list_(pa.int64()))], ["toxic", "places", "times"])

    rows = sorted(map(tuple, texts.mapInArrow(measure, "toxic int, places array<int>, times array<long>").collect()))
    x = np.zeros((len(rows), len(model.buckets)))
    for i, (_, places, times) in enumerate(rows):
        x[i, places] = np.log1p(times)
    return ToxicityModel(share, restorer, model.buckets, tuple(_fit(x, np.array([r[0] for r in rows])).tolist()))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from the whole text alone; null counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def restored_texts(docs: DataFrame, restorer: Restorer) -> DataFrame:
    """(doc_id, text) with disguised words restored, in lower case; null stays null."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else restorer(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(restore, "doc_id long, text string")
