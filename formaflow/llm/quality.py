"""Text quality from how well good and bad texts help to compress it.

A zstandard dictionary is built from labelled good texts and another from bad
ones. A text is compressed piece by piece with each, so that the dictionaries
matter throughout a long text. The difference of the two sizes, over the larger
one, and the better size per byte go through a logistic curve fitted on labelled
texts that built no dictionary, which makes the score a probability.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.llm.batches import in_small_batches

PIECE = 500
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
SAMPLED_DOCS = 12_000


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)] or [b""]


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class Sizes:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.by = []
        for content in (good, bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            self.by.append(zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_checksum=False,
                                                    write_content_size=False, write_dict_id=False))

    def measure(self, text: str | None) -> tuple[float, float]:
        pieces = _pieces(text)
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self.by)
        return (good - bad) / max(good, bad), min(good, bad) / (sum(map(len, pieces)) + len(pieces))


@dataclass
class QualityModel:
    """Two dictionaries and the curve; without labels of both kinds, only the share of good ones."""

    share: float
    good: bytes = b""
    bad: bytes = b""
    curve: tuple[float, ...] = ()

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        if not self.curve:
            return np.array([self.share for _ in texts])
        sizes = Sizes(self.good, self.bad)
        x = np.array([sizes.measure(t) for t in texts]).reshape(-1, 2)
        return _logistic(x @ self.curve[:2] + self.curve[2])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a slight pull to zero, by damped Newton steps."""
    centre, scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - centre) / scale, np.ones(len(x))]
    w, pull = np.zeros(3), np.array([1e-3, 1e-3, 1e-6])
    for _ in range(200):
        p = _logistic(z @ w)
        slope = z.T @ (y - p) / len(y) - pull * w
        w += 0.5 * np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(y) + np.diag(pull), slope)
    a = w[:2] / scale
    return (*a, w[2] - a @ centre)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 1 or 0.

    Uses ``SAMPLED_DOCS`` labelled documents, picked by a hash of their id: half
    build the dictionaries with their whole texts, half fit the curve. Null labels
    are left out.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(SAMPLED_DOCS))
    # At most SAMPLED_DOCS rows of three numbers.
    texts = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    builds = F.pmod(F.col("order"), F.lit(2)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch["quality"].to_pylist(), batch["text"]):
                pieces = _pieces(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())],
                                                 ["quality", "piece"])

    found: dict[int, list[bytes]] = {0: [], 1: []}
    for label, piece in texts.filter(builds).mapInArrow(cut, "quality int, piece binary").collect():
        found[label].append(bytes(piece))
    for pieces in found.values():
        pieces.sort()
        random.Random(1).shuffle(pieces)
    counts = {r.quality: r["count"] for r in chosen.groupBy("quality").count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    if not all(any(p) for p in found.values()):
        return QualityModel(share)
    good, bad = _dictionary(found[1]), _dictionary(found[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(good, bad)
        for batch in batches:
            x = np.array([sizes.measure(t.as_py()) for t in batch["text"]]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array(x[:, 0]), pa.array(x[:, 1])],
                                             ["quality", "difference", "rate"])

    fitted = np.array([tuple(r) for r in texts.filter(~builds).mapInArrow(
        measure, "quality int, difference double, rate double").collect()]).reshape(-1, 3)
    fitted = fitted[np.lexsort(fitted.T)]
    if len(set(fitted[:, 0])) < 2:
        return QualityModel(share)
    return QualityModel(share, good, bad, _fit_curve(fitted[:, 1:], fitted[:, 0]))


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from the whole text alone; null counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their columns as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(t.as_py() for t in batch["text"]) >= least))

    return in_small_batches(docs).mapInArrow(keep, docs.schema)
