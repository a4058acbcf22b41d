"""Pack documents into training sequences next to texts that share their words.

Documents are cut into whole windows first; what is left of each is packed. The
remainders are dealt into shards by a min-hash of their ids, which brings texts
with common words together. Each shard has a BM25 inverted index: a seed's ids
look up its best unused neighbours, which fill the window, the last one cut to
fit. So every window is full but for a shard's last, which is cut at powers of
two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.llm.tokens import stored_ids

WINDOW = 2048
SHARD_IDS = 4_000_000
SHARD_TEXTS = 100_000
K1, B = 1.2, 0.75
BEST = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
_PIECE = "doc_id long, doc_tokens long, start long, ids binary, near long"
_PACKED = "doc_id long, doc_tokens long, start long, ids binary, sequence_id long, offset long"


def cut_windows(tokens: DataFrame, width: int = 4) -> DataFrame:
    """Each document's whole windows and its remainder; ``near`` is the smallest hash among the remainder's ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(packed.as_buffer(), f"<u{width}")
                near = int((ids[len(ids) // WINDOW * WINDOW:].astype(np.uint64) * MIX >> np.uint64(1)).min(initial=2**62))
                rows += [(doc_id, len(ids), i, ids[i:i + WINDOW].tobytes(), near) for i in range(0, len(ids), WINDOW)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "doc_tokens", "start", "ids", "near"])

    return tokens.select("doc_id", "ids").mapInArrow(cut, _PIECE)


class Index:
    """BM25 weights of a shard's texts, by id; ids found in over half of the texts weigh nothing."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        doc = np.repeat(np.arange(len(texts)), sizes)
        both, tf = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + doc, return_counts=True)
        self.docs = (both % len(texts)).astype(np.int32)
        both //= len(texts)
        self.terms, self.begins, df = np.unique(both, return_index=True, return_counts=True)
        del both, doc
        self.ends = self.begins + df
        idf = np.maximum(0, np.log((len(texts) - df + 0.5) / (df + 0.5)))
        norm = tf + K1 * (1 - B + B * sizes / sizes.mean())[self.docs]
        self.weights = np.repeat(idf, df) * tf * (K1 + 1) / norm
        self.useful, self.n = idf > 0, len(texts)

    def scores(self, text: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, np.unique(text))
        at = at[self.useful[at]]
        if not len(at):
            return np.zeros(self.n)
        lists = [slice(a, b) for a, b in zip(self.begins[at].tolist(), self.ends[at].tolist())]
        return np.bincount(np.concatenate([self.docs[x] for x in lists]),
                           np.concatenate([self.weights[x] for x in lists]), self.n)

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the texts that are not wanted; the weights of the others stay."""
        kept = wanted[self.docs]
        before = np.concatenate([[0], np.cumsum(kept)])
        self.begins, self.ends = before[self.begins], before[self.ends]
        self.docs, self.weights = self.docs[kept], self.weights[kept]


def fill_windows(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Windows of (text, from, to) pieces that hold every id of the texts once.

    A window takes the seed's best neighbours that fit whole, then the best one
    that doesn't, cut to fit. If no neighbours are left, the next unused texts follow.
    """
    index, windows, following = Index(texts), [], 0
    begins, left = np.zeros(len(texts), int), np.array([len(t) for t in texts])
    for seed in range(len(texts)):
        if seed % (len(texts) // 16 + 1) == 0:
            index.keep(left > 0)
        while left[seed]:
            window, room = [], WINDOW

            def take(text: int) -> int:
                size = min(int(left[text]), room)
                window.append((text, int(begins[text]), int(begins[text]) + size))
                begins[text] += size
                left[text] -= size
                return room - size

            room = take(seed)
            if room:
                scores = index.scores(texts[seed])
                near = np.flatnonzero((scores > 0) & (left > 0))
                fits = near[left[near] <= room]
                while room and len(fits):
                    # Only the best few are sorted.
                    least = np.partition(scores[fits], -BEST)[-BEST] if len(fits) > BEST else 0
                    best = fits[scores[fits] >= least]
                    for text in best[np.lexsort((best, -scores[best]))].tolist():
                        if left[text] <= room:
                            room = take(text)
                    fits = fits[scores[fits] < least]
                    fits = fits[left[fits] <= room]
                near = near[left[near] > 0] if room else near[:0]
                if len(near):
                    room = take(int(near[np.argmax(scores[near])]))
            while room and following < len(texts):
                if left[following]:
                    room = take(following)
                following += not left[following]
            windows.append(window)
    return windows


def _powers_of_two(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a window that is not full into ones whose lengths are powers of two."""
    pieces = window[::-1]
    while size := sum(b - a for _, a, b in pieces):
        room, part = 1 << size.bit_length() - 1, []
        while room:
            text, a, b = pieces.pop()
            cut = min(b, a + room)
            part.append((text, a, cut))
            room -= cut - a
            if cut < b:
                pieces.append((text, cut, b))
        yield part


def pack(tokens: DataFrame, width: int = 4) -> DataFrame:
    """Pieces (doc_id, doc_tokens, start, ids, sequence_id, offset) of sequences of at most 2048 ids.

    ``tokens`` has (doc_id, ids) rows, ids packed as integers of ``width`` bytes;
    the pieces' ids take 4 bytes each. Every id lies in exactly one piece; a row without ids has none. Repeated rows are packed
    one by one.
    """
    pieces = stored_ids(cut_windows(tokens, width))
    total, texts = pieces.agg(F.sum(F.octet_length("ids")), F.count("ids")).first()
    shards = max(1, round((total or 0) / width / SHARD_IDS), texts // SHARD_TEXTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rest, n = TaskContext.get().partitionId() << 40, [], 0

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))],
                ["doc_id", "doc_tokens", "start", "ids", "sequence_id", "offset"])

        for batch in batches:
            full = []
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "doc_tokens", "start", "ids"))):
                if len(row[3]) == width * WINDOW:
                    ids = np.frombuffer(row[3], f"<u{width}").astype("<u4").tobytes()
                    full.append((*row[:3], ids, first + n, 0))
                    n += 1
                else:
                    rest.append(row)
            if full:
                yield packed(full)
        if not rest:
            return
        rest.sort(key=lambda row: (row[0] is not None, row[0], row[2]))
        texts = [np.frombuffer(row[3], f"<u{width}") for row in rest]
        windows = fill_windows(texts)
        if sum(b - a for _, a, b in windows[-1]) < WINDOW:
            windows[-1:] = _powers_of_two(windows[-1])
        for some in (windows[i:i + 1000] for i in range(0, len(windows), 1000)):
            rows = []
            for window in some:
                offset = 0
                for text, a, b in window:
                    doc_id, doc_tokens, start, _ = rest[text]
                    rows.append((doc_id, doc_tokens, start + a, texts[text][a:b].astype("<u4").tobytes(), first + n, offset))
                    offset += b - a
                n += 1
            yield packed(rows)

    return (pieces.repartitionByRange(shards, "near", "doc_id", "start")
            .mapInArrow(fill, _PACKED))
