"""Packed sequences hold every id once, leave no room, and put related texts together."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from formaflow.llm.packing import Index, fill_windows, pack


def _rows(n):
    rnd = random.Random(4)
    for i in range(n):
        topic = rnd.randrange(20) * 1000
        yield i, [topic + rnd.randrange(300) if rnd.random() < 0.7 else rnd.randrange(50) for _ in range(int(10 ** rnd.uniform(0, 3.8)))]


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark):
    docs = dict(_rows(400)) | {5001: [], 5002: [7], 5003: [5] * 2048, 5004: [6] * 4096}
    rows = [(d, bytearray(np.array(x, "<u4").tobytes()), 1) for d, x in docs.items()]
    got = pack(spark.createDataFrame(rows, "doc_id long, ids binary, start int")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        assert r.doc_tokens == len(docs[r.doc_id])
    for doc_id, ids in docs.items():
        joined = []
        for start, part in sorted(pieces[doc_id]):
            assert start == len(joined) and part
            joined += part
        assert joined == ids
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 2048 and end & (end - 1) == 0


def test_scores_are_bm25():
    texts = [np.array(t, np.uint32) for t in ([1, 1, 2], [2, 3], [4, 5, 6, 7], [1, 9], [8], [8, 5])]
    mean, got = np.mean([len(t) for t in texts]), Index(texts).scores(texts[0])
    for text, score in zip(texts, got):
        want = 0.0
        for term in {1, 2}:
            df, tf = sum(term in t for t in texts), int((text == term).sum())
            idf = max(0.0, math.log((6 - df + 0.5) / (df + 0.5)))
            want += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / mean))
        assert abs(score - want) < 1e-9


def test_neighbours_share_a_topic():
    texts = [np.array(x[:900], np.uint32) for _, x in _rows(400) if len(x) > 100]
    topic = [int(np.median(t[t >= 50] // 1000)) for t in texts]
    same = [topic[w[0][0]] == topic[t] for w in fill_windows(texts) for t, _, _ in w[1:]]
    assert np.mean(same) > 0.6


def test_narrow_ids_pack_like_wide_ones(spark):
    texts = [np.random.default_rng(i).integers(0, 60_000, i * 37 % 5000) for i in range(200)]
    wide, narrow = (pack(spark.createDataFrame([(i, t.astype(f"<u{width}").tobytes()) for i, t in enumerate(texts)],
                                               "doc_id long, ids binary"), width).collect() for width in (4, 2))
    assert sorted(wide) == sorted(narrow)


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "doc_id long, ids binary")).count() == 0
