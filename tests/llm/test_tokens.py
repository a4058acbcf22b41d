"""Token ids equal the tokenizer's own, and survive a round trip through compressed files."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formaflow.llm import huffman, tokens
from formaflow.llm.token_files import read_token_files, write_token_files
from tests.llm.conftest import ODD_TEXTS


_TEXT = st.lists(st.sampled_from([*"abZ.-%é'st1,! \t\n\x0b\x1c\x1f\x85\xa0\u3000中 ", "<|endoftext|>"]), max_size=30).map("".join)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.none() | _TEXT, max_size=5), limit=st.sampled_from([30, 10_000]))
def test_word_by_word_equals_the_whole_text(tokenizer, texts, limit):
    tokens.REMEMBERED_BYTES, before = limit, tokens.REMEMBERED_BYTES
    try:
        got = tokens.encoder(tokenizer)(pa.array(["x", *texts], pa.string()).slice(1), b"endx").to_pylist()
    finally:
        tokens.REMEMBERED_BYTES = before
    plain = Tokenizer.from_file(tokenizer)
    want = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() + b"endx" for t in texts]
    assert got == want


@settings(max_examples=60, deadline=None)
@given(counts=st.lists(st.integers(0, 10**9), min_size=1, max_size=60), limit=st.integers(6, 20))
def test_codes_are_prefix_free_short_and_decode(counts, limit):
    counts = np.array(counts)
    lengths = huffman.code_lengths(counts, limit)
    used = np.flatnonzero(counts)
    assert (lengths[counts == 0] == 0).all() and lengths.max() <= limit
    if len(used) > 1:
        assert sum(2.0 ** -int(n) for n in lengths[used]) == 1
    ids = np.random.default_rng(1).choice(used, 1000).astype(np.uint32) if len(used) else np.zeros(0, np.uint32)
    bits, offsets = huffman.encode(ids, lengths, huffman.canonical_codes(lengths), 128)
    assert huffman.decode(bits, offsets, len(ids), huffman.decode_tables(lengths), 128).tolist() == ids.tolist()


def test_unlimited_lengths_cost_as_much_as_huffman():
    import heapq
    counts = np.array([random.Random(2).randrange(1, 5000) for _ in range(200)])
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert int((counts * huffman.code_lengths(counts, 20)).sum()) == cost


@pytest.mark.parametrize("width", [2, 4])
def test_files_give_back_every_document(spark, tokenizer, tmp_path, width):
    rows = [(i * 3 - 9, t, "extra") for i, t in enumerate(ODD_TEXTS)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    write_token_files(tokens.with_ids(docs, tokenizer, 2, width), str(tmp_path / "set"), width)
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "set")).collect()}
    plain, start = Tokenizer.from_file(tokenizer), 0
    for doc_id, text, _ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id].start == start
        assert zlib.crc32(got[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(rows)


def test_no_documents_give_empty_files(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(tokens.with_ids(docs, tokenizer, 2), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
