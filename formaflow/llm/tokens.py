"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formaflow.llm.batches import in_chunks, in_small_batches
from formaflow.runtime import new_folder

# A space after white space; elsewhere a text may be cut before each space.
_RUN_OF_SPACE = r"[\s\x0b\x{85}\p{Z}] "
# Letters that nothing but ASCII other than letters follows: tokenizers always cut there.
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\x00-@\[-`{-\x7f]|\Z)")
# Byte-level vocabularies spell bytes that do not print as the characters from 256 on, in order.
_SPELLING = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_SPACE = chr(_SPELLING[32])
_ID = attrgetter("id")
REMEMBERED_BYTES = 64 << 20
ENDINGS = 50_000
TEXTS_AT_ONCE = 4_000


class Encoder:
    """Encodes texts word by word, remembering the ids of words.

    Byte-level tokenizers split a text before the space that follows a word,
    before they do anything else, so a text's ids are those of its words in a
    row, each with its space. Texts with runs of white space or with the string
    of a special token are encoded as they are. The letters that begin a word are
    one piece to the tokenizer, so they go straight to its model. Words are held
    and looked up in Arrow arrays; only new ones become Python strings.
    """

    def __init__(self, path: str, width: int):
        self.kind = {2: "H", 4: "I"}[width]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_it_is = "|".join([_RUN_OF_SPACE, *special])
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.endings: dict[str, bytes] = {"": b""}

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of different words. If too many are remembered, only those among them stay."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            kept = pc.index_in(words, value_set=self.words).drop_null()
            self.words, self.ids = self.words.take(kept), self.ids.take(kept)
        at = pc.index_in(words, value_set=self.words)
        new, known = words.filter(at.is_null()), len(self.words)
        self.ids = pa.concat_arrays([self.ids, pa.array(self._encode(new.to_pylist()), pa.binary())])
        self.words = pa.concat_arrays([self.words, new])
        place = np.array(at.fill_null(-1))
        place[place < 0] = known + np.arange(len(new))
        return self.ids.take(pa.array(place))

    def _encode(self, words: list[str]) -> list[bytes]:
        if len(self.endings) > ENDINGS:
            self.endings = {"": b""}
        ends = [found.end() if (found := _LETTERS.match(word)) else 0 for word in words]
        endings = {word[end:] for word, end in zip(words, ends)}.difference(self.endings)
        for ending, found in zip(endings, self.tokenizer.encode_batch_fast(list(endings), add_special_tokens=False)):
            self.endings[ending] = array(self.kind, found.ids).tobytes()
        letters: dict[str, bytes] = {"": b""}
        for word, end in zip(words, ends):
            if (start := word[:end]) not in letters:
                spelled = (start.replace(" ", _SPACE) if start.isascii() else
                           start.encode().decode("latin-1").translate(_SPELLING))
                letters[start] = array(self.kind, map(_ID, self.model.tokenize(spelled))).tobytes()
        return [letters[word[:end]] + self.endings[word[end:]] for word, end in zip(words, ends)]

    def __call__(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Each text's ids and then ``end``, as packed integers of the encoder's width; null counts as empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.as_it_is)
        some = texts.filter(whole).to_pylist()
        plain = [array(self.kind, x.ids).tobytes() + end for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        place = np.argsort(np.argsort(np.asarray(whole), kind="stable"))
        return pa.concat_arrays([self._by_words(texts.filter(pc.invert(whole)), end), pa.array(plain, pa.binary())]).take(pa.array(place))

    def _by_words(self, texts: pa.Array, end: bytes) -> pa.Array:
        split = pc.split_pattern(texts, " ")
        begins = np.asarray(split.offsets)
        begins = begins - begins[0]
        later, first = split.flatten().dictionary_encode(), split.flatten().take(pa.array(begins[:-1])).dictionary_encode()
        spaced = pc.binary_join_element_wise("", later.dictionary, " ")
        ids = pa.concat_arrays([self._look_up(spaced), self._look_up(first.dictionary), pa.array([end], pa.binary())])
        codes = np.array(later.indices)
        codes[begins[:-1]] = np.asarray(first.indices) + len(later.dictionary)
        pieces = ids.take(pa.array(np.insert(codes, begins[1:], len(ids) - 1)))
        # The pieces lie in a row, so a text's ids run from its first piece to its last.
        ends = np.asarray(np.frombuffer(pieces.buffers()[1], np.int32)[begins + np.arange(len(begins))])
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.tobytes()), pieces.buffers()[2]])


@cache
def encoder(path: str, width: int = 4) -> Encoder:
    """This process's encoder for a tokenizer file; workers keep it from task to task."""
    return Encoder(path, width)


def with_ids(docs: DataFrame, tokenizer: str, end_id: int, width: int = 4) -> DataFrame:
    """(doc_id, ids) for every row: the text's ids and then ``end_id``, as packed little-endian integers.

    ``width`` is their number of bytes, 4 or 2; two hold ids below 65,536. A null or empty text has the end id alone. Repeated rows stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer, width), np.array([end_id], f"<u{width}").tobytes()
        for part in in_chunks(batches, TEXTS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids_of(part["text"], end)], ["doc_id", "ids"])
            # Workers share an executor's memory, so what the pool holds in reserve goes back.
            pa.default_memory_pool().release_unused()

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def stored_ids(ids: DataFrame) -> DataFrame:
    """The rows read from a table in the shared folder; zstandard halves what token ids take."""
    folder = new_folder(ids.sparkSession, "ids")
    ids.write.option("compression", "zstd").parquet(folder)
    return ids.sparkSession.read.schema(ids.schema).parquet(folder)
