"""Group spelling variants: words that differ by one letter, each led by a more frequent form.

Two words one edit apart have nearly the same letters. As vectors of letter
counts their squared distance is 1 where a letter was added, and 2 where one was
replaced. So words are put in blocks of equal length and equal counts of a few
groups of letters, and a block is compared only with those that one edit leads
to. One matrix product of two blocks gives the distances of all their words; of
the pairs at most two apart, the letters' places decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.runtime import materialize

# Latin-1 text with A-Z lowered and everything but letters (and U+00D7, U+00F7) made a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
HELD_WORDS = 400_000
BLOCK_LETTERS = 1 << 15
# So many words of its own block a word meets on average, at most; more letter groups make blocks smaller.
CROWD = 2_000
# Numbers without a pattern: a word's sum of them stands for its counts of letter groups.
KEYS = np.random.default_rng(13).integers(1 << 40, size=32)


def count_words(docs: DataFrame, least_length: int, least_count: int, slips: int = 0) -> DataFrame:
    """(word, n) of all texts: runs of the letters a-z and U+00C0 to U+00FF, A-Z being lowered.

    With ``slips``, about one in so many words of a document loses a letter,
    chosen by a checksum of the document's id and the word: misspellings to
    measure by. Null texts have no words; repeated rows count again.
    """
    def spelled(word: bytes, before: int) -> bytes:
        mark = crc32(word if word.isascii() else word.decode("latin-1").encode(), before)
        if mark % slips:
            return word
        at = mark % len(word)
        return word[:at] + word[at + 1:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in total]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = Counter((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                before = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in words.items():
                    if slips:
                        word = spelled(word, before)
                    if len(word) >= least_length:
                        total[word] += n
                if len(total) > HELD_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _letters(words: DataFrame) -> np.ndarray:
    """The code points of all letters in the words, at most 90, the most frequent first."""
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).filter("letter != ''").groupBy("letter").count()
    return np.array([ord(r.letter) for r in counts.orderBy(F.desc("count"), "letter").collect()], int)


def _with_keys(words: DataFrame, letters: np.ndarray, groups: int) -> DataFrame:
    """(word, n, key): equal keys mean equal counts of letters from each group. Frequent letters go round the groups."""
    keys = np.zeros(256, np.int64)
    keys[letters] = KEYS[np.arange(len(letters)) % groups]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = [int(keys[np.frombuffer(w.encode("latin-1"), np.uint8)].sum()) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key, pa.int64())], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(place, "word string, n long, key long")


class Block:
    """Words with their letter counts, and their letters from the left and from the right, padded.

    ``columns`` numbers the letters from 1. Two more columns, 1 and the squared
    length, make one product of ``of`` and ``to`` the squared distances.
    """

    def __init__(self, words: pa.StructArray, columns: np.ndarray):
        self.names, self.n = words.field("word").to_pylist(), words.field("n").to_numpy()
        self.lengths = lengths = np.array([len(w) for w in self.names])
        codes = np.frombuffer("".join(self.names).encode("latin-1"), np.uint8)
        row, width = np.repeat(np.arange(len(lengths)), lengths), int(columns.max()) + 1
        at = np.arange(len(codes)) - (np.cumsum(lengths) - lengths)[row]
        counts = np.bincount(row * width + columns[codes], minlength=width * len(lengths)).reshape(-1, width)
        # Squares of up to 2^22 are exact in single precision.
        counts = counts.astype(np.float32 if lengths.max() < 2048 else np.float64)
        squares, ones = np.square(counts).sum(1)[:, None], np.ones((len(counts), 1), counts.dtype)
        self.of, self.to = np.hstack([-2 * counts, squares, ones]), np.hstack([counts, ones, squares]).T
        self.sides = np.zeros((2, len(lengths), lengths.max() + 1), np.uint8)
        self.sides[0, row, at], self.sides[1, row, lengths[row] - 1 - at] = codes, codes


def _one_edit_apart(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) of the words of two blocks that differ by exactly one letter."""
    distance = a.of @ b.to
    i, j = np.divmod(np.flatnonzero(distance <= 2), len(b.names))
    n, m = a.lengths[i], b.lengths[j]
    # Words with the same letters are 0 apart, and no edit leads from one to the other.
    fits = distance[i, j] == 1 + (n == m)
    i, j, shorter, longer = i[fits], j[fits], np.minimum(n, m)[fits], np.maximum(n, m)[fits]
    # What is equal from the left and from the right must leave one letter of the longer word.
    width = min(a.sides.shape[2], b.sides.shape[2])
    left, right = (np.minimum((x[i, :width] == y[j, :width]).argmin(1), shorter) for x, y in zip(a.sides, b.sides))
    near = left + right >= longer - 1
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct ``words`` (word, n) that has one a letter apart.

    form is its near word with the largest n, the first in code-point order if
    several have it. Words hold letters up to U+00FF.
    """
    letters = _letters(words)
    columns = np.zeros(256, np.int64)
    columns[letters] = np.arange(len(letters)) + 1
    groups = max(2, words.count().bit_length() // 6)
    while True:
        placed = materialize(_with_keys(words, letters, groups))
        crowd = placed.groupBy("key").count().agg(F.sum(F.col("count") ** 2) / F.sum("count")).first()[0] or 0
        if crowd <= CROWD or groups == len(KEYS):
            break
        groups += 1
    # A crowded block is dealt into parts of bounded size, which are compared with each other as well.
    parts = placed.groupBy("key").agg(F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS).alias("parts"))
    blocks = materialize(placed.join(parts, "key").groupBy("key", F.pmod(F.xxhash64("word"), "parts").alias("part"))
                         .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words")))
    # One letter more, or one of another group instead: each two blocks meet by one of these steps only.
    steps = [0, *KEYS[:groups].tolist(), *[int(KEYS[j] - KEYS[i]) for j in range(groups) for i in range(j)]]
    visits = (blocks.select(F.explode(F.array(*map(F.lit, steps))).alias("step"), (F.col("key") + F.col("step")).alias("key"),
                            F.col("part").alias("from"), F.col("words").alias("visitors"))
              .join(blocks.select("key", "part"), "key").filter((F.col("step") != 0) | (F.col("from") <= F.col("part"))))
    # Little data but much work: a number of its own keeps the tasks from being merged.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = visits.repartition(tasks, "key", "part").join(blocks, ["key", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, held = None, None
        for batch in batches:
            found = []
            for row, (step, key, start, part) in enumerate(zip(*(batch[c].to_pylist() for c in ("step", "key", "from", "part")))):
                if home != (key, part):
                    home, held = (key, part), Block(batch["words"][row].values, columns)
                visitor = Block(batch["visitors"][row].values, columns)
                i, j = _one_edit_apart(visitor, held)
                if step == 0 and start == part:
                    i, j = i[i < j], j[i < j]
                for x, y, a, b in ((visitor, held, i, j), (held, visitor, j, i)):
                    order = np.lexsort((b, -y.n[b], a))
                    words, first, count = np.unique(a[order], return_index=True, return_counts=True)
                    best = b[order][first]
                    found += zip((x.names[w] for w in words), count.tolist(), (y.names[w] for w in best), y.n[best].tolist())
            columns_found = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns_found, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                             ["word", "n_near", "form", "form_n"])

    near = pairs.select("step", "key", "from", "part", "visitors", "words").mapInArrow(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def spelling_variants(words: DataFrame, more_frequent: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each of the distinct ``words`` (word, n).

    n_near counts the words one letter apart. The most frequent of them is the
    word's form, if it is at least ``more_frequent`` times as frequent, else
    null. root is where following the forms ends; a word without a form is its own.
    """
    words = materialize(words)
    led = F.col("form_n") >= F.col("n") * more_frequent
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n")))
    # Each round doubles how far a word looks ahead, and its form is at least twice as frequent at each step.
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    highest = found.agg(F.max("n")).first()[0] or 1
    for _ in range(int(highest).bit_length().bit_length()):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
