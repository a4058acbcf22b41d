"""Near copies of documents by 64-bit SimHash fingerprints.

Two fingerprints within ``2 r`` bits of each other have a common variant that
lies within ``r`` bits of both: change half of the differing bits. So every
distinct fingerprint takes part with all its variants within half the maximum
distance, and fingerprints that meet on a variant are linked.

The variants (2,081 for each fingerprint at 4 bits) do not travel. They are
dealt out by their leading bits: a fingerprint is sent once to each range of
variants that it can reach, and the task that owns the range lists the
variants there, a slice at a time. What meets on one variant is linked in a
star, never in pairs, which is enough as all of it is near each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formaflow.llm.batches import in_small_batches
from formaflow.operators.components import linked_components
from formaflow.runtime import materialize

SEED = 42
SLICE = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text shorter than
    a shingle is one shingle; one without words, or null, has fingerprint 0. A
    bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][:len(last)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, *more: str) -> DataFrame:
    """(doc_id, fp, ...) for every row, fp being the 64 bits as a signed long; ``more`` names long columns to keep."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64)), *[batch[c] for c in more]],
                                             ["doc_id", "fp", *more])

    return in_small_batches(docs).select("doc_id", "text", *more).mapInArrow(compute, ", ".join(f"{c} long" for c in ("doc_id", "fp", *more)))


@cache
def _ball(bits: int, radius: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``radius`` of them set."""
    return np.array([sum(1 << b for b in chosen) for n in range(radius + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _variants(fps: np.ndarray, prefix: int, low: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The variants whose bits above the lowest ``low`` are ``prefix``, each with its fingerprint's index."""
    spent = np.bitwise_count((fps >> np.uint64(low)) ^ np.uint64(prefix))
    for n in range(radius + 1):
        index, flips = np.flatnonzero(spent == n), _ball(low, radius - n)
        for some in np.array_split(index, len(index) * len(flips) // SLICE + 1):
            rest = fps[some] & np.uint64((1 << low) - 1)
            yield (rest[:, None] ^ flips).ravel(), np.repeat(some, len(flips))


def _meet(fps: np.ndarray, prefix: int, low: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stars of links between fingerprints that have a common variant with this prefix.

    Where many fingerprints crowd together, the variants are taken in several
    turns, each for those with one remainder of their hash, to bound the memory.
    """
    turns = 1 + sum(len(v) for v, _ in _variants(fps, prefix, low, radius)) // SLICE
    for turn in range(turns):
        parts = [(v, i) for v, i in _variants(fps, prefix, low, radius)] if turns == 1 else [
            (v[own], i[own]) for v, i in _variants(fps, prefix, low, radius)
            for own in [(v * MIX >> np.uint64(32)) % np.uint64(turns) == turn]]
        variants, source = (np.concatenate(x) for x in zip(*parts))
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(shared):
            hit = np.flatnonzero(np.isin(variants, shared))
            hit = hit[np.lexsort((source[hit], variants[hit]))]
            value, member = variants[hit], source[hit]
            begins = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            head = np.repeat(member[begins], np.diff(np.r_[begins, len(member)]))
            links = np.unique((member * len(fps) + head)[member != head])
            yield fps[links // len(fps)], fps[links % len(fps)]


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other, directly or by others.

    ``distinct`` has one column, fp, without repeats. The number of leading
    bits grows with its rows, so that a range's share stays the same.
    """
    radius = max_bits // 2
    if max_bits % 2:
        raise ValueError("the maximum distance must be even, so that it has a middle")
    bits = max(4, distinct.count().bit_length() - 8)
    low, flips = 64 - bits, _ball(bits, radius)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.asarray(batch["fp"]).view(np.uint64)
            prefix = (fps >> np.uint64(low))[:, None] ^ flips
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.ravel().astype(np.int64)), pa.array(np.repeat(fps, len(flips)).view(np.int64))],
                ["prefix", "fp"])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        fps = np.sort(table["fp"].to_numpy().view(np.uint64))
        found = list(_meet(fps, key[0].as_py(), low, radius))
        a, b = (np.concatenate([x[i] for x in found] or [fps[:0]]) for i in (0, 1))
        near = np.bitwise_count(a ^ b) <= max_bits
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return (distinct.mapInArrow(send, "prefix long, fp long")
            .groupBy("prefix").applyInArrow(meet, "a long, b long"))


def _groups(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(fp, first) for each fingerprint: the smallest value of ``first`` among all rows of its group of near copies."""
    firsts = materialize(prints.groupBy("fp").agg(F.min(first).alias("first")))
    links = near_fingerprints(firsts.select("fp"), max_bits)
    groups = linked_components(links).withColumnRenamed("node", "fp")
    named = firsts.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return named.drop("first").join(smallest, "component").select("fp", "first")


def near_copies(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart. Documents without words share fingerprint 0 and are
    linked like any others; repeated rows stay; a null doc_id never names a
    component that has another.
    """
    prints = materialize(fingerprints(docs, shingle))
    return (prints.join(_groups(prints, F.col("doc_id"), max_bits), "fp")
            .select("doc_id", "fp", F.col("first").alias("component_id")))


def drop_near_copies(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents without near copies: of each group, one row with the smallest doc_id stays.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    prints = materialize(fingerprints(rows, shingle, "_row"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = _groups(prints, first, max_bits).select("first._row").distinct()
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
