"""Canonical length-limited Huffman codes over integer ids, with blocks that decode in parallel lanes."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol under a longest allowed length; 0 for a count of 0.

    Package-merge: in each of ``limit`` lists the symbols, sorted by count, are
    merged with pairs made of the list before. The cheapest items of the last
    list, and of the pairs among them in turn, say how long each code is.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves, pairs, lists = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([leaves, pairs])
        rank = np.argsort(items, kind="stable")
        lists.append(rank < len(leaves))
        items = items[rank]
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(lists):
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), so that the lengths alone define them."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    for n in range(1, int(lengths.max(initial=0)) + 1):
        code <<= n - before
        symbols = np.flatnonzero(lengths == n)
        codes[symbols] = np.arange(code, code + len(symbols), dtype=np.uint64)
        code, before = code + len(symbols), n
    return codes


def decode_tables(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every pattern of the next (longest length) bits."""
    longest = int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    width = 1 << (longest - lengths[used].astype(np.int64))
    symbols, steps = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.uint8)
    symbols[:width.sum()] = np.repeat(used, width)
    steps[:width.sum()] = np.repeat(lengths[used], width)
    return symbols, steps, longest


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, lane: int) -> tuple[bytes, np.ndarray]:
    """The packed bits, and the bit offset at which every ``lane``-th id begins."""
    size = lengths[ids].astype(np.int64)
    start = np.cumsum(size) - size
    bits = codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
    word = start >> 5
    words = np.zeros(int(word[-1]) + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] |= np.bitwise_or.reduceat(bits >> np.uint64(32), first)
        words[word[first] + 1] |= np.bitwise_or.reduceat(bits & np.uint64(0xFFFFFFFF), first)
    packed = words.astype(">u4").tobytes()[:-(-int(size.sum()) // 8)]
    return packed, start[::lane].astype("<u4")


def decode(packed: bytes, offsets: np.ndarray, n: int, tables: tuple, lane: int) -> np.ndarray:
    """The ``n`` ids of a block: all its checkpoints are decoded side by side, one id of each at a time."""
    symbols, steps, longest = tables
    raw = np.frombuffer(packed + bytes(8), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at, last = offsets.astype(np.int64), len(window) - 1
    out = np.zeros((lane, len(at)), "<u4")
    for i in range(min(lane, n)):
        bits = window[np.minimum(at >> 3, last)] >> (32 - longest - (at & 7)).astype(np.uint32)
        bits &= np.uint32((1 << longest) - 1)
        out[i] = symbols[bits]
        at += steps[bits]
    return out.T.reshape(-1)[:n]
