"""SimHash fingerprints and near-copy groups against plain Python over all pairs."""

from __future__ import annotations

import random

import xxhash

from formaflow.llm.simhash import drop_near_copies, fingerprint, near_copies
from formaflow.operators.components import linked_components
from formaflow.llm.simhash import near_fingerprints
from tests.llm.conftest import ODD_TEXTS
from tests.test_components import _groups


def _plain(text, n=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    assert [fingerprint(t, 4) for t in ODD_TEXTS] == [_plain(t) for t in ODD_TEXTS]


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(7)
    fps = {rnd.getrandbits(64) for _ in range(300)}
    for fp in list(fps)[:120]:  # neighbours at 1 to 6 bits, and a crowd around one fingerprint
        fps.add(fp ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))))
    crowd = next(iter(fps))
    fps |= {crowd ^ sum(1 << b for b in rnd.sample(range(64), 2)) for _ in range(300)}
    rows = [(f - (1 << 64) if f >> 63 else f,) for f in fps]
    links = near_fingerprints(spark.createDataFrame(rows, "fp long"), 4).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    signed = [r[0] for r in rows]
    want = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert _groups([tuple(x) for x in links]) == _groups(want)
    assert linked_components(spark.createDataFrame(links)).count() == len(_groups(want))


def test_documents_keep_one_of_each_group(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*ODD_TEXTS, base, base.upper(), base + " end", "another text altogether, with seven words"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fp string, component_id int")
    got = {r.doc_id: r.component_id for r in near_copies(docs, 4, 4).collect()}
    prints = [_plain(t) for t in texts]
    want = _groups([(i, j) for i in range(len(texts)) for j in range(i + 1)
                    if (prints[i] ^ prints[j]).bit_count() <= 4])
    assert got == want
    kept = drop_near_copies(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_copies(docs.limit(0), 4, 4).count() == 0


def test_null_and_repeated_ids_keep_one_row_of_each_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[2]), (1, texts[3]), (2, texts[3])]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [*zip(texts, (None, None, 1, 1))]
