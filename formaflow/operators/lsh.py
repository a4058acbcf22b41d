"""Near-duplicate texts by MinHash with banded locality-sensitive hashing.

Each text's word 3-shingles are hashed, ``bands * rows`` MinHash values are
taken per text with one grouped minimum, and texts agreeing on all
``rows`` values of some band become candidates. Candidate pairs are scored
with their exact Jaccard index. With rows=5 and bands=20, a pair of
similarity 0.8 is found with probability above 0.999, one of 0.5 with about
0.47 and one of 0.3 with about 0.05, so few dissimilar pairs are compared.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shingles(words: F.Column, k: int = 3) -> F.Column:
    """Distinct k-word shingles of a word array, as strings."""
    starts = F.sequence(F.lit(1), F.size(words) - (k - 1))
    return F.array_distinct(F.transform(
        starts, lambda i: F.concat_ws(" ", *[F.element_at(words, i + j) for j in range(k)])))


def minhash_bands(docs: DataFrame, id_col: str, set_col: str, bands: int, rows: int,
                  seed: int = 17) -> DataFrame:
    """(id, band, bucket): one bucket hash per band of ``rows`` MinHash values.

    The set's elements are exploded and hashed once per MinHash seed; the
    minimum per (id, seed) is a grouped ``min``, which Spark reduces map-side,
    so only ``bands * rows`` values per document are shuffled.
    """
    n = bands * rows
    rng = random.Random(seed)
    seeds = F.array(*[F.lit(rng.getrandbits(62)) for _ in range(n)])
    elements = docs.select(id_col, F.explode(F.col(set_col)).alias("_e"))
    per_seed = elements.select(id_col, F.xxhash64("_e").alias("_h"),
                               F.posexplode(seeds).alias("_j", "_seed"))
    minima = per_seed.groupBy(id_col, "_j").agg(F.min(F.xxhash64("_h", "_seed")).alias("_m"))
    return (minima.withColumn("band", (F.col("_j") / rows).cast("int"))
            .groupBy(id_col, "band")
            .agg(F.array_sort(F.collect_list(F.struct("_j", "_m"))).alias("_vals"))
            .select(id_col, "band", F.xxhash64("band", "_vals").alias("bucket")))


def similar_pairs(docs: DataFrame, id_col: str, set_col: str, threshold: float,
                  bands: int = 20, rows: int = 5) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b and exact Jaccard >= threshold.

    ``set_col`` is an array of distinct strings (for example shingles).
    """
    buckets = minhash_bands(docs, id_col, set_col, bands, rows)
    a = buckets.select(F.col(id_col).alias("id_a"), "band", "bucket")
    b = buckets.select(F.col(id_col).alias("id_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).filter(F.col("id_a") < F.col("id_b"))
                  .select("id_a", "id_b").distinct())
    sets = docs.select(id_col, set_col)
    scored = (candidates
              .join(sets.select(F.col(id_col).alias("id_a"), F.col(set_col).alias("_sa")), "id_a")
              .join(sets.select(F.col(id_col).alias("id_b"), F.col(set_col).alias("_sb")), "id_b")
              .withColumn("similarity",
                          F.size(F.array_intersect("_sa", "_sb"))
                          / F.size(F.array_union("_sa", "_sb"))))
    return scored.filter(F.col("similarity") >= threshold).select("id_a", "id_b", "similarity")
