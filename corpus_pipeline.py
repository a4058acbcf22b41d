"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents so far, data folder) and returns what it
keeps; its rows are written as Parquet and read again by the next one. All but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formaflow.llm import mixing, packing, quality, queries, simhash, tokens
from formaflow.runtime import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score at least 0.3 for quality."""
    return quality.keep_good(docs, queries.quality_model(docs, spark, root), queries.QUALITY_BAR)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: 4-word shingles, at most 4 differing bits."""
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of training sequences with their token ids, packed as 32-bit integers."""
    return packing.pack(tokens.with_ids(docs, queries.tokenizer_file(), end_id=1, width=2), width=2)


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    rows = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        rows = materialize(stage(spark, rows, root))
    return STAGES[-1][1](spark, rows, root)
