"""Every corpus job with its production parameters, as a function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formaflow.llm import (mixing, near_vectors, nearest, packing, quality, simhash, spelling, token_files, tokens,
                           toxicity, url_rules, whitening)
from formaflow.runtime import new_folder

QUALITY_BAR = 0.3
TOXICITY_BAR = 0.3
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_copies(_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and report each one's place and checksum."""
    folder = new_folder(spark, "tokens")
    ids = tokens.with_ids(_table(spark, root, "documents"), tokenizer_file(), end_id=2, width=2)
    token_files.write_token_files(tokens.stored_ids(ids), folder, width=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by checksum of the id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def quality_model(docs: DataFrame, spark: SparkSession, root: str) -> quality.QualityModel:
    """The quality model of the labelled documents that are not held out."""
    labels = _table(spark, root, "labels")
    return quality.fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from 0 to 1, and whether it reaches the bar of 0.3."""
    docs = _table(spark, root, "documents")
    return quality.with_scores(docs, quality_model(docs, spark, root)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    plan = mixing.plan_mix(_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 token ids."""
    ids = tokens.with_ids(_table(spark, root, "documents"), tokenizer_file(), end_id=1, width=2)
    return packing.pack(ids, width=2).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among embeddings with equal labels, at a cosine of 0.98 or more; one of each group is kept."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"), least=0.98).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed by the crawl rules, and by which one."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, root, "pages"), rules)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest.nearest(_table(spark, root, "embeddings"), asks="vec_id % 50 = 0", k=5)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, and how well the whitening fits."""
    rows = _table(spark, root, "embeddings")
    model, error = whitening.fit_whitening(rows, steps=256, check=4)
    explained = F.array(*map(F.lit, model.explained()[:4] if model else [])).cast("array<double>")
    return (whitening.whiten(rows, model, k=4)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, "place").alias("explained"),
                    F.lit(error).alias("identity_error")))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each word of five letters or more with its near words; one in 97 words of a document gets a slip to find again."""
    words = spelling.count_words(_table(spark, root, "documents"), least_length=5, least_count=3, slips=97)
    return spelling.spelling_variants(words, more_frequent=2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document from 0 to 1, and whether it reaches the bar of 0.3. One label in four is held out."""
    docs, rest = _table(spark, root, "documents"), F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").filter(rest != 2))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", (rest == 2).alias("held_out"), "score", (F.col("score") >= TOXICITY_BAR).cast("int").alias("predicted"))
