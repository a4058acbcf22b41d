"""Token ids in compact binary files, in document order.

A file set is a folder with two Parquet tables. ``codes`` holds the length of
each id's Huffman code, from the counts of all ids of the corpus. ``blocks``
holds runs of whole documents: each block's bits, the bit offset of every
128th id in it (so any stretch decodes without what comes before), and its
documents' ids and lengths. Parts are ranges of the document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formaflow.llm import huffman

LANE = 128
BLOCK_IDS = 1 << 16
LONGEST_CODE = 20
BLOCK = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("bits", pa.binary()),
                   ("offsets", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
BLOCK_DDL = ("part int, first long, n long, bits binary, offsets binary, "
             "doc_ids array<long>, lengths array<long>")


def write_token_files(tokens: DataFrame, folder: str, width: int = 4) -> None:
    """Write (doc_id, ids) rows, ids being packed integers of ``width`` bytes, in ascending doc_id order.

    ``tokens`` is read twice, so it should be a stored table. Documents with a
    null id come first; repeated rows are written as often as they occur. Ids
    are below 2^20 at most, as those of any tokenizer are; the driver holds one
    number for each.
    """
    spark, kind = tokens.sparkSession, f"<u{width}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for ids in (batch["ids"] for batch in batches if batch.num_rows):
            ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:][:len(ids) + 1]
            n = np.bincount(np.frombuffer(ids.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].view(kind), minlength=len(total))
            n[:len(total)] += total
            total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    counts = (tokens.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["n"]
    lengths = huffman.code_lengths(totals, LONGEST_CODE)
    codes = huffman.canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            bits, offsets = huffman.encode(joined, lengths, codes, LANE)
            row = [part, first, len(joined), bits, offsets.tobytes(), docs, [len(x) for x in ids]]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row))], BLOCK)

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                docs.append(doc_id)
                ids.append(np.frombuffer(packed.as_py(), kind))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    first, docs, ids, held = first + held, [], [], 0
        if docs:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.select("doc_id", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_DDL).write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))
    (spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1)
     .write.parquet(f"{folder}/codes"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document: start is the number of ids in all documents before it."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes").first().lengths, np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = huffman.decode_tables(lengths)
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids = huffman.decode(row["bits"], np.frombuffer(row["offsets"], "<u4"), row["n"], tables, LANE)
            ends = np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(begins + row["first"], pa.int64()),
                 pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                ["part", "doc_id", "at", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each part of the files, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (blocks.mapInArrow(decode, "part int, doc_id long, at long, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "ids"))
