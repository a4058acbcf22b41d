"""Records of CSV files of any size, each file read by many tasks.

Spark hands out files in blocks and cuts those at line breaks, but a quoted field
may hold line breaks itself. A break ends a record if the number of quotes before
it is even. So a first pass counts the quotes of each block, and the lines that
would begin a record if the block began inside or outside of quotes. Their running
sums over a file's blocks, a few numbers each, tell every block how it begins and
which number its first record has. Only records of several lines are then put
together by a shuffle; all others are parsed where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LINES = "file string, name string, received_at timestamp_ntz, block long, value string"
_BLOCK = pa.schema([("file", pa.string()), ("block", pa.int64()), ("quotes", pa.int64()), ("outside", pa.int64()),
                    ("inside", pa.int64()), ("head", pa.string())])
_BLOCKS = "file string, block long, quotes long, outside long, inside long, head string"
_RUNNING = ", at long, quotes long, before long, outside long, inside long"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in file order, with their file's name: its own, or the value of the partition folder ``source_csv=``."""
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("source_csv" if "source_csv" in text.columns else "_metadata.file_name").cast("string")
    return text.select(F.col("_metadata.file_path").alias("file"), name.alias("name"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                       F.col("_metadata.file_block_start").alias("block"), "value")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch, np.ndarray]]:
    """Stretches of lines of one block, whether a block begins there, and each line's place and running counts.

    The counts are the quotes in the line and before it, and how many records
    begin up to it if the block begins outside of quotes, or inside.
    """
    key, sums = None, np.zeros(4, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks = np.asarray(batch["file"].dictionary_encode().indices), np.asarray(batch["block"])
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(start, end - start)
            begins = key != (part["file"][0].as_py(), part["block"][0].as_py())
            if begins:
                key, sums = (part["file"][0].as_py(), part["block"][0].as_py()), np.zeros(4, np.int64)
            quotes = np.asarray(pc.count_substring(part["value"], '"')).astype(np.int64)
            said = ~np.asarray(pc.is_in(part["value"], value_set=pa.array(["", "\r"])))
            before = sums[1] + np.cumsum(quotes) - quotes
            counts = np.stack([sums[0] + np.arange(1, len(quotes) + 1), before + quotes, sums[2] + np.cumsum(said & (before % 2 == 0)),
                               sums[3] + np.cumsum(said & (before % 2 == 1))])
            sums = counts[:, -1]
            yield begins, part, np.stack([counts[0] - 1, quotes, before, counts[2], counts[3]])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's counts as a whole, and the first line that a record could begin with."""
    row: dict = {}
    for begins, part, (_, quotes, before, outside, inside) in _runs(batches):
        if begins and row:
            yield pa.RecordBatch.from_pylist([row], _BLOCK)
        if begins:
            row = {"file": part["file"][0].as_py(), "block": part["block"][0].as_py()}
        if outside[-1] and "head" not in row:
            row["head"] = part["value"][int(np.argmax(outside > 0))].as_py()
        row |= {"quotes": int(before[-1] + quotes[-1]), "outside": int(outside[-1]), "inside": int(inside[-1])}
    if row:
        yield pa.RecordBatch.from_pylist([row], _BLOCK)


def split_fields(record: Column, sep: str) -> Column:
    """The fields of a record; quoted ones lose their quotes, and doubled quotes become single."""
    other = f"[^{re.escape(sep)}]*+"
    fields = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(rf'(?s){re.escape(sep)}("(?:[^"]++|"")*+"{other}|{other})'), F.lit(1))
    return F.transform(fields, lambda x: F.when(x.startswith('"'), F.regexp_replace(F.substr(x, F.lit(2)), '"("?)', "$1")).otherwise(x))


def read_csv_records(spark: SparkSession, path: str, fields: Sequence[str], sep: str = ";") -> DataFrame:
    """(source_csv, line, received_at, *fields) for every record of the files.

    Fields go by the names in each file's first record, whatever their order.
    The others are numbered from 2; blank lines don't count. A field is null if
    its record ends before it, or if the file has no such column. Fields that
    hold quotes must be quoted themselves, as CSV writers do.
    """
    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, counts in _runs(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, counts)],
                                             [*part.schema.names, "at", "quotes", "before", "outside", "inside"])

    lines = _lines(spark, path)
    # One row for each block of a file.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.select("file", "block", "value").mapInArrow(_summaries, _BLOCKS)
    blocks = blocks.withColumn("quoted", F.pmod(F.coalesce(F.sum("quotes").over(earlier), F.lit(0)), F.lit(2)) == 1)
    begun = F.sum(F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))).over(earlier)
    first = F.first("head", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    head = F.transform(split_fields(F.regexp_replace(first, r"^\uFEFF|\r\z", ""), sep), F.trim)
    blocks = (blocks.withColumn("records", F.coalesce(begun, F.lit(0))).withColumn("head", head)
              .select("file", "block", "quoted", "records", *[F.array_position("head", f).cast("int").alias(f"_{f}") for f in fields]))
    placed = lines.mapInArrow(running, _LINES + _RUNNING).join(blocks, ["file", "block"])
    number = F.col("records") + F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))
    places = [f"_{f}" for f in fields]
    placed = placed.select("file", "name", "received_at", "block", "at", "value", number.alias("line"), *places,
                           (F.pmod(F.col("before") + F.col("quoted").cast("int"), F.lit(2)) == 1).alias("goes_on"),
                           (F.col("quotes") % 2 == 1).alias("turns"))
    whole = placed.filter(~F.col("goes_on") & ~F.col("turns") & ~F.col("value").isin("", "\r"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "value"))), lambda x: x["value"]), "\n")
    joined = (placed.filter(F.col("goes_on") | F.col("turns")).groupBy("file", "name", "received_at", "line", *places)
              .agg(text.alias("value")))
    columns = ["name", "received_at", "line", "value", *places]
    records = whole.select(*columns).union(joined.select(*columns)).filter("line > 1")
    records = records.withColumn("value", split_fields(F.regexp_replace("value", r"\r\z", ""), sep))
    return records.select(F.col("name").alias("source_csv"), "line", "received_at",
                          *[F.get("value", F.col(f"_{f}") - 1).alias(f) for f in fields])
