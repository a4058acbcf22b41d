"""WARC archives of pages, and an audit that finds where two copies of them differ.

Each archive is one gzip file of WARC records. For the audit, every record is
hashed, the hashes of a stretch of 256 KB are hashed together, those of 16 such
stretches again, and so on up to one hash for each archive. Two copies are
compared from the top: only below a hash that differs are the next ones looked
at. The records there are matched by id and hash, wherever they lie in the
archive, so those behind a lost or longer record count as intact.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize

VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"
BORDER = (END + VERSION).encode()
# A record that states more bytes than this beyond a quoted version line is taken as damaged, not searched for its end.
MOST_QUOTING = 1 << 26
# Bits of the offset that lie within a stretch, from the narrowest to a whole archive.
STRETCHES = (18, 22, 26, 63)
_LEAF_TYPES = pa.schema([("archive", pa.int32()), ("offset", pa.int64()), ("length", pa.int64()),
                         ("record_id", pa.string()), ("hash", pa.string())])
_LEAF = "archive int, offset long, length long, record_id string, hash string"


def _header(name: str, value: Column) -> Column:
    """A header line; none for null. Line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def warc_records(pages: DataFrame, date: str) -> DataFrame:
    """(archive, page_id, record) for every row of ``pages`` (page_id, url, html), archives being ranges of page_id.

    Null html is an empty body, a null url leaves its header out. Archives are
    dealt out anew each time the rows are computed, so write all copies at once
    or store the rows first.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    record = F.concat(F.lit(VERSION), _header("WARC-Type", F.lit("resource")),
                      _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
                      _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
                      _header("Content-Type", F.lit("text/html")),
                      _header("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pages.repartitionByRange(parts, "page_id")
            .select(F.spark_partition_id().alias("archive"), "page_id", record.alias("record")))


def write_archives(records: DataFrame, folder: str, copies: str | None = None, gathered: bool = False) -> None:
    """Write (archive, page_id, record) rows as one gzip file for each archive, in order of page_id.

    ``gathered`` rows come straight from ``warc_records``, which leaves each
    archive in one partition; others are shuffled first. ``copies`` names a
    column that tells several sets of archives apart: each of its values gets
    its own folder, ``<column>=<value>``.
    """
    if not gathered:
        parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        records = records.repartition(parts, "archive")
    folders = [copies, "archive"] if copies else ["archive"]
    (records.sortWithinPartitions(*folders, "page_id", "record").select(*folders, F.col("record").alias("value"))
     .write.partitionBy(*folders).option("lineSep", END).option("compression", "gzip").text(folder))


def _whole_records(pieces: Iterator[tuple[int, bool, bytes]]) -> Iterator[tuple[int, bool, bytes]]:
    """Records from what lies between version lines: (archive, whether the file ends here, bytes).

    A body may quote a version line. Pieces that together have exactly the
    length that the first one states are one record; otherwise the record was
    cut or lengthened, and the next version line begins another.
    """
    ahead: deque[tuple[int, bool, bytes]] = deque()
    while ahead or (ahead := deque(islice(pieces, 1))):
        archive, ends, first = ahead[0]
        head, _, body = first.partition(END.encode())
        stated = re.search(rb"(?i)\nContent-Length: *(\d+)", head)
        missing, taken = (int(stated[1]) - len(body) if stated else 0), 1
        if missing <= MOST_QUOTING:
            while missing > 0 and not ends:
                if taken == len(ahead):
                    ahead.append(next(pieces))
                _, ends, more = ahead[taken]
                missing, taken = missing - len(BORDER) - len(more), taken + 1
        if missing or taken == 1:
            yield ahead.popleft()
        else:
            yield archive, ends, BORDER.join(ahead.popleft()[2] for _ in range(taken))


def record_hashes(spark: SparkSession, folder: str, copies: str | None = None, copy: str | None = None) -> DataFrame:
    """(archive, offset, length, record_id, hash) of every record, offsets being those in the unpacked file.

    Where ``write_archives`` wrote several sets of archives, ``copies`` is the
    column that tells them apart and ``copy`` the one to read. A table without
    rows leaves no archive, which gives no records. A body that quotes the
    start of a record is still one, unless it is over ``MOST_QUOTING`` bytes
    long or damage changed its length.
    """
    # The path tells a file's archive, since a folder without files has no columns for it.
    file = F.col("_metadata.file_path")
    text = (spark.read.schema("value string").option("lineSep", END + VERSION).text(folder)
            .filter(file.contains(f"/{copies}={copy}/") if copies else F.lit(True))
            .select(F.regexp_extract(file, "/archive=([0-9]+)/", 1).cast("int").alias("archive"), file.alias("file"),
                    F.col("value").cast("binary").alias("value")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, rows = 0, []
        read = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("archive", "file", "value"))))
        pieces = ((archive, file != after[1], value.removesuffix(END.encode()) if file != after[1] else value)
                  for (archive, file, value), after in pairwise(chain(read, [(None, None, None)])))
        for archive, ends, body in _whole_records(pieces):
            length = len(body) + len(END) + (len(VERSION) if offset else 0)
            named = body.partition(b"WARC-Record-ID: ")[2].partition(b"\r\n")[0].decode(errors="replace")
            rows.append(dict(archive=archive, offset=offset, length=length, record_id=named,
                             hash=hashlib.sha256(body if offset else body.removeprefix(VERSION.encode())).hexdigest()))
            offset = 0 if ends else offset + length
            if ends or len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, _LEAF_TYPES)
                rows = []

    return text.mapInArrow(hashed, _LEAF)


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """For each width of stretch, its (archive, offset, hash): the hash of the hashes in it, in order."""
    levels, below = [], leaves.select("archive", "offset", "hash")
    for bits in STRETCHES:
        listed = F.sort_array(F.collect_list(F.struct("offset", "hash")))
        below = (below.groupBy("archive", F.shiftright("offset", bits).alias("stretch"))
                 .agg(F.sha2(F.to_json(listed), 256).alias("hash"))
                 .select("archive", F.shiftleft("stretch", bits).alias("offset"), "hash"))
        levels.append(below)
    return levels


def _unmatched(records: DataFrame, *keys: str) -> DataFrame:
    """For the records of both sides with equal ``keys``, paired in order of offset: (keys, a, b), null where one is left over."""
    turn = F.row_number().over(Window.partitionBy("side", *keys).orderBy("offset"))
    place = F.struct("offset", "length", "hash")
    return (records.withColumn("turn", turn).groupBy(*keys, "turn")
            .agg(F.max(F.when(F.col("side") == "a", place)).alias("a"), F.max(F.when(F.col("side") == "b", place)).alias("b")))


def audit_archives(spark: SparkSession, folder: str, copy: str) -> DataFrame:
    """``differing_records`` of the archives in two folders."""
    return differing_records(record_hashes(spark, folder), record_hashes(spark, copy))


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, offset, length, record_id, problem) of every record that differs between two copies' ``record_hashes``.

    The problem is ``changed``, ``missing`` from the second copy, or ``added``
    in it. Within an archive, records are matched by id and hash, and what is
    left by id alone; offsets only tell repeats apart. The offset and length
    are those in the first copy, for added records those in the second.
    """
    sides = [materialize(first), materialize(second)]
    trees = [hash_tree(leaves) for leaves in sides]
    suspects = None

    def below(table: DataFrame, bits: int) -> DataFrame:
        above = suspects.withColumnRenamed("offset", "above")
        return (table.withColumn("above", F.shiftleft(F.shiftright("offset", bits), bits))
                .join(above, ["archive", "above"], "left_semi").drop("above"))

    for depth, (left, right) in enumerate([*zip(*trees)][::-1]):
        if suspects is not None:
            left, right = (below(t, STRETCHES[-depth]) for t in (left, right))
        a, b = left.alias("a"), right.alias("b")
        both = a.join(b, (F.col("a.archive") == F.col("b.archive")) & (F.col("a.offset") == F.col("b.offset")), "full")
        differing = both.filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        suspects = materialize(differing.select(F.coalesce("a.archive", "b.archive").alias("archive"),
                                                F.coalesce("a.offset", "b.offset").alias("offset")))
    # A stretch that is equal in both copies holds the same records, so leaving it out changes no match.
    left, right = (below(t, STRETCHES[0]).withColumn("side", F.lit(side)) for t, side in zip(sides, "ab"))
    single = _unmatched(left.union(right), "archive", "record_id", "hash").filter("a IS NULL OR b IS NULL")
    single = single.select("archive", "record_id", F.when(F.col("a").isNull(), "b").otherwise("a").alias("side"),
                           F.inline(F.array(F.coalesce("a", "b"))))
    problem = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "missing").otherwise("changed")
    return _unmatched(single, "archive", "record_id").select(
        "archive", *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("offset", "length")], "record_id", problem.alias("problem"))
