"""Nearest vectors by cosine, over several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, moved
by its own offset. Vectors that are close stand near each other on some curve,
so every query is compared with its surroundings on each one, and what is found
is merged. With this many good neighbours in hand, the rest is soon ruled out:
the first curve's blocks each have a centre and a widest angle, and a query need
only look into a block that could hold something better. That makes the result
exact. Where vectors have no clusters, few blocks are ruled out and the queries
meet most rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formaflow.llm import vectors as V
from formaflow.runtime import materialize

CURVES = 4
DIMENSIONS = 6
BITS = 10
QUERIES_AT_ONCE = 16_384
TIE = 1e-12
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers below 2^bits) on a Hilbert curve through their grid.

    Skilling's transform: undo the turns of each level, from the largest cells
    to the smallest, then read the bits of all dimensions level by level.
    """
    x = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turned = x[i] & bit != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turned, x[0] ^ below, x[0]) ^ swap
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flips = np.where(x[-1] & (1 << level), flips ^ ((1 << level) - 1), flips)
    key = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flips) >> level & 1
    return key


def _curve_keys(x: np.ndarray, curve: int) -> np.ndarray:
    size = x.shape[1]
    rng = np.random.default_rng([curve, size])
    axes = np.linalg.qr(rng.normal(size=(size, min(size, DIMENSIONS))))[0]
    place = (np.clip(x @ axes * np.sqrt(size) / 3, -1, 1) + 1) / 2
    return hilbert_keys(((place + rng.random(axes.shape[1])) / 2 * (1 << BITS)).astype(np.int64), BITS)


def _best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best of each row of ``scores`` from ``floor`` up, without the query itself; ties go to smaller ids."""
    scores = np.where(queries[:, None] == ids, -np.inf, scores)
    if scores.shape[1] > k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero((scores >= floor[:, None] - TIE) & (scores > -np.inf))
    found = scores[row, column]
    order = np.lexsort((ids[column], -np.round(found / TIE), row))
    row, column, found = row[order], column[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.RecordBatch.from_arrays([pa.array(v[kept]) for v in (queries[row], ids[column], found)],
                                      ["query_id", "vec_id", "score"])


def _surroundings(k: int):
    """For rows in curve order: the best of each query among the blocks before, around and after it."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, V.BLOCK_ROWS):
                some = batch.slice(start, V.BLOCK_ROWS)
                curves = some["curve"].to_numpy()
                for curve in np.unique(curves):
                    for part, x in V.by_size(some.filter(pa.array(curves == curve))):
                        asks = part["asks"].to_numpy(zero_copy_only=False).astype(bool)
                        yield (curve, x.shape[1]), part["vec_id"].to_numpy(), x, asks

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, here = None, None
        for after in _then_none(blocks(batches)):
            if here is not None and here[3].any():
                near = [b for b in (before, here, after) if b is not None and b[0] == here[0]]
                ids, x = (np.concatenate([b[i] for b in near]) for i in (1, 2))
                queries = here[1][here[3]]
                yield _best(here[2][here[3]] @ x.T, queries, ids, np.full(len(queries), -np.inf), k)
            before, here = here, after

    return search


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def _merge(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best different vectors, with their rank."""
    best = Window.partitionBy("query_id").orderBy(F.round(F.col("score") / TIE).desc(), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def nearest(rows: DataFrame, asks: str, k: int, vec_id: str = "vec_id", vector: str = "embedding",
            exact: bool = True) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row for which ``asks`` holds.

    Nearness is the cosine, ties go to smaller ids, and all are returned if
    there are fewer. Vectors that are null, zero, or hold null or non-finite
    components neither ask nor are found; vectors of different lengths have
    nothing to do with each other. Of several usable rows of one id, one counts. With
    ``exact`` off, the curves' surroundings are all that is searched.
    """
    spark = rows.sparkSession
    given = V.one_per_id(V.usable(rows, vec_id, vector, F.coalesce(F.expr(asks), F.lit(False)).alias("asks")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in V.by_size(batch):
                for curve in range(CURVES):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([curve] * len(x), pa.int32()), pa.array(_curve_keys(x, curve))],
                        [*part.schema.names, "curve", "key"])

    placed = materialize(given.mapInArrow(
        place, "vec_id long, vector array<double>, size int, asks boolean, curve int, key long"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "size", "key", "vec_id"]
    found = materialize(placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .mapInArrow(_surroundings(k), _FOUND))
    if not exact:
        return _merge(found, k).select("query_id", "rank", "vec_id", "score")

    def ball(x: np.ndarray) -> list:
        centre = x.mean(0)
        centre /= max(np.sqrt(centre @ centre), 1e-300)
        return [centre.tobytes(), float(np.arccos(np.clip((x @ centre).min(), -1, 1)))]

    first = placed.filter("curve = 0")
    blocks = materialize(V.to_blocks(first.repartitionByRange(parts, *order).sortWithinPartitions(*order), ["size"],
                                     "centre binary, angle double", ball))
    floors = _merge(found, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    queries = first.filter("asks").join(floors, "vec_id", "left").select(
        "vec_id", "vector", "size", F.coalesce("floor", F.lit(-2.0)).alias("floor"))
    turns = max(1, -(-first.filter("asks").count() // QUERIES_AT_ONCE))
    queries = materialize(queries.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns))))
    for turn in range(turns):
        # About QUERIES_AT_ONCE vectors, whatever the size of the table.
        asked = queries.filter(F.col("turn") == turn).drop("turn").toArrow().combine_chunks().to_batches()
        shared = spark.sparkContext.broadcast(
            {x.shape[1]: (part["vec_id"].to_numpy(), x, part["floor"].to_numpy()) for b in asked for part, x in V.by_size(b)})
        found = found.union(materialize(blocks.mapInArrow(_look_into(shared, k), _FOUND)))
    return _merge(found, k).select("query_id", "rank", "vec_id", "score")


def _look_into(shared, k: int):
    """Compare the shared queries with each block that could hold a vector at or above their floor."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if row["size"] in shared.value:
                ids, x, floor = shared.value[row["size"]]
                nearest_angle = np.arccos(np.clip(x @ np.frombuffer(row["centre"]), -1, 1)) - row["angle"]
                may = np.flatnonzero(np.cos(np.maximum(nearest_angle, 0)) >= floor - 1e-9)
                for some in np.array_split(may, len(may) // 2048 + 1):
                    scores = x[some] @ V.matrix(row["matrix"], row["size"]).T
                    yield _best(scores, ids[some], np.frombuffer(row["ids"], np.int64), floor[some], k)

    return look
