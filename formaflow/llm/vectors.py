"""Vectors in blocks: rows that follow each other in some order, packed into arrays for matrix products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def usable(rows: DataFrame, vec_id: str, vector: str, *more: str) -> DataFrame:
    """(vec_id, vector, size, ...) of the rows that have a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (rows.filter(F.col(vec_id).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.size(vector).alias("size"), *more))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row of each vec_id, the smallest by its other columns, so that reruns choose the same."""
    others = [c for c in vectors.columns if c != "vec_id"]
    return vectors.groupBy("vec_id").agg(F.min(F.struct(*others)).alias("chosen")).select("vec_id", "chosen.*")


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, each of length 1.

    Scaling by a power of two first is exact, and keeps squares in range.
    """
    x = np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    x *= np.ldexp(1.0, -np.frexp(np.abs(x).max(1, initial=0))[1])[:, None]
    return x / np.sqrt((x * x).sum(1))[:, None]


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, with their matrix."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        part = batch.filter(pa.array(sizes == size))
        yield part, unit_rows(part["vector"], int(size))


def matrix(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, np.float64).reshape(-1, size)


def principal_axes(vectors: DataFrame, n: int) -> dict[int, np.ndarray]:
    """For each vector length, the ``n`` directions in which its unit vectors differ most.

    From the products of all components over all rows, summed in Spark; the
    driver holds length x length numbers for each length.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_size(batch):
                total[x.shape[1]] = total.get(x.shape[1], 0) + x.T @ x
        for size, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * size**2, pa.int32()), pa.array(np.arange(size**2)),
                                              pa.array(sums.ravel())], ["size", "place", "value"])

    sums = (vectors.mapInArrow(products, "size int, place long, value double")
            .groupBy("size", "place").agg(F.sum("value").alias("value")).toPandas())
    return {int(size): np.linalg.eigh(part.sort_values("place")["value"].to_numpy().reshape(size, size))[1][:, ::-1][:, :n]
            for size, part in sums.groupby("size")}


def to_blocks(ordered: DataFrame, group: list[str], schema: str,
              describe: Callable[[np.ndarray], list]) -> DataFrame:
    """Pack runs of up to 1024 rows with equal ``group`` columns into one row each.

    ``ordered`` has the group columns, vec_id, vector and size, and is sorted
    within its partitions. A block has the group columns, its ids and matrix,
    and the columns of ``schema``, which ``describe`` makes from the matrix.
    """
    names = [*group, "ids", "matrix", *[c.split()[0] for c in schema.split(", ")]]
    types = {f.name: f.dataType.simpleString() for f in ordered.schema}
    ddl = ", ".join([*[f"{c} {types[c]}" for c in group], "ids binary", "matrix binary", schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, n = None, [], 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            x = unit_rows(rows["vector"], rows["size"][0].as_py())
            values = [*key, rows["vec_id"].to_numpy().tobytes(), x.tobytes(), *describe(x)]
            fields = [rows.schema.field(c).type for c in group]
            arrays = [pa.array([v], fields[i] if i < len(group) else None) for i, v in enumerate(values)]
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in group)))
            start = 0
            for i in range(len(keys) + 1):
                if i == len(keys) or keys[i] != key or n + i - start == BLOCK_ROWS:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                        n += i - start
                    if i < len(keys):
                        if n:
                            yield block()
                        key, held, n, start = keys[i], [], 0, i
        if n:
            yield block()

    return ordered.mapInArrow(pack, ddl)
