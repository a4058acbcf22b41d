"""Near copies among vectors with equal labels, by an epsilon grid order join.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart. That is the width of a
grid on the principal axes; sorted by their cells, vectors that are close stand
in few stretches of the order. Stretches are compared as a tree: pairs of long
intervals first, then the intervals inside them, and so on down to blocks of
1024 and 128 rows. A pair whose bounding boxes are further apart than the width
is left out with all that is inside it. What is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formaflow.llm.vectors import by_size, matrix, one_per_id, principal_axes, to_blocks, usable
from formaflow.operators.components import linked_components
from formaflow.runtime import materialize

AXES = 12
FAN_OUT = 16
LEAF = 128
_LINKS = "vec_id long, n long, head long"


def _apart(a: str, b: str) -> Column:
    """Squared distance between two boxes, given by their low and high corners."""
    gap = F.zip_with(F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: x - y),
                     F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y))
    return F.aggregate(gap, F.lit(0.0), lambda total, x: total + F.pow(F.greatest(x, F.lit(0.0)), F.lit(2.0)))


def _corners(table: DataFrame, *keys: str) -> DataFrame:
    low, high = ([f(F.col(c)[i]) for i in range(AXES)] for f, c in ((F.min, "low"), (F.max, "high")))
    return table.groupBy(*keys).agg(F.array(*low).alias("low"), F.array(*high).alias("high"))


def near_intervals(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs (grid, a, b), a <= b, of blocks that may hold vectors within ``width`` of each other.

    ``blocks`` has (grid, place, low, high): a block's number in its grid's
    order and its bounding box.
    """
    longest = blocks.agg(F.max("place")).first()[0] or 0
    depth = 0
    while FAN_OUT ** (depth + 1) <= longest:
        depth += 1
    pairs = None
    for level in range(depth, -1, -1):
        size = FAN_OUT**level
        boxes = _corners(blocks.withColumn("at", F.floor(F.col("place") / size)), "grid", "at")
        boxes = boxes.withColumn("up", F.floor(F.col("at") / FAN_OUT))
        a, b = boxes.alias("a"), boxes.alias("b")
        if pairs is None:
            found = a.join(b, F.col("a.grid") == F.col("b.grid"))
        else:
            above = pairs.alias("p")
            found = (above.join(a, (F.col("p.grid") == F.col("a.grid")) & (F.col("p.a") == F.col("a.up")))
                     .join(b, (F.col("p.grid") == F.col("b.grid")) & (F.col("p.b") == F.col("b.up"))))
        pairs = found.filter((F.col("a.at") <= F.col("b.at")) & (_apart("a", "b") <= width**2)).select(
            F.col("a.grid").alias("grid"), F.col("a.at").alias("a"), F.col("b.at").alias("b"))
    return pairs


def _near(x: np.ndarray, y: np.ndarray, least: float, axes: np.ndarray, width: float) -> Iterator[tuple]:
    """Indexes (i, j) with a cosine of at least ``least``, leaf by leaf, without leaves that are too far apart."""
    def leaves(m: np.ndarray) -> list[tuple]:
        return [(i, m[i:i + LEAF], p.min(0), p.max(0)) for i in range(0, len(m), LEAF) for p in [m[i:i + LEAF] @ axes]]

    others = leaves(y)
    for i, left, low, high in leaves(x):
        for j, right, other_low, other_high in others:
            gap = np.maximum(0, np.maximum(other_low - high, low - other_high))
            if gap @ gap <= width**2:
                a, b = np.nonzero(left @ right.T >= least)
                yield a + i, b + j


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links (a, b)."""
    head = np.arange(n)
    while True:
        least = np.minimum(head[a], head[b])
        new = head.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == head).all():
            return head
        head = new


def near_vectors(rows: DataFrame, least: float, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id) for every row with an id.

    Two vectors are linked if their labels are equal and not null and their
    cosine is at least ``least``. Vectors that are null, zero, or hold null or
    non-finite components have no links, nor have vectors of different lengths.
    n_links counts linked vectors; component_id is the smallest id reachable.
    Of several rows of one id with a label and a usable vector, one counts.
    """
    width = float(np.sqrt(2 - 2 * least)) + 1e-9
    vectors = one_per_id(usable(rows.filter(F.col(label).isNotNull()), vec_id, vector, F.col(label).alias("label")))
    axes = principal_axes(vectors, AXES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in by_size(batch):
                cells = np.floor(x @ axes[x.shape[1]] / width).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells), pa.list_(pa.int64()))],
                                                 [*part.schema.names, "cells"])

    def box(x: np.ndarray) -> list:
        corners = np.zeros((2, AXES))
        at = x @ axes[x.shape[1]]
        corners[:, :at.shape[1]] = at.min(0), at.max(0)
        return corners.tolist()

    kind = vectors.schema["label"].dataType.simpleString()
    placed = materialize(vectors.mapInArrow(place, f"vec_id long, vector array<double>, size int, label {kind}, cells array<long>"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", "size", "cells", "vec_id"]
    blocks = to_blocks(placed.repartitionByRange(parts, *order).sortWithinPartitions(*order), ["label", "size"],
                       "low array<double>, high array<double>", box)
    blocks = materialize(blocks.withColumn("id", F.monotonically_increasing_id()))
    # The window sees one row for each block of 1024 vectors.
    turn = Window.partitionBy("label", "size").orderBy("id")
    listed = materialize(blocks.select("id", F.struct("label", "size").alias("grid"), "low", "high",
                                       (F.row_number().over(turn) - 1).alias("place")))
    pairs = near_intervals(listed, width)
    named = [listed.select("grid", F.col("place").alias(c), F.col("id").alias(f"id_{c}")) for c in "ab"]
    pairs = pairs.join(named[0], ["grid", "a"]).join(named[1], ["grid", "b"]).select("id_a", "id_b")
    sides = [blocks.select(F.col("id").alias(f"id_{c}"), F.col("ids").alias(f"ids_{c}"), F.col("matrix").alias(f"matrix_{c}"),
                           *(["size"] if c == "a" else [])) for c in "ab"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            x, y = matrix(row["matrix_a"], row["size"]), matrix(row["matrix_b"], row["size"])
            ids = np.frombuffer(row["ids_a"] + row["ids_b"], np.int64)
            found = list(_near(x, y, least, axes[row["size"]], width))
            a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
            if row["id_a"] == row["id_b"]:
                a, b = a[a < b], b[a < b]
            else:
                b = b + len(x)
            counts, head = np.bincount(np.r_[a, b], minlength=len(ids)), _stars(a, b, len(ids))
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[linked], counts[linked], ids[head[linked]])],
                                             ["vec_id", "n", "head"])

    links = materialize(pairs.join(sides[0], "id_a").join(sides[1], "id_b").mapInArrow(compare, _LINKS))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = linked_components(links.select("vec_id", "head")).withColumnRenamed("node", "vec_id")
    return (rows.select(F.col(vec_id).cast("long").alias("vec_id")).filter("vec_id IS NOT NULL").distinct()
            .join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
