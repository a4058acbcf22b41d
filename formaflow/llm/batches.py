"""Sizes of the batches in which Spark hands texts to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; from now on, their session hands at most 1,000 rows at once to Python.

    Texts can be long, and a batch lies in memory several times: in the JVM, on
    its way, and in the worker, next to those of other tasks.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= ROWS:
        conf.set(_SETTING, str(ROWS))
    return docs


def in_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches' rows put together to about ``rows``, for work that costs something each time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
