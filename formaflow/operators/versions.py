"""Version history (slowly changing dimension, type 2) from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(snapshots: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                    start_col: str) -> DataFrame:
    """Collapse per-snapshot values of each key into versions.

    ``snapshots`` holds one row per (key, snapshot). A new version starts at
    the first snapshot and at each later snapshot whose ``values`` differ from
    the previous snapshot's, compared with NULL equal to NULL. Output: key,
    version (1, 2, ...), the values, valid_from (``start_col`` of the starting
    snapshot) and valid_to (valid_from of the next version, NULL for the last).
    A key's window holds one row per snapshot that contains the key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    current = F.struct(*[F.col(v) for v in values])
    prev = F.lag(current).over(w)
    flagged = snapshots.withColumn(
        "_new", F.when(prev.isNull(), True).otherwise(~current.eqNullSafe(prev)))
    flagged = flagged.withColumn(
        "version", F.sum(F.col("_new").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    starts = flagged.filter("_new").select(key, "version", *values,
                                           F.col(start_col).alias("valid_from"))
    nxt = Window.partitionBy(key).orderBy("version")
    return starts.withColumn("valid_to", F.lead("valid_from").over(nxt))
