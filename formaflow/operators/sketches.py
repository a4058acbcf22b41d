"""One-pass summaries for large volumes.

``heavy_hitters`` is the Misra-Gries frequent-items summary made mergeable:
each partition keeps at most ``capacity`` counters while it streams its rows
(pandas batches through Arrow), the partitions' summaries are added in one
small aggregation, and each estimate undercounts by at most N / (capacity + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _truncate(counts: dict, capacity: int) -> dict:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: c - cut for k, c in counts.items() if c > cut}


def heavy_hitters(df: DataFrame, key: str, capacity: int, min_share: float) -> DataFrame:
    """Keys whose estimated count reaches ``min_share`` of all rows.

    Returns (key, est, total). NULL keys are counted in the total only.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("cnt", T.LongType()),
        T.StructField("is_total", T.BooleanType())])

    def summarize(batches):
        counts: dict = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for k, c in pdf[key].dropna().value_counts().items():
                counts[k] = counts.get(k, 0) + int(c)
            counts = _truncate(counts, capacity)
        rows = [(k, c, False) for k, c in counts.items()] + [(None, seen, True)]
        yield pd.DataFrame(rows, columns=[key, "cnt", "is_total"])

    partial = df.select(key).mapInPandas(summarize, out_schema)
    merged = partial.groupBy("is_total", key).agg(F.sum("cnt").alias("cnt"))
    total = merged.filter("is_total").select(F.col("cnt").alias("total"), F.lit(1).alias("_k"))
    cand = merged.filter(~F.col("is_total")).select(key, F.col("cnt").alias("est"),
                                                    F.lit(1).alias("_k"))
    # ``total`` is one row by construction.
    return (cand.join(F.broadcast(total), "_k").drop("_k")
            .filter(F.col("est") >= F.lit(min_share) * F.col("total")))
