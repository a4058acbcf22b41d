"""Consecutive ids in a global order without a single-task window.

A global ``row_number()`` moves every row into one partition. Instead rows
are numbered within a bucket (for example their source file) and each bucket
gets the count of all earlier buckets as an offset. The offsets are an
exclusive prefix sum over the per-bucket counts, itself computed on range
partitions: each partition sums locally and only the per-partition totals
(one row per shuffle partition) are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize


def exclusive_prefix_sum(df: DataFrame, order: Sequence[str], value: str,
                         out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows strictly before, in ``order``.

    ``order`` must be unique per row.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Stored, as it is read twice: computed again, its ranges could begin elsewhere.
    ranged = materialize(ranged.withColumn("_local", F.sum(value).over(local) - F.col(value)))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    # One row per partition: bounded by the partition count, not the data.
    across = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("_before", F.sum("_part_total").over(across) - F.col("_part_total"))
    return (ranged.join(F.broadcast(totals.select("_part", "_before")), "_part")
            .withColumn(out, F.col("_before") + F.col("_local"))
            .drop("_part", "_local", "_before"))


def number_in_order(df: DataFrame, bucket: Sequence[str], order: Sequence[str],
                    out: str = "id", start: Column | int = 0) -> DataFrame:
    """Add ``out`` = start + 1, 2, 3 ... following (bucket, order).

    ``bucket`` columns lead the global order and ``order`` breaks ties inside
    a bucket; together they must be unique per row. A bucket should be of
    bounded size, since it is numbered by one window: callers split a large
    group (a file) into blocks of its order column. The buckets' sizes are
    counted apart, over the bucket columns alone, so wide columns (texts) are
    shuffled once and never stored on the way.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    within = Window.partitionBy(*bucket).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(within))
    sizes = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(sizes, list(bucket), "_n", "_offset").drop("_n")
    return (ranked.join(offsets, list(bucket))
            .withColumn(out, (start_col + F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_offset", "_rank", "_n"))
