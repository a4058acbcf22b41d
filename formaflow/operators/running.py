"""Running totals that stay parallel when one group is hot.

A window partitioned by the group alone would sort a hot group's rows in one
task. Rows are dealt into ranges of (group, order) instead, so a hot group
fills many ranges; each is summed on its own and starts from the total of the
group's earlier ranges, of which there are at most as many as partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to this one in ``order``.

    ``order`` must be unique within a group. NULL values add nothing; the sum
    keeps the exact decimal type.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as it is read twice: computed again, its ranges could begin elsewhere.
    ranged = materialize(df.repartitionByRange(parts, *group, *order)
                         .withColumn("_part", F.spark_partition_id()))
    keys = [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*[F.col(k).alias(f"_b{k}") for k in keys], F.sum("_sum").over(earlier).alias("_before")))
    same = [F.col(k).eqNullSafe(F.col(f"_b{k}")) for k in keys]
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (ranged.withColumn("_local", F.sum(value).over(upto)).join(before, same)
            .withColumn(out, F.coalesce("_before", zero) + F.coalesce("_local", zero))
            .select(*df.columns, out))
