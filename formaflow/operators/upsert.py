"""Last-write-wins upsert of a batch into a keyed table.

The batch is reduced to one row per key (``max_by`` on the load order, which
Spark combines map-side), then full-outer-joined to the target on the key.
Each column is chosen by which side holds the key, never by ``coalesce``: an
incoming NULL overwrites a stored value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str],
           update: Sequence[str], first: Sequence[str] = (),
           mark_changes: bool = False) -> DataFrame:
    """Merge ``batch`` into ``target``; both hold the target's columns.

    - ``update`` columns take the batch's last value (in ``order``) when the
      batch holds the key;
    - ``first`` columns are insert-only: a new key takes the batch's first
      value, an existing key keeps its stored one;
    - other columns keep the target's value, or the batch's last for new keys.

    With ``mark_changes`` a boolean ``_changed`` tells the rows the batch
    touched, so a caller can write only those.
    """
    keys, update, first = list(keys), list(update), list(first)
    columns = target.columns
    values = [c for c in columns if c not in keys]
    by = F.struct(*[F.col(o) for o in order])
    last_cols = [c for c in values if c not in first]
    aggs = [F.max_by(F.struct(*last_cols), by).alias("_last")]
    if first:
        aggs.append(F.min_by(F.struct(*first), by).alias("_first"))
    reduced = batch.groupBy(*keys).agg(*aggs)
    b = reduced.select(*keys, *[F.col(f"_last.{c}").alias(f"_b_{c}") for c in last_cols],
                       *[F.col(f"_first.{c}").alias(f"_b_{c}") for c in first],
                       F.lit(True).alias("_in_b"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values],
                      F.lit(True).alias("_in_t"))
    joined = t.join(b, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))

    def pick(c: str):
        if c in keys:
            return F.col(c)
        if c in update:
            return F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
        return F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)

    out = joined.select(*[pick(c) for c in columns], in_b.alias("_changed"))
    return out if mark_changes else out.drop("_changed")
