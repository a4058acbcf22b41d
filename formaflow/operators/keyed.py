"""Last or first row per key, as aggregations Spark combines map-side.

``max_by``/``min_by`` over a struct keep one value per key, so a key that
holds a large share of the rows is reduced inside each partition before the
shuffle; no window sorts a hot key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], first: bool = False) -> DataFrame:
    """One row per key with ``values`` taken from the row last in ``order``.

    With ``first=True`` the row first in ``order`` is taken instead. ``order``
    should be unique within a key; NULL keys form their own group.
    """
    pick = F.min_by if first else F.max_by
    picked = pick(F.struct(*[F.col(v) for v in values]),
                  F.struct(*[F.col(o) for o in order])).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")
