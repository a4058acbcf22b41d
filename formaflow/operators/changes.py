"""What a merge did to a keyed table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str, wide: Collection[str] = ()) -> DataFrame:
    """(key, change) for rows of ``after`` that are new ('inserted') or differ in a column ('updated').

    NULL equals NULL. Columns named ``wide`` hold long texts; their digests are
    compared, so that the texts stay where they are.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        values = [F.sha2(c, 256) if c in wide else F.col(c) for c in after.columns if c != key]
        return df.select(key, F.struct(*values).alias(name))

    both = packed(after, "new").join(packed(before, "old"), key, "left")
    change = F.when(F.col("old").isNull(), "inserted").when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    return both.select(key, change.alias("change")).filter("change IS NOT NULL")
