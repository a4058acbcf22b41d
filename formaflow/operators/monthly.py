"""A stored table with one folder for each calendar month, of which single months can be rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "entry_month"


def write_months(df: DataFrame, date: str, path: str) -> None:
    """Replace those months of the table at ``path`` that ``df`` has rows of, by the month of column ``date``.

    All other months keep their files, and nothing stays of the old files of
    the replaced ones. ``df`` may be read from the same table: the new files are
    complete before old ones go. A month far larger than others is written by
    many tasks. Rows without a date share a folder of their own.
    """
    (df.withColumn(MONTH, F.trunc(date, "month")).hint("rebalance", MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
