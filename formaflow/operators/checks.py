"""Integrity checks as DataFrames of violations.

Parquet tables cannot enforce NOT NULL, unique or foreign keys, so each
constraint is an operator returning the rows that break it; a job fails
before writing if any is non-empty. Counts are one aggregation pass; key
checks aggregate before they join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_format(row: DataFrame, table_name: str, names: Sequence[str],
                 value_name: str) -> DataFrame:
    cells = [F.struct(F.lit(table_name).alias("table_name"), F.lit(n).alias("column_name"),
                      F.col(f"`{n}`").cast("bigint").alias(value_name)) for n in names]
    return (row.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")
            .filter(F.col(value_name) > 0))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, nulls) for required columns holding NULLs."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _long_format(row, table_name, columns, "nulls")


def length_violations(df: DataFrame, table_name: str, bounds: Mapping[str, int],
                      extra: Mapping[str, object] | None = None) -> DataFrame:
    """(table_name, column_name, violations) for values over their length.

    ``extra`` maps further column names to boolean Columns that flag a
    violation of another kind (for example an amount that does not fit).
    """
    conds = {c: F.length(F.col(c)) > n for c, n in bounds.items()}
    conds.update(extra or {})
    row = df.agg(*[F.count_if(cond).alias(c) for c, cond in conds.items()])
    return _long_format(row, table_name, list(conds), "violations")


def missing_references(child: DataFrame, child_key: str, parent_keys: DataFrame,
                       relation: str, source: F.Column) -> DataFrame:
    """(relation, source, missing_id, rows) for non-NULL keys absent from the parent.

    The child is first reduced to one row per (source, key) with its count,
    so a hot key costs one row in the join.
    """
    per_key = (child.filter(F.col(child_key).isNotNull())
               .groupBy(source.alias("source"), F.col(child_key).alias("missing_id"))
               .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("missing_id")).distinct()
    return (per_key.join(parents, "missing_id", "left_anti")
            .select(F.lit(relation).alias("relation"), "source", "missing_id", "rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keys held by more than one distinct id; keys containing NULL are exempt."""
    return (df.dropna(subset=list(keys)).groupBy(*keys)
            .agg(F.count_distinct(id_col).alias("ids")).filter(F.col("ids") > 1))
