"""The four raw inputs as Parquet tables under one folder.

Each reader applies the declared schema, so column pruning and filter
pushdown reach the Parquet scan and undeclared fields are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formaflow import schema as S


def _read(spark: SparkSession, root: str, name: str, declared) -> DataFrame:
    """The table; one that is absent is an error, since a mistyped folder would read as no data."""
    return spark.read.schema(declared).parquet(f"{root.rstrip('/')}/{name}.parquet")


def feedback_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV record of a feedback export file, all fields as text."""
    return _read(spark, root, "feedback_rows", S.FEEDBACK_ROWS)


def session_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of a saved sessions API response."""
    return _read(spark, root, "session_items", S.SESSION_ITEMS)


def trainee_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per saved trainee API page; items carry only allowed fields."""
    return _read(spark, root, "trainee_pages", S.TRAINEE_PAGES)


def contract_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per contracts JSON file, its whole text in ``body``."""
    return _read(spark, root, "contract_files", S.CONTRACT_FILES)
