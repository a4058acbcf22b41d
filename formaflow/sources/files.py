"""Raw deliveries read from files, in the shape of the raw tables.

- Feedback exports: UTF-8, ';'-separated CSV with a header, quoted fields,
  doubled quotes and embedded newlines. Each record keeps its file name, its
  record number (the header is line 1) and when the file was received.
- Contract files: a whole file per row, as (file_name, received_at, body).
- Saved API responses: a sessions response per file named ``<run_id>.json``;
  a trainee page per file named ``<run_id>_<page_no>.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formaflow.sources import responses
from formaflow.sources.csv_records import read_csv_records

FEEDBACK_FIELDS = ["session_id", "stagiaire_email", "date_saisie", "note_globale", "commentaire"]


def _whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.text(pattern, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"))


def read_feedback_csv(spark: SparkSession, path: str, sep: str = ";", arrivals: DataFrame | None = None) -> DataFrame:
    """Feedback CSV files as (source_csv, line, received_at, five raw text fields).

    ``arrivals`` (source_csv, received_at) tells when each file was received;
    without it, the files' modification times do.
    """
    rows = read_csv_records(spark, path, FEEDBACK_FIELDS, sep)
    # One row for each file, so the records stay where they are.
    return rows if arrivals is None else rows.drop("received_at").join(F.broadcast(arrivals), "source_csv").select(rows.columns)


def read_contract_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Contract JSON files as (file_name, received_at, body)."""
    return _whole_files(spark, pattern)


def read_session_responses(spark: SparkSession, pattern: str) -> DataFrame:
    """Saved sessions responses (``<run_id>.json``) as session items."""
    run = F.regexp_extract("file_name", r"^([0-9]+)", 1).cast("bigint")
    return responses.session_items(_whole_files(spark, pattern).select(
        run.alias("run_id"), F.col("received_at").alias("fetched_at"), "body"))


def read_trainee_pages(spark: SparkSession, pattern: str) -> DataFrame:
    """Saved trainee pages (``<run_id>_<page_no>.json``) as trainee pages."""
    run, page = (F.regexp_extract("file_name", p, 1) for p in (r"^([0-9]+)_", r"_([0-9]+)\.json$"))
    return responses.trainee_pages(_whole_files(spark, pattern).select(
        run.cast("bigint").alias("run_id"), page.cast("int").alias("page_no"), F.col("received_at").alias("fetched_at"), "body"))
