"""Checks on feedback export files: late records, late files, repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.functions import quarter_end, quarter_start
from formaflow.plans.feedback import RAW_FIELDS, distinct_records

# File names start with 'feedbacks_', a four-digit year, '_T' and the quarter.
QUARTER_FILE = r"^feedbacks_([0-9]{4})_T([1-4])"


def with_file_quarter(df: DataFrame) -> DataFrame:
    """Add year and quarter read from source_csv; other names are dropped."""
    name = F.col("source_csv")
    return (df.filter(name.rlike(QUARTER_FILE))
            .withColumn("_year", F.regexp_extract(name, QUARTER_FILE, 1).cast("int"))
            .withColumn("_quarter", F.regexp_extract(name, QUARTER_FILE, 2).cast("int")))


def late_feedback_records(valid: DataFrame) -> DataFrame:
    """Valid records entered before the first day of their file's quarter."""
    q = with_file_quarter(valid).withColumn("quarter_start",
                                            quarter_start(F.col("_year"), F.col("_quarter")))
    return (q.filter(F.col("date_saisie") < F.col("quarter_start"))
            .select("source_csv", "line", "date_saisie", "quarter_start",
                    F.datediff("quarter_start", "date_saisie").cast("int").alias("days_early")))


def file_arrival_lag(rows: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Per export file: days from its quarter's last day to its arrival."""
    files = rows.groupBy("source_csv").agg(F.min("received_at").alias("received_at"))
    q = with_file_quarter(files).withColumn(
        "quarter_end", quarter_end(F.col("_year"), F.col("_quarter")))
    lag = F.datediff(F.to_date("received_at"), F.col("quarter_end")).cast("int")
    return q.select("source_csv", "received_at", "quarter_end", lag.alias("lag_days"),
                    (lag > late_after_days).alias("late"))


def duplicate_feedback_records(rows: DataFrame) -> DataFrame:
    """Groups of two or more records with identical raw fields (NULL = NULL)."""
    first = F.min(F.struct("source_csv", "line"))
    return (distinct_records(rows).groupBy(*RAW_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .filter(F.col("copies") >= 2)
            .select(*RAW_FIELDS, F.col("copies").cast("bigint"),
                    F.col("_first.source_csv").alias("first_source"),
                    F.col("_first.line").alias("first_line")))
