"""Contracts: files applied in name order, each accepted or rejected whole.

A file is rejected if any element lacks a field, has a statut longer than its
column, or names a client or session the stored tables do not hold. Accepted
files upsert by contract id; the last element in (file_name, pos) order
wins and the first accepted file fixes created_at. Acceptance depends only on
the clients and sessions tables, so all files are judged in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow import schema as S

VALUE_COLUMNS = ["client_id", "session_id", "statut", "montant_ht", "date_signature"]


def file_status(files: DataFrame, elements: DataFrame, clients: DataFrame,
                sessions: DataFrame) -> DataFrame:
    """(file_name, received_at, elements, accepted) per distinct file; an empty array is accepted."""
    known_clients = clients.select(F.col("id").alias("client_id"), F.lit(True).alias("_client"))
    known_sessions = sessions.select(F.col("id").alias("session_id"), F.lit(True).alias("_session"))
    null_field = F.lit(False)
    for c in ["id", *VALUE_COLUMNS]:
        null_field = null_field | F.col(c).isNull()
    bad = (null_field | (F.length("statut") > S.CONTRACT_BOUNDS["statut"])
           | F.col("_client").isNull() | F.col("_session").isNull())
    judged = (elements.join(known_clients, "client_id", "left")
              .join(known_sessions, "session_id", "left"))
    found = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("elements"), (F.count_if(bad) == 0).alias("accepted"))
    given = files.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.bool_or(F.col("body").rlike(r"^\s*\[\s*\]\s*$")).alias("_empty"))
    return given.join(found, "file_name", "left").select(
        "file_name", "received_at", F.coalesce("elements", F.lit(0)).alias("elements"),
        F.coalesce("accepted", "_empty").alias("accepted"))


def accepted_elements(elements: DataFrame, status: DataFrame) -> DataFrame:
    return elements.join(status.filter("accepted").select("file_name"), "file_name")


def contracts_table(elements: DataFrame, status: DataFrame) -> DataFrame:
    order = F.struct("file_name", "pos")
    agg = accepted_elements(elements, status).groupBy("id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), order).alias("_v"),
        F.min_by("received_at", order).alias("created_at"))
    return agg.select("id", "_v.*", "created_at")


def load_report(elements: DataFrame, status: DataFrame) -> DataFrame:
    """Per file: elements, accepted, inserted (new id) and updated counts."""
    firsts = (accepted_elements(elements, status).groupBy("id")
              .agg(F.min(F.struct("file_name", "pos")).alias("_first"))
              .groupBy(F.col("_first.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("_inserted")))
    return (status.join(firsts, "file_name", "left")
            .select("file_name", F.col("elements").cast("bigint"), "accepted",
                    F.when(F.col("accepted"), F.coalesce("_inserted", F.lit(0)))
                    .otherwise(0).cast("bigint").alias("inserted"),
                    F.when(F.col("accepted"), F.col("elements") - F.coalesce("_inserted", F.lit(0)))
                    .otherwise(0).cast("bigint").alias("updated")))
