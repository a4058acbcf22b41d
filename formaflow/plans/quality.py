"""Data-quality checks over staged inputs and the tables a run would produce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.operators.checks import length_violations, missing_references, null_counts
from formaflow.plans.catalog import Catalog
from formaflow.plans.sessions import SESSION_FIELDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(cat: Catalog) -> DataFrame:
    """NULL counts in required columns of every staged input."""
    return _union([
        null_counts(cat.session_items, "sessions", SESSION_FIELDS),
        null_counts(cat.session_runs.crawl, "trainees", ["id", "session_id", "prenom", "nom"]),
        null_counts(cat.contract_elements, "contracts",
                    ["id", "client_id", "session_id", "statut", "montant_ht", "date_signature"]),
        null_counts(cat.feedback_valid, "feedbacks",
                    ["session_id", "date_saisie", "note_globale", "source_csv"]),
    ])


def check_unique(cat: Catalog) -> DataFrame:
    """Session codes held by more than one id in the table each run would produce."""
    return cat.session_runs.state().code_conflicts


def check_foreign_keys(cat: Catalog) -> DataFrame:
    runs = cat.session_runs.state()
    trainee = runs.missing_sessions.select(
        F.lit("trainee.session").alias("relation"), F.col("run_id").cast("string").alias("source"),
        F.col("session_id").alias("missing_id"), "rows")
    elements = cat.contract_elements
    return _union([
        trainee,
        missing_references(elements, "client_id", cat.clients_table.select("id"),
                           "contract.client", F.col("file_name")),
        missing_references(elements, "session_id", cat.sessions_table.select("id"),
                           "contract.session", F.col("file_name")),
        missing_references(cat.feedback_valid, "session_id", cat.sessions_table.select("id"),
                           "feedback.session", F.col("source_csv")),
    ])


def check_column_bounds(cat: Catalog) -> DataFrame:
    flagged = cat.contract_elements_flagged
    return _union([
        length_violations(cat.session_items, "sessions", S.SESSION_BOUNDS),
        length_violations(cat.session_runs.crawl, "trainees", S.TRAINEE_BOUNDS),
        length_violations(flagged, "contracts", S.CONTRACT_BOUNDS,
                          {"montant_ht": F.col("amount_is_number") & F.col("montant_ht").isNull()}),
        length_violations(cat.feedback_valid, "feedbacks", S.FEEDBACK_BOUNDS),
    ])
