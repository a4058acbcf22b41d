"""Contract JSON files to typed elements.

A file's body is a top-level JSON array. ``from_json`` would silently wrap a
lone object into a one-element array, so the body must also start with '['.
Every value is parsed as its JSON text and then converted by explicit rules:
amounts go through an exact decimal and are rounded to cents with halves away
from zero, so no binary floating point touches money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.functions import strict_date

# A JSON number literal.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def amount(text: F.Column) -> F.Column:
    """JSON number text to decimal(12,2), NULL when absent or too large."""
    return text.try_cast(S.AMOUNT)


def contract_elements_with_flags(files: DataFrame) -> DataFrame:
    """One row per array element, plus ``amount_is_number``.

    Rows of ``files`` with equal file_name are copies and count once. A body
    that is not a JSON array stops the job with an error naming the file.
    """
    body = F.col("body")
    parsed = F.from_json(body, S.CONTRACT_ELEMENT_TEXT)
    checked = F.when(body.rlike(r"^\s*\[") & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("contract file is not a JSON array: "),
                               F.coalesce(F.col("file_name"), F.lit("?")))))
    exploded = files.select("file_name", "received_at",
                            F.posexplode(checked).alias("pos", "e"))
    elements = exploded.select(
        "file_name", "received_at", F.col("pos").cast("int").alias("pos"),
        F.col("e.id").try_cast("bigint").alias("id"),
        F.col("e.client_id").try_cast("bigint").alias("client_id"),
        F.col("e.session_id").try_cast("bigint").alias("session_id"),
        F.col("e.statut").alias("statut"),
        amount(F.col("e.montant_ht")).alias("montant_ht"),
        strict_date(F.col("e.date_signature")).alias("date_signature"),
        F.coalesce(F.col("e.montant_ht").rlike(JSON_NUMBER), F.lit(False)).alias("amount_is_number"),
    )
    return elements.dropDuplicates(["file_name", "pos"])


ELEMENT_COLUMNS = ["file_name", "pos", "id", "client_id", "session_id", "statut",
                   "montant_ht", "date_signature"]


def contract_elements(files: DataFrame) -> DataFrame:
    """(file_name, pos, id, client_id, session_id, statut, montant_ht, date_signature)."""
    return contract_elements_with_flags(files).select(*ELEMENT_COLUMNS)
