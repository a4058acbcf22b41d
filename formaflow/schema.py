"""Declared schemas of the raw inputs and the stored tables, with bounds.

Raw inputs are read with these schemas, so a field outside them (for
example a trainee's phone number inside a saved API page) is never read.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEEDBACK_ROWS = T.StructType([
    T.StructField("source_csv", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("stagiaire_email", T.StringType()),
    T.StructField("date_saisie", T.StringType()),
    T.StructField("note_globale", T.StringType()),
    T.StructField("commentaire", T.StringType()),
])

SESSION_ITEMS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("titre", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("client_raison_sociale", T.StringType()),
    T.StructField("date_debut", T.StringType()),
    T.StructField("date_fin", T.StringType()),
    T.StructField("duree_heures", T.LongType()),
    T.StructField("places_max", T.LongType()),
])

# The five trainee fields that may be stored. Anything else in a saved page
# (telephone_personnel, date_naissance, unknown fields) is outside the
# read schema and never leaves the file.
TRAINEE_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("prenom", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("email", T.StringType()),
])
ALLOWED_TRAINEE_FIELDS = [f.name for f in TRAINEE_ITEM.fields]

TRAINEE_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("items", T.ArrayType(TRAINEE_ITEM)),
])

CONTRACT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# One contract element as text: every value is kept as the JSON text it was
# written as, then converted by explicit rules.
CONTRACT_ELEMENT_TEXT = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("statut", T.StringType()),
    T.StructField("montant_ht", T.StringType()),
    T.StructField("date_signature", T.StringType()),
]))

AMOUNT = T.DecimalType(12, 2)
AMOUNT_SUM = T.DecimalType(22, 2)

FEEDBACKS_TABLE_COLUMNS = ["id", "session_id", "stagiaire_email", "date_saisie",
                           "note_globale", "commentaire", "source_csv", "created_at"]
SESSIONS_TABLE_COLUMNS = ["id", "code", "titre", "client_id", "date_debut", "date_fin",
                          "duree_heures", "places_max", "created_at"]
CLIENTS_TABLE_COLUMNS = ["id", "siret", "raison_sociale", "created_at"]
TRAINEES_TABLE_COLUMNS = ["id", "session_id", "prenom", "nom", "email", "created_at"]
CONTRACTS_TABLE_COLUMNS = ["id", "client_id", "session_id", "statut", "montant_ht",
                           "date_signature", "created_at"]

# Column length bounds of the stored tables, in Unicode characters.
SESSION_BOUNDS = {"code": 64, "titre": 255, "client_raison_sociale": 255}
TRAINEE_BOUNDS = {"prenom": 128, "nom": 128, "email": 255}
CONTRACT_BOUNDS = {"statut": 16}
FEEDBACK_BOUNDS = {"stagiaire_email": 255, "source_csv": 255}

# Session code length, inclusive.
CODE_MIN, CODE_MAX = 3, 64
