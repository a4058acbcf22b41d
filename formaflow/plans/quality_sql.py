"""Oracle SQL (DuckDB dialect) for the checks on staged inputs."""

from formaflow.plans.feedback_sql import FEEDBACK_STAGED_CTE
from formaflow.plans.sessions_sql import CRAWL_CTE
from formaflow.sources.contracts_sql import CONTRACT_ELEMENTS_SQL

_STAGED = f"""{FEEDBACK_STAGED_CTE},
{CRAWL_CTE.strip()},
elements AS ({CONTRACT_ELEMENTS_SQL.replace('SELECT file_name, CAST(pos', 'SELECT el, file_name, CAST(pos')})"""


def _cells(table: str, source: str, cells: dict[str, str], value: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {cond}) AS {value} FROM {source}" for c, cond in cells.items()]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = f"""WITH {_STAGED},
cells AS (
{_cells('sessions', 'session_items', {c: f'{c} IS NULL' for c in [
    'id', 'code', 'titre', 'client_id', 'client_raison_sociale', 'date_debut', 'date_fin',
    'duree_heures', 'places_max']}, 'nulls')}
UNION ALL
{_cells('trainees', 'crawl', {c: f'{c} IS NULL' for c in ['id', 'session_id', 'prenom', 'nom']}, 'nulls')}
UNION ALL
{_cells('contracts', 'elements', {c: f'{c} IS NULL' for c in [
    'id', 'client_id', 'session_id', 'statut', 'montant_ht', 'date_signature']}, 'nulls')}
UNION ALL
{_cells('feedbacks', 'valid', {c: f'{c} IS NULL' for c in [
    'session_id', 'date_saisie', 'note_globale', 'source_csv']}, 'nulls')}
)
SELECT * FROM cells WHERE nulls > 0"""

CHECK_COLUMN_BOUNDS_SQL = f"""WITH {_STAGED},
cells AS (
{_cells('sessions', 'session_items', {'code': 'length(code) > 64', 'titre': 'length(titre) > 255',
                                      'client_raison_sociale': 'length(client_raison_sociale) > 255'},
        'violations')}
UNION ALL
{_cells('trainees', 'crawl', {'prenom': 'length(prenom) > 128', 'nom': 'length(nom) > 128',
                              'email': 'length(email) > 255'}, 'violations')}
UNION ALL
{_cells('contracts', 'elements', {
    'statut': 'length(statut) > 16',
    'montant_ht': "json_type(json_extract(el, '$.montant_ht')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', "
                  "'HUGEINT') AND montant_ht IS NULL"}, 'violations')}
UNION ALL
{_cells('feedbacks', 'valid', {'stagiaire_email': 'length(stagiaire_email) > 255',
                               'source_csv': 'length(source_csv) > 255'}, 'violations')}
)
SELECT * FROM cells WHERE violations > 0"""
