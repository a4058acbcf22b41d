"""Oracle SQL (DuckDB dialect) for the reports, over views of the stored
tables named sessions, clients, trainees, contracts and feedbacks."""

TOP_SESSIONS_ALL_SQL = """SELECT s.code, s.titre, s.date_debut, count(t.id) AS nb_stagiaires
FROM sessions s LEFT JOIN trainees t ON t.session_id = s.id
WHERE month(s.date_debut) BETWEEN 7 AND 9
GROUP BY s.id, s.code, s.titre, s.date_debut"""

TRAINEES_PER_SESSION_SQL = """SELECT s.titre, c.raison_sociale AS client, count(t.id) AS nb_stagiaires
FROM sessions s JOIN clients c ON c.id = s.client_id
LEFT JOIN trainees t ON t.session_id = s.id
GROUP BY s.titre, c.raison_sociale"""

ACTIVE_CONTRACTS_SQL = """SELECT c.raison_sociale, count(*) AS nb_contrats_actifs,
       CAST(sum(k.montant_ht) AS DECIMAL(22, 2)) AS montant_total_ht
FROM contracts k JOIN clients c ON c.id = k.client_id
WHERE k.statut = 'actif' GROUP BY c.raison_sociale"""

SESSION_FILL_RATE_SQL = """SELECT s.id AS session_id, count(t.id) AS trainees, s.places_max,
       count(t.id) / s.places_max AS fill_rate, count(t.id) > s.places_max AS over_capacity
FROM sessions s LEFT JOIN trainees t ON t.session_id = s.id
GROUP BY s.id, s.places_max"""

RATING_BY_CLIENT_SQL = """SELECT c.id AS client_id, c.raison_sociale, count(DISTINCT f.session_id) AS sessions,
       count(*) AS feedbacks, avg(f.note_globale) AS avg_note
FROM feedbacks f JOIN sessions s ON s.id = f.session_id JOIN clients c ON c.id = s.client_id
GROUP BY c.id, c.raison_sociale"""

CONTRACT_REVENUE_ROLLUP_SQL = """SELECT CASE grouping(client_id, year(date_signature), quarter(date_signature))
            WHEN 0 THEN 'quarter' WHEN 3 THEN 'client' ELSE 'total' END AS level,
       client_id, year(date_signature) AS year, quarter(date_signature) AS quarter,
       count(*) AS contracts, CAST(sum(montant_ht) AS DECIMAL(22, 2)) AS total_ht
FROM contracts
GROUP BY ROLLUP (client_id, year(date_signature), quarter(date_signature))
HAVING grouping(client_id, year(date_signature), quarter(date_signature)) IN (0, 3, 7)"""

CONTRACT_CLIENT_MISMATCH_SQL = """SELECT k.id, k.session_id, k.client_id, s.client_id AS session_client_id
FROM contracts k JOIN sessions s ON s.id = k.session_id WHERE k.client_id <> s.client_id"""

TRAINEE_FEEDBACK_COVERAGE_SQL = """SELECT s.id AS session_id,
       (SELECT count(*) FROM trainees t WHERE t.session_id = s.id) AS trainees,
       (SELECT count(DISTINCT stagiaire_email) FROM feedbacks f WHERE f.session_id = s.id) AS feedback_emails,
       (SELECT count(*) FROM feedbacks f WHERE f.session_id = s.id) AS feedbacks
FROM sessions s"""

CLIENT_RUNNING_REVENUE_SQL = """SELECT id, client_id, date_signature, montant_ht,
       CAST(sum(montant_ht) OVER (PARTITION BY client_id ORDER BY date_signature, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22, 2)) AS running_total
FROM contracts"""

SESSION_RANK_WITHIN_CLIENT_SQL = """WITH r AS (
  SELECT session_id, avg(note_globale) AS avg_note FROM feedbacks GROUP BY session_id
)
SELECT s.client_id, r.session_id, r.avg_note,
       rank() OVER (PARTITION BY s.client_id ORDER BY r.avg_note DESC) AS rank
FROM r JOIN sessions s ON s.id = r.session_id"""

SESSION_DATE_ORDER_SQL = """SELECT id, code, date_debut, date_fin, date_debut - date_fin AS days
FROM sessions WHERE date_fin < date_debut"""

RETENTION_FROM_SESSION_END_SQL = """SELECT f.id, f.session_id,
       CASE WHEN s.date_fin < DATE '2025-10-01' - INTERVAL 180 DAY AND contains(f.stagiaire_email, '@')
            THEN left(sha256(f.stagiaire_email), 12) ELSE f.stagiaire_email END AS stagiaire_email,
       f.date_saisie, f.note_globale, f.commentaire, f.source_csv, f.created_at
FROM feedbacks f LEFT JOIN sessions s ON s.id = f.session_id"""

EXPIRE_OLD_RECORDS_SQL = """WITH e AS (
  SELECT id, coalesce(date_fin + INTERVAL 60 MONTH < DATE '2028-07-01', false) AS expired FROM sessions
),
t AS (SELECT coalesce(e.expired, false) AS x FROM trainees t LEFT JOIN e ON e.id = t.session_id),
f AS (SELECT coalesce(e.expired, false) AS x FROM feedbacks f LEFT JOIN e ON e.id = f.session_id)
SELECT 'trainees' AS table_name, count(*) FILTER (WHERE NOT x) AS kept, count(*) FILTER (WHERE x) AS removed FROM t
UNION ALL
SELECT 'feedbacks', count(*) FILTER (WHERE NOT x), count(*) FILTER (WHERE x) FROM f"""
