"""Oracle SQL (DuckDB dialect) for the per-run staging queries.

These read the saved responses and crawls directly; the tests compare the
Spark results with them.
"""

CRAWL_CTE = """
last AS (
  SELECT run_id,
         min(page_no) FILTER (WHERE next_cursor IS NULL OR next_cursor = '') AS last_page
  FROM trainee_pages GROUP BY run_id
),
used AS (
  SELECT p.* FROM trainee_pages p JOIN last l USING (run_id)
  WHERE l.last_page IS NOT NULL AND p.page_no <= l.last_page
),
crawl AS (
  SELECT run_id, page_no, CAST(pos AS INTEGER) AS pos, it.id AS id, it.session_id AS session_id,
         it.prenom AS prenom, it.nom AS nom, it.email AS email
  FROM (SELECT run_id, page_no, unnest(items) AS it, unnest(range(len(items))) AS pos FROM used)
)"""

TRAINEE_CRAWL_ITEMS_SQL = f"WITH {CRAWL_CTE}\nSELECT * FROM crawl"

CRAWL_STATUS_SQL = """WITH per_run AS (
  SELECT run_id, count(*) AS pages,
         min(page_no) FILTER (WHERE next_cursor IS NULL OR next_cursor = '') AS last_page
  FROM trainee_pages GROUP BY run_id
),
used AS (
  SELECT p.run_id, count(*) AS used_pages, sum(len(p.items)) AS items
  FROM trainee_pages p JOIN per_run r USING (run_id)
  WHERE p.page_no <= r.last_page GROUP BY p.run_id
)
SELECT r.run_id, r.pages, r.last_page IS NOT NULL AS complete,
       coalesce(u.used_pages, 0) AS used_pages, r.pages - coalesce(u.used_pages, 0) AS ignored_pages,
       coalesce(u.items, 0) AS items
FROM per_run r LEFT JOIN used u USING (run_id)"""

SESSION_ITEM_ERRORS_SQL = """WITH e AS (
  SELECT run_id, pos, list_sort(list_filter([
    CASE WHEN id IS NULL OR code IS NULL OR titre IS NULL OR client_id IS NULL
              OR client_raison_sociale IS NULL OR date_debut IS NULL OR date_fin IS NULL
              OR duree_heures IS NULL OR places_max IS NULL THEN 'missing' END,
    CASE WHEN (date_debut IS NOT NULL AND NOT coalesce(
                 regexp_full_match(date_debut, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(date_debut, '%Y-%m-%d') IS NOT NULL, false))
           OR (date_fin IS NOT NULL AND NOT coalesce(
                 regexp_full_match(date_fin, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(date_fin, '%Y-%m-%d') IS NOT NULL, false)) THEN 'date' END,
    CASE WHEN length(code) < 3 OR length(code) > 64 THEN 'code' END,
    CASE WHEN duree_heures < 1 THEN 'duree_heures' END,
    CASE WHEN places_max < 1 THEN 'places_max' END], lambda x: x IS NOT NULL)) AS errors
  FROM session_items
)
SELECT * FROM e WHERE len(errors) > 0"""

TRAINEE_ITEM_ERRORS_SQL = f"""WITH {CRAWL_CTE},
e AS (
  SELECT run_id, page_no, pos, list_filter([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN session_id IS NULL THEN 'session_id' END,
    CASE WHEN prenom IS NULL THEN 'prenom' END, CASE WHEN nom IS NULL THEN 'nom' END,
    CASE WHEN email IS NULL THEN 'email' END], lambda x: x IS NOT NULL) AS missing
  FROM crawl
)
SELECT * FROM e WHERE len(missing) > 0"""

RUN_CLIENTS_SQL = """SELECT run_id, client_id, client_raison_sociale AS raison_sociale,
       printf('FR%011d', client_id) AS siret
FROM session_items WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, client_id ORDER BY pos DESC) = 1"""

GATE_TRAINEE_EMAILS_SQL = f"""WITH {CRAWL_CTE},
active AS (
  SELECT DISTINCT run_id, id AS session_id FROM session_items
  WHERE id IS NOT NULL AND regexp_full_match(date_fin, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND CAST(try_strptime(date_fin, '%Y-%m-%d') AS DATE) >= CAST(fetched_at AS DATE)
)
SELECT c.run_id, c.page_no, c.pos, c.id, c.session_id,
       CASE WHEN a.session_id IS NOT NULL THEN c.email END AS email
FROM crawl c LEFT JOIN active a USING (run_id, session_id)"""

CRAWL_PAGE_GAPS_SQL = """WITH last AS (
  SELECT run_id,
         min(page_no) FILTER (WHERE next_cursor IS NULL OR next_cursor = '') AS last_page
  FROM trainee_pages GROUP BY run_id
),
expected AS (
  SELECT run_id, CAST(unnest(range(1, last_page + 1)) AS INTEGER) AS page_no
  FROM last WHERE last_page IS NOT NULL
)
SELECT e.run_id, e.page_no FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM trainee_pages p WHERE p.run_id = e.run_id AND p.page_no = e.page_no)"""
