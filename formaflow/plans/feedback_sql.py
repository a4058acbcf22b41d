"""Oracle SQL (DuckDB dialect) for the feedback queries.

Written independently of the Spark code, over views named after the raw
inputs, and used by the tests as an oracle: Unicode white space is spelled
out as a character class, and ids come from a plain ``row_number()``.
"""

# Unicode White_Space characters, as an RE2 character class.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def _plain_int(stripped: str, typ: str) -> str:
    return (f"CASE WHEN regexp_full_match({stripped}, '[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_replace({stripped}, '\\.0$', '') AS {typ}) END")


FEEDBACK_STAGED_CTE = f"""
records AS (
  SELECT * FROM feedback_rows
  QUALIFY row_number() OVER (PARTITION BY source_csv, line ORDER BY received_at) = 1
),
stripped AS (
  SELECT *, {_strip('session_id')} AS sid_s, {_strip('note_globale')} AS note_s,
         (session_id IS NULL OR stagiaire_email IS NULL OR date_saisie IS NULL
          OR note_globale IS NULL OR commentaire IS NULL) AS short
  FROM records
),
staged AS (
  SELECT source_csv, line, received_at,
         session_id AS raw_session_id, date_saisie AS raw_date, note_globale AS raw_note,
         {_plain_int('sid_s', 'BIGINT')} AS session_id,
         NULLIF({_strip('stagiaire_email')}, '') AS stagiaire_email,
         CASE WHEN regexp_full_match(date_saisie, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date_saisie, '%Y-%m-%d') AS DATE) END AS date_saisie,
         {_plain_int('note_s', 'INTEGER')} AS note_globale,
         NULLIF({_strip('commentaire')}, '') AS commentaire,
         short
  FROM stripped
),
judged AS (
  SELECT *, list_sort(list_distinct(list_filter([
      CASE WHEN short THEN 'short' END,
      CASE WHEN raw_session_id IS NOT NULL AND session_id IS NULL THEN 'session_id' END,
      CASE WHEN raw_date IS NOT NULL AND date_saisie IS NULL THEN 'date_saisie' END,
      CASE WHEN raw_note IS NOT NULL AND (note_globale IS NULL OR note_globale NOT BETWEEN 1 AND 5)
           THEN 'note_globale' END], lambda x: x IS NOT NULL))) AS errors
  FROM staged
),
valid AS (
  SELECT source_csv, line, received_at, session_id, stagiaire_email, date_saisie,
         note_globale, commentaire
  FROM judged WHERE len(errors) = 0
)"""

FEEDBACK_TABLE_CTE = FEEDBACK_STAGED_CTE + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY session_id, stagiaire_email, date_saisie
                            ORDER BY source_csv DESC, line DESC) AS from_last,
         first_value(source_csv) OVER k AS origin_csv,
         first_value(line) OVER k AS origin_line,
         first_value(received_at) OVER k AS first_received
  FROM valid WHERE stagiaire_email IS NOT NULL
  WINDOW k AS (PARTITION BY session_id, stagiaire_email, date_saisie ORDER BY source_csv, line
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
merged AS (
  SELECT session_id, stagiaire_email, date_saisie, note_globale, commentaire, source_csv,
         origin_csv, origin_line, first_received AS created_at
  FROM ranked WHERE from_last = 1
  UNION ALL
  SELECT session_id, stagiaire_email, date_saisie, note_globale, commentaire, source_csv,
         source_csv, line, received_at
  FROM valid WHERE stagiaire_email IS NULL
),
stored AS (
  SELECT row_number() OVER (ORDER BY origin_csv, origin_line) AS id, *
  FROM merged
)"""

FEEDBACK_CLEAN_SQL = f"""WITH {FEEDBACK_STAGED_CTE}
SELECT source_csv, line, received_at, session_id, stagiaire_email, date_saisie, note_globale,
       commentaire, short
FROM staged"""

FEEDBACK_VALID_SQL = f"WITH {FEEDBACK_STAGED_CTE}\nSELECT * FROM valid"

FEEDBACK_REJECTS_SQL = f"""WITH {FEEDBACK_STAGED_CTE}
SELECT source_csv, line, errors FROM judged WHERE len(errors) > 0"""

STORED_COLUMNS = ("id, session_id, stagiaire_email, date_saisie, note_globale, commentaire, "
                  "source_csv, created_at")

FEEDBACKS_TABLE_SQL = f"WITH {FEEDBACK_TABLE_CTE}\nSELECT {STORED_COLUMNS} FROM stored"

INGEST_FEEDBACKS_SQL = f"""WITH {FEEDBACK_TABLE_CTE},
per_file AS (
  SELECT source_csv, count(*) AS read, count(*) FILTER (WHERE len(errors) = 0) AS valid,
         count(*) FILTER (WHERE len(errors) > 0) AS rejected
  FROM judged GROUP BY source_csv
),
ins AS (SELECT origin_csv AS source_csv, count(*) AS inserted FROM stored GROUP BY origin_csv)
SELECT p.source_csv, p.read, p.valid, p.rejected, coalesce(i.inserted, 0) AS inserted,
       p.valid - coalesce(i.inserted, 0) AS updated
FROM per_file p LEFT JOIN ins i USING (source_csv)"""

RELOAD_FEEDBACKS_SQL = f"""WITH {FEEDBACK_TABLE_CTE},
top AS (SELECT max(id) AS m FROM stored),
again AS (
  SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY source_csv, line) AS id,
         session_id, stagiaire_email, date_saisie, note_globale, commentaire, source_csv,
         received_at AS created_at
  FROM valid WHERE stagiaire_email IS NULL
)
SELECT {STORED_COLUMNS} FROM stored UNION ALL SELECT * FROM again"""


def _retained(as_of: str, purge: bool, hash_: bool) -> str:
    comment = (f"CASE WHEN date_saisie < DATE '{as_of}' - INTERVAL 30 DAY THEN NULL "
               f"ELSE commentaire END") if purge else "commentaire"
    email = (f"CASE WHEN date_saisie < DATE '{as_of}' - INTERVAL 180 DAY "
             f"AND contains(stagiaire_email, '@') THEN left(sha256(stagiaire_email), 12) "
             f"ELSE stagiaire_email END") if hash_ else "stagiaire_email"
    return (f"WITH {FEEDBACK_TABLE_CTE}\nSELECT id, session_id, {email} AS stagiaire_email, "
            f"date_saisie, note_globale, {comment} AS commentaire, source_csv, created_at "
            f"FROM stored")


PURGE_COMMENTS_SQL = _retained("2025-10-01", True, False)
PSEUDONYMIZE_EMAILS_SQL = _retained("2025-10-01", False, True)

APPLY_RETENTION_SQL = f"""WITH {FEEDBACK_TABLE_CTE}
SELECT count(*) FILTER (WHERE date_saisie < DATE '2025-10-01' - INTERVAL 30 DAY
                          AND commentaire IS NOT NULL) AS comments_purged,
       count(*) FILTER (WHERE date_saisie < DATE '2025-10-01' - INTERVAL 180 DAY
                          AND contains(stagiaire_email, '@')) AS emails_hashed
FROM stored"""

RATING_BY_SESSION_SQL = f"""WITH {FEEDBACK_TABLE_CTE}
SELECT session_id, count(*) AS feedbacks, avg(note_globale) AS avg_note,
       count(*) FILTER (WHERE note_globale IN (1, 2)) AS low,
       (count(*) FILTER (WHERE note_globale IN (1, 2)))::DOUBLE / count(*) AS share_low
FROM stored GROUP BY session_id"""

RATING_TREND_BY_QUARTER_SQL = f"""WITH {FEEDBACK_TABLE_CTE},
q AS (
  SELECT year(date_saisie) AS year, quarter(date_saisie) AS quarter, count(*) AS feedbacks,
         avg(note_globale) AS avg_note,
         (count(*) FILTER (WHERE note_globale = 5))::DOUBLE / count(*) AS share_top
  FROM stored GROUP BY 1, 2
)
SELECT *, avg_note - lag(avg_note) OVER (ORDER BY year, quarter) AS delta_avg FROM q"""

FEEDBACK_LINES_SQL = f"""WITH {FEEDBACK_TABLE_CTE}
SELECT 'session=' || session_id || ' note=' || note_globale || ' | '
       || coalesce(commentaire, 'None') || ' (source: ' || source_csv || ')' AS line
FROM stored ORDER BY note_globale, date_saisie DESC, id LIMIT 50"""

LATE_FEEDBACK_RECORDS_SQL = f"""WITH {FEEDBACK_STAGED_CTE},
q AS (
  SELECT *, make_date(CAST(regexp_extract(source_csv, '^feedbacks_([0-9]{{4}})_T([1-4])', 1) AS INTEGER),
                      (CAST(regexp_extract(source_csv, '^feedbacks_([0-9]{{4}})_T([1-4])', 2) AS INTEGER) - 1) * 3 + 1,
                      1) AS quarter_start
  FROM valid WHERE regexp_matches(source_csv, '^feedbacks_[0-9]{{4}}_T[1-4]')
)
SELECT source_csv, line, date_saisie, quarter_start,
       CAST(quarter_start - date_saisie AS INTEGER) AS days_early
FROM q WHERE date_saisie < quarter_start"""

FILE_ARRIVAL_LAG_SQL = """WITH f AS (
  SELECT source_csv, min(received_at) AS received_at,
         CAST(regexp_extract(source_csv, '^feedbacks_([0-9]{4})_T([1-4])', 1) AS INTEGER) AS y,
         CAST(regexp_extract(source_csv, '^feedbacks_([0-9]{4})_T([1-4])', 2) AS INTEGER) AS q
  FROM feedback_rows WHERE regexp_matches(source_csv, '^feedbacks_[0-9]{4}_T[1-4]')
  GROUP BY source_csv
),
e AS (SELECT *, last_day(make_date(y, q * 3, 1)) AS quarter_end FROM f)
SELECT source_csv, received_at, quarter_end,
       CAST(CAST(received_at AS DATE) - quarter_end AS INTEGER) AS lag_days,
       CAST(received_at AS DATE) - quarter_end > 45 AS late
FROM e"""

DUPLICATE_FEEDBACK_RECORDS_SQL = """WITH records AS (
  SELECT * FROM feedback_rows
  QUALIFY row_number() OVER (PARTITION BY source_csv, line ORDER BY received_at) = 1
),
g AS (
  SELECT session_id, stagiaire_email, date_saisie, note_globale, commentaire,
         count(*) AS copies, min({'s': source_csv, 'l': line}) AS f
  FROM records GROUP BY ALL HAVING count(*) >= 2
)
SELECT session_id, stagiaire_email, date_saisie, note_globale, commentaire, copies,
       f.s AS first_source, f.l AS first_line
FROM g"""

COMMENTS_WITH_PERSONAL_DATA_SQL = f"""WITH {FEEDBACK_TABLE_CTE},
flags AS (
  SELECT id, session_id,
         regexp_matches(commentaire, '[^{WHITE_SPACE[1:-1]}]@[^{WHITE_SPACE[1:-1]}]*\\.\\pL\\pL') AS has_email,
         regexp_matches(commentaire,
           '(^|[^0-9])([0-9]{{10}}|[0-9]{{2}}([ .-][0-9]{{2}}){{4}})($|[^0-9])') AS has_phone
  FROM stored WHERE commentaire IS NOT NULL
)
SELECT * FROM flags WHERE has_email OR has_phone"""

COMMENT_WORDS_CTE = f"""{FEEDBACK_TABLE_CTE},
words AS (
  SELECT id, lower(unnest(regexp_extract_all(commentaire, '\\pL+'))) AS word
  FROM stored WHERE commentaire IS NOT NULL
)"""

COMMENT_WORD_COUNTS_SQL = f"""WITH {COMMENT_WORDS_CTE}
SELECT word, count(*) AS occurrences, count(DISTINCT id) AS rows
FROM words GROUP BY word ORDER BY occurrences DESC, word LIMIT 100"""
