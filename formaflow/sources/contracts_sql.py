"""Oracle SQL (DuckDB dialect) for parsing contract files."""

CONTRACT_ELEMENTS_SQL = """WITH f AS (
  SELECT * FROM contract_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at) = 1
),
e AS (
  SELECT file_name, unnest(json_extract(body, '$[*]')) AS el,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM f
)
SELECT file_name, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(el, '$.client_id') AS BIGINT) AS client_id,
       TRY_CAST(json_extract_string(el, '$.session_id') AS BIGINT) AS session_id,
       json_extract_string(el, '$.statut') AS statut,
       TRY_CAST(round(TRY_CAST(CAST(json_extract(el, '$.montant_ht') AS VARCHAR)
                               AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS montant_ht,
       CASE WHEN regexp_full_match(json_extract_string(el, '$.date_signature'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(el, '$.date_signature'), '%Y-%m-%d') AS DATE)
       END AS date_signature
FROM e"""
