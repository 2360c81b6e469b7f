"""Request-file queries stated as plain SQL (DuckDB dialect), used by the
tests as an independent statement of each result."""

from vialtrack.plans.inventory_sql import SUBJECT_VIA_OWN_VISIT_SQL

# A strict ISO calendar date, NULL for any other text or an impossible day.
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
)

REQUEST_FILE_PARSE_SQL = f"""
SELECT line_id AS request_id, batch_id, kind, rtrim(key_text, ' ') AS pnumber, date_text,
       {ISO_DATE_SQL.format(col='date_text')} AS request_date,
       CASE WHEN kind = 'plasma' THEN TRY_CAST(count_text AS INTEGER) END AS quota
FROM request_line WHERE kind IN ('serum', 'plasma')
"""

REQUEST_FILE_VALIDATION_SQL = f"""
SELECT line_id, batch_id, kind, reason FROM (
  SELECT *, CASE
    WHEN trim(coalesce(key_text, ''), ' ') = '' THEN 'blank_key'
    WHEN kind IN ('serum', 'plasma') AND {ISO_DATE_SQL.format(col='date_text')} IS NULL THEN 'bad_date'
    WHEN kind = 'plasma' AND (count_text IS NULL OR NOT regexp_full_match(count_text, '[+-]?[0-9]+'))
      THEN 'bad_count'
  END AS reason
  FROM request_line)
WHERE reason IS NOT NULL
"""

KEY_LIST_LOAD_SQL = """
SELECT DISTINCT batch_id, kind, rtrim(key_text, ' ') AS key
FROM request_line WHERE kind IN ('cohort', 'delete')
"""

SPECIMENS_BY_INVENTORY_IDS_SQL = """
SELECT k.batch_id, s.inventory_id, s.id AS specimen_id, s.activity_status_id
FROM (SELECT DISTINCT batch_id, rtrim(key_text, ' ') AS key FROM request_line WHERE kind = 'delete') k
JOIN specimen s ON s.inventory_id = k.key
"""

COHORT_SPECIMENS_SQL = f"""
SELECT k.batch_id, o.specimen_id, o.pnumber
FROM (SELECT DISTINCT batch_id, rtrim(key_text, ' ') AS key FROM request_line WHERE kind = 'cohort') k
JOIN ({SUBJECT_VIA_OWN_VISIT_SQL}) o ON o.pnumber = k.key
"""

UNKNOWN_KEY_SUGGESTIONS_SQL = """
WITH known AS (SELECT 'patient' AS key_type, pnumber AS k FROM patient UNION SELECT 'specimen', inventory_id FROM specimen),
asked AS (SELECT CASE WHEN kind = 'delete' THEN 'specimen' ELSE 'patient' END AS key_type, rtrim(key_text, ' ') AS q, count(*) AS lines
          FROM request_line WHERE kind IN ('serum', 'plasma', 'cohort', 'delete') GROUP BY ALL),
pairs AS (SELECT a.key_type, q, k, levenshtein(translate(q, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                                               translate(k, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits, lines
          FROM (SELECT * FROM asked a ANTI JOIN known ON a.key_type = known.key_type AND q = k WHERE q <> '') a
          JOIN known ON a.key_type = known.key_type)
SELECT key_type, q AS unknown_key, k AS suggestion, CAST(edits AS INTEGER) AS edits, lines
FROM pairs WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY key_type, q)
"""
