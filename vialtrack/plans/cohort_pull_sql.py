"""The cohort pull stated as plain SQL (DuckDB dialect), used by the tests
as an independent statement of its result."""

from vialtrack.plans.inventory_sql import SPECIMEN_DETAILS_SQL

COHORT_PICK_LIST_SQL = f"""
WITH keys AS (
  SELECT DISTINCT batch_id, rtrim(key_text, ' ') AS key FROM request_line WHERE kind = 'cohort'),
cand AS (
  SELECT k.batch_id, d.* FROM ({SPECIMEN_DETAILS_SQL}) d JOIN keys k ON d.pnumber = k.key
  WHERE d.root_inventory_id IS NOT NULL AND d.container_label IS NOT NULL
    AND NOT starts_with(d.container_label, 'SS') AND d.specimen_type = 'PlasmaL1000'
    AND d.activity_status_id = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, pnumber, visit_number
    ORDER BY specimen_id, container_id, position_string NULLS FIRST) AS rn FROM cand)
SELECT batch_id, pnumber, visit_number, strftime(date_drawn, '%Y-%m-%d') AS date_drawn, specimen_id,
       inventory_id, specimen_type, centre, container_label || coalesce(position_string, '') AS label,
       top_container_type
FROM ranked WHERE rn = 1
"""

COHORT_MISSES_SQL = f"""
WITH keys AS (
  SELECT DISTINCT batch_id, rtrim(key_text, ' ') AS key FROM request_line WHERE kind = 'cohort'),
picks AS ({COHORT_PICK_LIST_SQL})
SELECT k.batch_id, k.key AS pnumber,
       CASE WHEN EXISTS (SELECT 1 FROM patient p WHERE p.pnumber = k.key) THEN 'no_stored_specimen'
            ELSE 'unknown_patient' END AS reason
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM picks x WHERE x.batch_id = k.batch_id AND x.pnumber = k.key)
"""
