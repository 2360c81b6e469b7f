"""The request pulls stated as plain SQL (DuckDB dialect), used by the tests
as an independent statement of each result."""

from vialtrack.plans.inventory_sql import (
    ALLOWED_SS_BOX_LIST_SQL,
    SERUM_TYPE_LIST_SQL,
    SPECIMEN_DETAILS_SQL,
    SUBJECT_VIA_OWN_VISIT_SQL,
)
from vialtrack.plans.request_files_sql import REQUEST_FILE_PARSE_SQL

PARSED_REQUESTS_SQL = f"""
SELECT p.*, l.key_text FROM ({REQUEST_FILE_PARSE_SQL}) p JOIN request_line l ON l.line_id = p.request_id
"""

REQUEST_DATE_BAND_MATCHES_SQL = f"""
SELECT q.request_id, o.specimen_id,
       CAST(date_diff('day', q.request_date, CAST(r.created_at AS DATE)) AS INTEGER) AS day_offset
FROM ({REQUEST_FILE_PARSE_SQL}) q
JOIN ({SUBJECT_VIA_OWN_VISIT_SQL}) o ON o.pnumber = q.pnumber
JOIN specimen s ON s.id = o.specimen_id
JOIN specimen r ON r.id = s.top_specimen_id
WHERE q.request_date IS NOT NULL
  AND abs(date_diff('day', q.request_date, CAST(r.created_at AS DATE))) <= 5
"""


def _candidates_sql(kind: str, types: str) -> str:
    return f"""
SELECT q.request_id, d.specimen_id,
       CAST(date_diff('day', q.request_date, CAST(d.date_drawn AS DATE)) AS INTEGER) AS day_offset,
       d.pnumber, d.visit_number, d.date_drawn, d.inventory_id, d.specimen_type, d.centre,
       d.container_id, d.container_label || coalesce(d.position_string, '') AS label,
       d.top_container_type, d.position_string, q.quota
FROM ({PARSED_REQUESTS_SQL}) q
JOIN ({SPECIMEN_DETAILS_SQL}) d ON d.pnumber = q.pnumber
WHERE q.kind = '{kind}' AND q.request_date IS NOT NULL
  AND d.root_inventory_id IS NOT NULL AND d.container_label IS NOT NULL
  AND d.study = 'KDCS' AND d.specimen_type IN {types} AND d.activity_status_id = 1
  AND (NOT starts_with(d.container_label, 'SS') OR d.container_label IN {ALLOWED_SS_BOX_LIST_SQL})
  AND abs(date_diff('day', q.request_date, CAST(d.date_drawn AS DATE))) <= 5
"""


def _candidate_columns_sql(cands: str) -> str:
    return f"""
SELECT request_id, specimen_id, day_offset, pnumber, visit_number, date_drawn, inventory_id,
       specimen_type, centre, container_id, label, top_container_type
FROM ({cands})
"""


def _pick_list_sql(cands: str) -> str:
    return f"""
SELECT request_id, specimen_id, pnumber, visit_number, strftime(date_drawn, '%Y-%m-%d') AS date_drawn,
       inventory_id, specimen_type, centre, label, top_container_type
FROM ({cands})
"""


def _type_counts_sql(cands: str) -> str:
    return f"""
SELECT request_id, pnumber, min_by(visit_number, specimen_id) AS visit_number,
       strftime(min_by(date_drawn, specimen_id), '%Y-%m-%d') AS date_drawn, specimen_type,
       count(*) AS specimen_count
FROM ({cands})
GROUP BY request_id, pnumber, specimen_type
"""


def _unmatched_sql(kind: str, cands: str) -> str:
    return f"""
SELECT q.request_id, q.batch_id,
       'no specimens found for patient: patient: ' || q.key_text || ', date: ' || coalesce(q.date_text, '')
         AS message
FROM ({PARSED_REQUESTS_SQL}) q
WHERE q.kind = '{kind}' AND NOT EXISTS (SELECT 1 FROM ({cands}) c WHERE c.request_id = q.request_id)
"""


SERUM_CANDIDATE_ROWS_SQL = _candidates_sql("serum", SERUM_TYPE_LIST_SQL)
PLASMA_CANDIDATE_ROWS_SQL = _candidates_sql("plasma", "('Plasma')")

SERUM_CANDIDATES_SQL = _candidate_columns_sql(SERUM_CANDIDATE_ROWS_SQL)
SERUM_PICK_LIST_SQL = _pick_list_sql(SERUM_CANDIDATE_ROWS_SQL)
SERUM_TYPE_COUNTS_SQL = _type_counts_sql(SERUM_CANDIDATE_ROWS_SQL)
SERUM_UNMATCHED_REQUESTS_SQL = _unmatched_sql("serum", SERUM_CANDIDATE_ROWS_SQL)

PLASMA_CANDIDATES_SQL = _candidate_columns_sql(PLASMA_CANDIDATE_ROWS_SQL)
PLASMA_TYPE_COUNTS_SQL = _type_counts_sql(PLASMA_CANDIDATE_ROWS_SQL)
PLASMA_UNMATCHED_REQUESTS_SQL = _unmatched_sql("plasma", PLASMA_CANDIDATE_ROWS_SQL)

PLASMA_PICK_LIST_SQL = f"""
SELECT request_id, specimen_id, pnumber, visit_number, strftime(date_drawn, '%Y-%m-%d') AS date_drawn,
       inventory_id, specimen_type, centre, label, top_container_type, CAST(pick_rank AS INTEGER) AS pick_rank
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY specimen_id, container_id, position_string NULLS FIRST) AS pick_rank
      FROM ({PLASMA_CANDIDATE_ROWS_SQL}))
WHERE quota IS NULL OR pick_rank <= quota
"""

PLASMA_QUOTA_FILL_SQL = f"""
SELECT q.request_id, q.quota, coalesce(c.n, 0) AS candidates, coalesce(p.n, 0) AS picked,
       CASE WHEN q.quota IS NOT NULL AND q.quota > coalesce(c.n, 0) THEN q.quota - coalesce(p.n, 0)
            ELSE 0 END AS shortfall
FROM ({PARSED_REQUESTS_SQL}) q
LEFT JOIN (SELECT request_id, count(*) AS n FROM ({PLASMA_CANDIDATE_ROWS_SQL}) GROUP BY request_id) c
  ON c.request_id = q.request_id
LEFT JOIN (SELECT request_id, count(*) AS n FROM ({PLASMA_PICK_LIST_SQL}) GROUP BY request_id) p
  ON p.request_id = q.request_id
WHERE q.kind = 'plasma'
"""

PLASMA_SHARED_PICKS_SQL = f"""
WITH p AS ({PLASMA_PICK_LIST_SQL}),
s AS (SELECT specimen_id, count(DISTINCT request_id) AS requests FROM p GROUP BY specimen_id
      HAVING count(DISTINCT request_id) > 1)
SELECT DISTINCT p.specimen_id, p.inventory_id, p.request_id, s.requests
FROM p JOIN s ON s.specimen_id = p.specimen_id
"""


def _missed_sql(kind: str, types: str) -> str:
    return f"""
SELECT q.request_id, q.kind, q.pnumber,
       CASE WHEN q.request_date IS NULL THEN 'bad_date'
            WHEN q.pnumber NOT IN (SELECT pnumber FROM patient) THEN 'unknown_patient'
            WHEN n.day_offset IS NULL THEN 'no_usable_specimen' ELSE 'other_date' END AS reason,
       n.day_offset, n.specimens
FROM ({PARSED_REQUESTS_SQL}) q
LEFT JOIN (SELECT * FROM (
  SELECT q.request_id, CAST(date_diff('day', q.request_date, CAST(d.date_drawn AS DATE)) AS INTEGER) AS day_offset,
         count(DISTINCT d.specimen_id) AS specimens
  FROM ({PARSED_REQUESTS_SQL}) q JOIN ({SPECIMEN_DETAILS_SQL}) d ON d.pnumber = q.pnumber
  WHERE q.request_date IS NOT NULL AND d.date_drawn IS NOT NULL AND d.root_inventory_id IS NOT NULL
    AND d.container_label IS NOT NULL AND d.study = 'KDCS' AND d.specimen_type IN {types} AND d.activity_status_id = 1
    AND (NOT starts_with(d.container_label, 'SS') OR d.container_label IN {ALLOWED_SS_BOX_LIST_SQL})
  GROUP BY ALL
  ) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(day_offset), day_offset) = 1
) n ON n.request_id = q.request_id
WHERE q.kind = '{kind}' AND (n.day_offset IS NULL OR abs(n.day_offset) > 5)
"""


MISSED_REQUEST_REVIEW_SQL = _missed_sql("serum", SERUM_TYPE_LIST_SQL) + "UNION ALL" + _missed_sql("plasma", "('Plasma')")
