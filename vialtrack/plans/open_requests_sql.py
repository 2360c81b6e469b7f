"""The picks of open requests after all changes, stated as plain SQL (DuckDB dialect)."""

from vialtrack.plans.export_sql import changed_table_sql
from vialtrack.plans.request_pull_sql import PLASMA_PICK_LIST_SQL, SERUM_PICK_LIST_SQL

_COLUMNS = "specimen_id, pnumber, visit_number, date_drawn, inventory_id, specimen_type, centre, label, top_container_type"

WAITING_REQUESTS_SQL = f"""
WITH specimen_now AS (SELECT * FROM {changed_table_sql("specimen")}),
position_now AS (SELECT * FROM {changed_table_sql("specimen_position")})
SELECT * FROM (
  WITH specimen AS (SELECT * FROM specimen_now), specimen_position AS (SELECT * FROM position_now)
  SELECT request_id, 'serum' AS kind, {_COLUMNS} FROM ({SERUM_PICK_LIST_SQL})
  UNION ALL SELECT request_id, 'plasma', {_COLUMNS} FROM ({PLASMA_PICK_LIST_SQL}))
"""
