"""Row counts of the source snapshot stated as plain SQL (DuckDB dialect)."""

SOURCE_SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "specimen", "specimen_type", "study", "center", "container_type", "collection_event",
        "patient", "event_attr", "container", "specimen_position", "dispatch_specimen", "request_line",
    )
)

ROOT_POINTER_REPAIR_SQL = """
WITH RECURSIVE up AS (
  SELECT id, id AS node, 0 AS steps FROM specimen
  UNION ALL
  SELECT up.id, s.parent_specimen_id, steps + 1 FROM up JOIN specimen s ON s.id = up.node
  WHERE s.parent_specimen_id IS NOT NULL AND steps < 1000
),
roots AS (SELECT up.id, node, steps FROM up JOIN specimen s ON s.id = up.node WHERE s.parent_specimen_id IS NULL)
SELECT s.id AS specimen_id, s.top_specimen_id AS stored_root_id, r.node AS root_id, r.steps AS steps_up
FROM specimen s LEFT JOIN roots r ON r.id = s.id
WHERE s.top_specimen_id IS NULL OR s.top_specimen_id NOT IN (SELECT id FROM specimen) OR s.top_specimen_id <> r.node
"""

SPECIMEN_AS_OF_CHANGE_SQL = """
SELECT s.*, 0 AS revision, CAST(NULL AS BIGINT) AS valid_from, (SELECT min(change_id) FROM specimen_change c WHERE c.id = s.id) AS valid_to
FROM specimen s
UNION ALL
SELECT * EXCLUDE (change_id, op), CAST((SELECT count(*) FROM specimen_change e WHERE e.id = c.id AND e.op <> 'delete' AND e.change_id <= c.change_id) AS INTEGER),
       change_id, (SELECT min(change_id) FROM specimen_change l WHERE l.id = c.id AND l.change_id > c.change_id)
FROM specimen_change c WHERE op <> 'delete'
"""
