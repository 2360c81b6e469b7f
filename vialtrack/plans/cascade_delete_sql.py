"""The cascade delete stated as plain SQL (DuckDB dialect), used by the tests
as an independent statement of each result."""

from vialtrack.plans.export_sql import EXPORT_TEMPLATE_SQL

DELETE_KEYS_SQL = """
SELECT DISTINCT rtrim(key_text, ' ') AS inventory_id FROM request_line WHERE kind = 'delete'
"""

DELETE_TARGETS_SQL = f"""
SELECT s.* FROM specimen s WHERE s.inventory_id IN ({DELETE_KEYS_SQL})
"""

_TARGET_IDS = f"SELECT id FROM ({DELETE_TARGETS_SQL})"

DELETE_REMOVED_SPECIMENS_SQL = f"""
SELECT id, inventory_id, top_specimen_id, collection_event_id, activity_status_id FROM ({DELETE_TARGETS_SQL})
"""

DELETE_UNKNOWN_IDS_SQL = f"""
SELECT k.inventory_id FROM ({DELETE_KEYS_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM specimen s WHERE s.inventory_id = k.inventory_id)
"""

DELETE_ROOT_CLEARED_SQL = f"""
SELECT id AS specimen_id, top_specimen_id AS old_top_specimen_id FROM ({DELETE_TARGETS_SQL})
WHERE top_specimen_id IS NOT NULL
"""

DELETE_REMOVED_DISPATCH_LINKS_SQL = f"""
SELECT id, dispatch_id, specimen_id FROM dispatch_specimen WHERE specimen_id IN ({_TARGET_IDS})
"""

DELETE_REMOVED_DISPATCHES_SQL = f"""
SELECT dispatch_id, count(*) FILTER (WHERE specimen_id IN ({_TARGET_IDS})) AS links_removed
FROM dispatch_specimen
GROUP BY dispatch_id
HAVING count(*) FILTER (WHERE specimen_id IN ({_TARGET_IDS})) > 0
   AND count(*) FILTER (WHERE specimen_id NOT IN ({_TARGET_IDS})) = 0
"""

DELETE_REMOVED_VISITS_SQL = f"""
SELECT ce.id AS collection_event_id, ce.patient_id, ce.visit_number
FROM collection_event ce
WHERE ce.id IN (SELECT collection_event_id FROM ({DELETE_TARGETS_SQL}))
  AND NOT EXISTS (SELECT 1 FROM specimen s
                  WHERE s.collection_event_id = ce.id AND s.id NOT IN ({_TARGET_IDS}))
"""

DELETE_REMOVED_EVENT_ATTRS_SQL = f"""
SELECT id, collection_event_id, study_event_attr_id FROM event_attr
WHERE collection_event_id IN (SELECT collection_event_id FROM ({DELETE_REMOVED_VISITS_SQL}))
"""

SPECIMEN_AFTER_DELETE_SQL = f"""
SELECT * FROM specimen WHERE id NOT IN ({_TARGET_IDS})
"""

DISPATCH_SPECIMEN_AFTER_DELETE_SQL = f"""
SELECT * FROM dispatch_specimen WHERE specimen_id NOT IN ({_TARGET_IDS})
"""

COLLECTION_EVENT_AFTER_DELETE_SQL = f"""
SELECT * FROM collection_event
WHERE id NOT IN (SELECT collection_event_id FROM ({DELETE_REMOVED_VISITS_SQL}))
"""

EVENT_ATTR_AFTER_DELETE_SQL = f"""
SELECT * FROM event_attr
WHERE collection_event_id NOT IN (SELECT collection_event_id FROM ({DELETE_REMOVED_VISITS_SQL}))
"""

DELETE_DANGLING_REFERENCES_SQL = f"""
SELECT 'specimen' AS source_table, s.id AS row_id, 'top_specimen_id' AS source_column,
       s.top_specimen_id AS deleted_id
FROM specimen s WHERE s.id NOT IN ({_TARGET_IDS}) AND s.top_specimen_id IN ({_TARGET_IDS})
UNION ALL
SELECT 'specimen', s.id, 'parent_specimen_id', s.parent_specimen_id
FROM specimen s WHERE s.id NOT IN ({_TARGET_IDS}) AND s.parent_specimen_id IN ({_TARGET_IDS})
UNION ALL
SELECT 'specimen_position', sp.id, 'specimen_id', sp.specimen_id
FROM specimen_position sp WHERE sp.specimen_id IN ({_TARGET_IDS})
"""

TARGET_DISPATCHES_SQL = f"""
SELECT specimen_id, dispatch_id, count(*) AS links FROM ({DELETE_REMOVED_DISPATCH_LINKS_SQL})
GROUP BY specimen_id, dispatch_id
"""

TARGET_VISITS_SQL = f"""
SELECT t.id AS specimen_id, t.collection_event_id, ce.patient_id
FROM ({DELETE_TARGETS_SQL}) t JOIN collection_event ce ON ce.id = t.collection_event_id
"""

FIRST_DISPATCH_PER_TARGET_SQL = f"""
SELECT specimen_id, min(dispatch_id) AS dispatch_id, count(DISTINCT dispatch_id) AS shipments
FROM ({DELETE_REMOVED_DISPATCH_LINKS_SQL}) GROUP BY specimen_id
"""

DISPATCH_SIZES_SQL = f"""
SELECT dispatch_id, count(*) AS links,
       count(*) FILTER (WHERE specimen_id NOT IN ({_TARGET_IDS})) AS links_after
FROM dispatch_specimen GROUP BY dispatch_id
"""

CASCADE_DELETE_SQL = f"""
SELECT 'root_cleared' AS step, (SELECT count(*) FROM ({DELETE_ROOT_CLEARED_SQL})) AS rows
UNION ALL SELECT 'dispatch_links_deleted', (SELECT count(*) FROM ({DELETE_REMOVED_DISPATCH_LINKS_SQL}))
UNION ALL SELECT 'specimens_deleted', (SELECT count(*) FROM ({DELETE_TARGETS_SQL}))
UNION ALL SELECT 'dispatches_deleted', (SELECT count(*) FROM ({DELETE_REMOVED_DISPATCHES_SQL}))
UNION ALL SELECT 'event_attrs_deleted', (SELECT count(*) FROM ({DELETE_REMOVED_EVENT_ATTRS_SQL}))
UNION ALL SELECT 'visits_deleted', (SELECT count(*) FROM ({DELETE_REMOVED_VISITS_SQL}))
UNION ALL SELECT 'ids_not_found', (SELECT count(*) FROM ({DELETE_UNKNOWN_IDS_SQL}))
UNION ALL SELECT 'dangling_positions',
  (SELECT count(*) FROM specimen_position WHERE specimen_id IN ({_TARGET_IDS}))
UNION ALL SELECT 'dangling_roots',
  (SELECT count(*) FROM specimen WHERE id NOT IN ({_TARGET_IDS}) AND top_specimen_id IN ({_TARGET_IDS}))
"""

EXPORT_AFTER_DELETE_SQL = EXPORT_TEMPLATE_SQL.format(
    specimen=f"({SPECIMEN_AFTER_DELETE_SQL})", collection_event=f"({COLLECTION_EVENT_AFTER_DELETE_SQL})"
)

DISPATCH_AFTER_DELETE_SQL = f"""
SELECT * FROM dispatch WHERE id NOT IN (SELECT dispatch_id FROM ({DELETE_REMOVED_DISPATCHES_SQL}))
"""

# A line deletes what no earlier line with its key deleted; shipments and visits go with their last specimen.
SPECIMEN_DELETE_LOG_SQL = f"""
WITH lines AS (SELECT line_id, batch_id, rtrim(key_text, ' ') AS inventory_id FROM request_line WHERE kind = 'delete'),
gone AS (SELECT s.id, s.collection_event_id AS visit, (SELECT min(line_id) FROM lines l WHERE l.inventory_id = s.inventory_id) AS line
         FROM ({DELETE_TARGETS_SQL}) s),
links AS (SELECT d.dispatch_id, g.line FROM dispatch_specimen d JOIN gone g ON g.id = d.specimen_id),
shipments AS (SELECT dispatch_id, max(line) AS line FROM links
              WHERE dispatch_id IN (SELECT dispatch_id FROM ({DELETE_REMOVED_DISPATCHES_SQL})) GROUP BY dispatch_id),
visits AS (SELECT visit, max(line) AS line FROM gone
           WHERE visit IN (SELECT collection_event_id FROM ({DELETE_REMOVED_VISITS_SQL})) GROUP BY visit),
attrs AS (SELECT v.line FROM event_attr a JOIN visits v ON v.visit = a.collection_event_id)
SELECT *, (SELECT count(*) FROM gone WHERE line = line_id) AS specimens,
       (SELECT count(*) FROM links WHERE line = line_id) AS dispatch_links,
       (SELECT count(*) FROM shipments WHERE line = line_id) AS dispatches,
       (SELECT count(*) FROM visits WHERE line = line_id) AS visits,
       (SELECT count(*) FROM attrs WHERE line = line_id) AS event_attrs
FROM lines
"""
