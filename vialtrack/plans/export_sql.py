"""The export's rows and numbering stated as plain SQL over the source
tables, used by the tests as an independent statement of the result."""

EXPORT_TEMPLATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.id, sp.container_id, sp.position_string NULLS FIRST) AS BIGINT) AS id,
       s.inventory_id AS INVENTORY_ID, st.name AS SPECIMEN_TYPE, r.inventory_id AS SINVENTORY_ID,
       stu.name_short AS STUDY, p.pnumber AS PNUMBER, ce.visit_number AS VNUMBER,
       r.created_at AS DATE_DRAWN, s.created_at AS CREATED_AT, c.name_short AS CENTER,
       ct.label || sp.position_string AS POS_LABEL, s.quantity AS QUANTITY,
       tt.name_short AS TOP_CONTAINER, CAST(NULL AS VARCHAR) AS COMMENT
FROM {specimen} s
JOIN {specimen} r ON r.id = s.top_specimen_id
JOIN specimen_type st ON st.id = s.specimen_type_id
JOIN center c ON c.id = s.current_center_id
JOIN {collection_event} ce ON ce.id = r.collection_event_id
JOIN patient p ON p.id = ce.patient_id
JOIN study stu ON stu.id = p.study_id
LEFT JOIN specimen_position sp ON sp.specimen_id = s.id
LEFT JOIN container ct ON ct.id = sp.container_id
LEFT JOIN container top ON top.id = ct.top_container_id
LEFT JOIN container_type tt ON tt.id = top.container_type_id
WHERE s.activity_status_id = 1
  AND (ct.label IS NULL OR ct.label NOT LIKE 'SS%')
"""

#: The export's columns but for its row number.
EXPORT_COLUMNS_SQL = """INVENTORY_ID, SPECIMEN_TYPE, SINVENTORY_ID, STUDY, PNUMBER, VNUMBER, DATE_DRAWN, CREATED_AT, CENTER,
POS_LABEL, QUANTITY, TOP_CONTAINER, COMMENT"""


def changed_table_sql(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM {table}_change)
UNION ALL SELECT * EXCLUDE (change_id, op) FROM {table}_change c
WHERE op <> 'delete' AND change_id = (SELECT max(change_id) FROM {table}_change l WHERE l.id = c.id))"""


EXPORT_CHANGES_SQL = f"""
WITH before AS (SELECT {EXPORT_COLUMNS_SQL} FROM ({EXPORT_TEMPLATE_SQL.format(specimen="specimen", collection_event="collection_event")})),
after AS (SELECT {EXPORT_COLUMNS_SQL} FROM ({EXPORT_TEMPLATE_SQL.replace("specimen_position sp", changed_table_sql("specimen_position") + " sp")
    .format(specimen=changed_table_sql("specimen"), collection_event="collection_event")})),
differ AS (SELECT INVENTORY_ID FROM (FROM before EXCEPT ALL FROM after) UNION SELECT INVENTORY_ID FROM (FROM after EXCEPT ALL FROM before))
SELECT CASE WHEN INVENTORY_ID IN (SELECT INVENTORY_ID FROM before) THEN 'changed' ELSE 'added' END AS change, *
FROM after WHERE INVENTORY_ID IN (FROM differ)
UNION ALL
SELECT 'removed', * FROM before WHERE INVENTORY_ID IN (FROM differ) AND INVENTORY_ID NOT IN (SELECT INVENTORY_ID FROM after)
"""

SPECIMEN_EXPORT_SQL = EXPORT_TEMPLATE_SQL.format(specimen="specimen", collection_event="collection_event")

EXPORT_PARTIAL_REFRESH_SQL = f"""
SELECT {EXPORT_COLUMNS_SQL} FROM ({EXPORT_TEMPLATE_SQL.replace("specimen_position sp", changed_table_sql("specimen_position") + " sp")
    .format(specimen=changed_table_sql("specimen"), collection_event="collection_event")})
"""

STOCK_REPORT_SQL = f"""
SELECT STUDY AS study, SPECIMEN_TYPE AS specimen_type, CENTER AS centre, count(*) AS specimens, count(DISTINCT PNUMBER) AS patients,
       CAST(sum(QUANTITY) AS DECIMAL(30, 10)) AS quantity, count(*) - count(QUANTITY) AS unmeasured
FROM (SELECT DISTINCT INVENTORY_ID, STUDY, SPECIMEN_TYPE, CENTER, PNUMBER, QUANTITY FROM ({SPECIMEN_EXPORT_SQL}))
GROUP BY CUBE (STUDY, SPECIMEN_TYPE, CENTER)
"""

EXPORT_OMISSIONS_SQL = """
WITH r AS (
  SELECT s.*, root.id AS root_id, ce.id AS visit_id, p.id AS known_patient, st.id AS known_study
  FROM specimen s LEFT JOIN specimen root ON root.id = s.top_specimen_id LEFT JOIN collection_event ce ON ce.id = root.collection_event_id
  LEFT JOIN patient p ON p.id = ce.patient_id LEFT JOIN study st ON st.id = p.study_id)
SELECT id AS specimen_id, inventory_id, reason FROM (
  SELECT id, inventory_id, 'inactive' AS reason FROM specimen WHERE activity_status_id <> 1
  UNION ALL SELECT id, inventory_id, 'unknown_type' FROM specimen WHERE specimen_type_id NOT IN (SELECT id FROM specimen_type)
  UNION ALL SELECT id, inventory_id, 'unknown_centre' FROM specimen WHERE current_center_id NOT IN (SELECT id FROM center)
  UNION ALL SELECT id, inventory_id, 'ss_storage' FROM specimen s WHERE id IN (SELECT specimen_id FROM specimen_position)
    AND NOT EXISTS (SELECT 1 FROM specimen_position sp LEFT JOIN container c ON c.id = sp.container_id
                    WHERE sp.specimen_id = s.id AND coalesce(c.label NOT LIKE 'SS%', true))
  UNION ALL SELECT id, inventory_id, CASE WHEN root_id IS NULL THEN 'no_root' WHEN visit_id IS NULL THEN 'no_visit'
    WHEN known_patient IS NULL THEN 'unknown_patient' ELSE 'unknown_study' END FROM r WHERE known_study IS NULL)
"""
