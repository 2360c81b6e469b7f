"""The inventory queries stated as plain SQL over the source tables (DuckDB
dialect), used by the tests as an independent statement of each result."""

# Detail rows per specimen and position, subject from the specimen's own visit.
SPECIMEN_DETAILS_SQL = """
SELECT s.id AS specimen_id, s.inventory_id, s.activity_status_id, st.name_short AS specimen_type,
       r.inventory_id AS root_inventory_id, r.created_at AS date_drawn, p.pnumber, ce.visit_number,
       stu.name_short AS study, s.quantity, c.name_short AS centre, sp.container_id,
       ct.label AS container_label, sp.position_string, tt.name_short AS top_container_type
FROM specimen s
JOIN specimen_type st ON st.id = s.specimen_type_id
JOIN center c ON c.id = s.current_center_id
JOIN collection_event ce ON ce.id = s.collection_event_id
JOIN patient p ON p.id = ce.patient_id
JOIN study stu ON stu.id = p.study_id
LEFT JOIN specimen r ON r.id = s.top_specimen_id
LEFT JOIN specimen_position sp ON sp.specimen_id = s.id
LEFT JOIN container ct ON ct.id = sp.container_id
LEFT JOIN container top ON top.id = ct.top_container_id
LEFT JOIN container_type tt ON tt.id = top.container_type_id
"""

# Patient, visit and study of each specimen through its own visit.
SUBJECT_VIA_OWN_VISIT_SQL = """
SELECT s.id AS specimen_id, s.collection_event_id, p.pnumber, ce.visit_number, stu.name_short AS study
FROM specimen s
JOIN collection_event ce ON ce.id = s.collection_event_id
JOIN patient p ON p.id = ce.patient_id
JOIN study stu ON stu.id = p.study_id
"""

SPECIMEN_ROOT_LINK_SQL = """
SELECT s.id AS specimen_id, s.top_specimen_id, r.id AS root_id, r.inventory_id AS root_inventory_id,
       r.created_at AS date_drawn
FROM specimen s LEFT JOIN specimen r ON r.id = s.top_specimen_id
"""

SPECIMEN_LOOKUPS_SQL = """
SELECT s.id AS specimen_id, st.name AS type_name, st.name_short AS type_name_short, c.name_short AS centre
FROM specimen s
JOIN specimen_type st ON st.id = s.specimen_type_id
JOIN center c ON c.id = s.current_center_id
"""

SUBJECT_VIA_ROOT_SQL = """
SELECT s.id AS specimen_id, r.id AS root_id, r.collection_event_id, p.pnumber, ce.visit_number,
       stu.name_short AS study
FROM specimen s
JOIN specimen r ON r.id = s.top_specimen_id
JOIN collection_event ce ON ce.id = r.collection_event_id
JOIN patient p ON p.id = ce.patient_id
JOIN study stu ON stu.id = p.study_id
"""

SPECIMEN_POSITIONS_SQL = """
SELECT sp.id AS position_id, sp.specimen_id, sp.container_id, ct.label AS container_label,
       sp.position_string, ct.label || sp.position_string AS export_label,
       CASE WHEN ct.label IS NOT NULL THEN ct.label || coalesce(sp.position_string, '') END AS report_label
FROM specimen_position sp LEFT JOIN container ct ON ct.id = sp.container_id
"""

SPECIMEN_TOP_CONTAINER_SQL = """
SELECT c.id AS container_id, c.label, c.top_container_id, t.label AS top_label,
       ty.name_short AS top_container_type
FROM container c
LEFT JOIN container t ON t.id = c.top_container_id
LEFT JOIN container_type ty ON ty.id = t.container_type_id
"""

ACTIVE_SPECIMENS_SQL = """
SELECT id AS specimen_id, inventory_id FROM specimen WHERE activity_status_id = 1
"""

ROOTLESS_SPECIMENS_SQL = """
SELECT s.id AS specimen_id, s.top_specimen_id,
       CASE WHEN s.top_specimen_id IS NULL THEN 'null_root' ELSE 'missing_root' END AS reason
FROM specimen s LEFT JOIN specimen r ON r.id = s.top_specimen_id
WHERE r.id IS NULL
"""

UNPLACED_SPECIMENS_SQL = """
SELECT s.id AS specimen_id, count(sp.id) AS positions
FROM specimen s
LEFT JOIN specimen_position sp ON sp.specimen_id = s.id
LEFT JOIN container ct ON ct.id = sp.container_id
GROUP BY s.id
HAVING count(ct.id) = 0
"""

STUDY_SPECIMENS_SQL = f"""
SELECT specimen_id, pnumber, visit_number FROM ({SUBJECT_VIA_OWN_VISIT_SQL}) WHERE study = 'KDCS'
"""

SERUM_TYPE_LIST_SQL = "('Serum B', 'SerumB100', 'SerumB300', 'SerumG100', 'SerumG300', 'SerumG400')"

SPECIMENS_OF_TYPES_SQL = f"""
SELECT s.id AS specimen_id, st.name_short AS specimen_type
FROM specimen s JOIN specimen_type st ON st.id = s.specimen_type_id
WHERE st.name_short IN {SERUM_TYPE_LIST_SQL}
"""

ALLOWED_SS_BOX_LIST_SQL = (
    "('SSBH08', 'SSBH09', 'SSBH10', 'SSBH11', 'SSBH12', 'SSBH13', 'SSBH14', 'SSBH15', "
    "'SSBJ01', 'SSBJ02', 'SSBJ03', 'SSBJ04', 'SSBJ05', 'SSBJ06')"
)

EXPORT_STORAGE_FILTER_SQL = """
SELECT s.id AS specimen_id, sp.container_id, ct.label AS container_label
FROM specimen s
LEFT JOIN specimen_position sp ON sp.specimen_id = s.id
LEFT JOIN container ct ON ct.id = sp.container_id
WHERE ct.label IS NULL OR NOT starts_with(ct.label, 'SS')
"""

ALLOW_LISTED_STORAGE_SQL = f"""
SELECT sp.specimen_id, sp.container_id, ct.label AS container_label
FROM specimen_position sp
JOIN specimen s ON s.id = sp.specimen_id
JOIN container ct ON ct.id = sp.container_id
WHERE NOT starts_with(ct.label, 'SS') OR ct.label IN {ALLOWED_SS_BOX_LIST_SQL}
"""

STRICT_STORAGE_SQL = """
SELECT sp.specimen_id, sp.container_id, ct.label AS container_label
FROM specimen_position sp
JOIN specimen s ON s.id = sp.specimen_id
JOIN container ct ON ct.id = sp.container_id
WHERE NOT starts_with(ct.label, 'SS')
"""

DENSE_ROW_NUMBERS_SQL = """
SELECT id AS specimen_id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS row_number FROM specimen
"""

VISIT_SIZES_SQL = """
SELECT ce.id AS collection_event_id, count(s.id) AS specimens,
       count(s.id) FILTER (WHERE s.activity_status_id = 1) AS active
FROM collection_event ce LEFT JOIN specimen s ON s.collection_event_id = ce.id
GROUP BY ce.id
"""

FIRST_SPECIMEN_PER_VISIT_SQL = f"""
SELECT pnumber, visit_number, min(specimen_id) AS specimen_id, count(*) AS specimens
FROM ({SUBJECT_VIA_OWN_VISIT_SQL})
GROUP BY pnumber, visit_number
"""
