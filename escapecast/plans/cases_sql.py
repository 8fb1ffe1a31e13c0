"""DuckDB SQL equivalents of the case extracts, using the default arguments."""

_HISTORY = "BETWEEN DATE '2016-01-01' AND DATE '2018-05-31'"
_RECENT = "BETWEEN DATE '2018-01-01' AND DATE '2018-05-31'"
_CASE_COLUMNS = "product_family, sr_number, case_number, hardware_family, rma_count, created_at, problem_summary"
_CLEAN_NOTE = """
replace(note_type, chr(0), '') AS note_type, replace(notes, chr(0), '') AS notes,
replace(notes_detail, chr(0), '') AS notes_detail
"""
_CASE_HISTORY = """
SELECT d.hardware_family, d.sr_number, d.case_number, d.product_family, d.rma_count, d.created_at,
       d.problem_summary, d.defect_identifier, d.item_name, i.incident_number, n.notes, n.notes_detail
FROM case_details d
JOIN incidents i ON i.incident_number = d.sr_number
JOIN case_notes n ON n.source_object_id = i.incident_id
WHERE d.hardware_family IS NOT NULL
"""

CASES_WITH_RETURNS_SQL = f"""
SELECT DISTINCT {_CASE_COLUMNS} FROM case_details
WHERE product_family IS NOT NULL AND rma_count > 0 AND created_at::DATE {_HISTORY}
"""

CHANGED_CASES_WITH_RETURNS_SQL = f"""
SELECT DISTINCT {_CASE_COLUMNS} FROM case_details
WHERE product_family IS NOT NULL AND rma_count > 0
  AND sr_number IN (SELECT incident_number FROM incidents WHERE updated_at::DATE {_RECENT})
"""

CHANGED_CASE_NOTES_SQL = f"""
SELECT product_family, case_number, {_CLEAN_NOTE}
FROM (SELECT DISTINCT product_family, case_number FROM case_details
      WHERE product_family IS NOT NULL AND rma_count > 0)
JOIN case_notes USING (case_number)
WHERE updated_at::DATE {_RECENT}
"""

_BUNDLE = f"""
SELECT product_family, sr_number, case_number, {_CLEAN_NOTE}
FROM (SELECT DISTINCT product_family, sr_number, case_number FROM cases) LEFT JOIN case_notes USING (case_number)
"""

CASE_NOTE_BUNDLE_SQL = f"WITH cases AS ({CASES_WITH_RETURNS_SQL}) {_BUNDLE}"

CHANGED_CASE_NOTE_BUNDLE_SQL = (
    f"WITH cases AS ({CHANGED_CASES_WITH_RETURNS_SQL}) {_BUNDLE}"
)

FAMILY_CASE_HISTORY_SQL = f"{_CASE_HISTORY} AND i.created_at::DATE {_HISTORY}"

CHANGED_FAMILY_CASE_HISTORY_SQL = f"{_CASE_HISTORY} AND i.updated_at::DATE {_RECENT}"

CASES_WITH_NOTES_SQL = f"""
SELECT DISTINCT sr_number, case_number, product_family, created_at, problem_summary,
       note_type, notes, notes_detail
FROM case_details JOIN case_notes USING (case_number)
WHERE created_at::DATE {_HISTORY}
"""

INCIDENTS_WITH_LISTED_NOTES_SQL = """
WITH flagged AS (
    SELECT *, incident_id IN (
        SELECT incident_id FROM incidents JOIN case_details ON incident_number = sr_number WHERE rma_count > 0
    ) AS listed
    FROM incidents
)
SELECT i.incident_id, i.incident_number, i.case_number, i.incident_status, i.listed,
       n.note_type, n.notes, n.notes_detail
FROM flagged i LEFT JOIN case_notes n ON n.case_number = CASE WHEN i.listed THEN i.case_number END
"""

ESCALATED_INCIDENT_NOTES_SQL = """
SELECT i.incident_id, i.case_number, n.note_type, n.notes, n.notes_detail, n.updated_at
FROM (SELECT DISTINCT incident_id, case_number FROM incidents
      WHERE incident_id IN (SELECT incident_id FROM incidents WHERE incident_status = 'escalated')) i
JOIN case_notes n ON n.source_object_id = i.incident_id
"""

INCIDENT_CASE_MAP_SQL = """
SELECT DISTINCT incident_id, case_number FROM incidents
WHERE incident_id IN (SELECT source_object_id FROM case_notes)
"""
