"""DuckDB reference queries for the streaming jobs' final results, after all input has been processed."""

CONVERSION_LABELS_SQL = """
SELECT identifier, min(modified_at)::DATE AS conversion_date, min(modified_at) AS first_converted_at,
       max(modified_at) AS last_converted_at, count(DISTINCT modified_at) AS conversions
FROM defect_audit
WHERE field_name = 'Found' AND new_value = 'customer-use' AND modified_at IS NOT NULL
GROUP BY identifier
"""

CURRENT_INCIDENTS_SQL = """
SELECT * FROM incidents
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY updated_at DESC NULLS LAST, incident_status DESC NULLS LAST, incident_number DESC NULLS LAST,
             case_number DESC NULLS LAST, created_at DESC NULLS LAST) = 1
"""

CASE_NOTE_FEED_SQL = """
SELECT DISTINCT product_family, case_number, source_object_id, replace(note_type, chr(0), '') AS note_type,
       replace(notes, chr(0), '') AS notes, replace(notes_detail, chr(0), '') AS notes_detail, updated_at
FROM case_notes JOIN case_details USING (case_number)
WHERE product_family IS NOT NULL AND rma_count > 0
"""
