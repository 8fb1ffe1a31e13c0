"""DuckDB SQL equivalents of the tracker export jobs with the default layout."""

from escapecast.plans.audit_sql import FIRST_CONVERSIONS_SQL
from escapecast.plans.defects_sql import (
    FIRST_RECORDS_SQL,
    PLAIN_DESCRIPTION_COLUMNS_SQL,
)

TRACKER_RECORDS_SQL = """
WITH cleaned AS (
    SELECT export_id, line_no, replace(replace(replace(line_text, ',', ' '), '''', ''), '"', '') AS line
    FROM tracker_dump
),
numbered AS (
    SELECT *, sum(starts_with(line, 'DFT')::INTEGER) OVER (PARTITION BY export_id ORDER BY line_no) AS record_no
    FROM cleaned
),
records AS (
    SELECT export_id, min(line_no) AS line_no,
           string_split(string_agg(line, ' ' ORDER BY line_no), '##FS##') AS piece
    FROM numbered GROUP BY export_id, record_no
)
SELECT export_id, line_no, len(piece)::INTEGER AS field_count,
       starts_with(piece[1], 'DFT') AND len(piece) = 8 AS valid,
       nullif(piece[1], '') AS identifier, nullif(piece[2], '') AS project, nullif(piece[3], '') AS component,
       nullif(piece[4], '') AS severity, nullif(piece[5], '') AS state, nullif(piece[6], '') AS submitted,
       nullif(piece[7], '') AS tickets, nullif(piece[8], '') AS release_note
FROM records
"""

TYPED_TRACKER_FIELDS_SQL = rf"""
WITH trimmed AS (
    SELECT export_id, line_no, identifier, coalesce(trim(severity, ' '), '') AS severity,
           coalesce(trim(tickets, ' '), '') AS tickets, coalesce(trim(submitted, ' '), '') AS submitted
    FROM ({TRACKER_RECORDS_SQL}) WHERE valid
)
SELECT export_id, line_no, identifier,
       CASE WHEN severity = '' THEN 0
            WHEN regexp_full_match(severity, '\d{{1,9}}') THEN severity::INTEGER END AS severity_code,
       CASE WHEN tickets = '' THEN 0
            WHEN regexp_full_match(tickets, '\d+(\.\d+)?') THEN tickets::DOUBLE END AS tickets_count,
       CASE WHEN regexp_full_match(submitted, '\d{{4}}-\d\d-\d\d') THEN try_strptime(submitted, '%Y-%m-%d')
            WHEN regexp_full_match(submitted, '\d\d-\d\d-\d{{4}}') THEN try_strptime(submitted, '%m-%d-%Y')
            WHEN regexp_full_match(submitted, '\d{{6}}') THEN try_strptime('20' || submitted, '%Y%m%d')
       END::DATE AS submitted_on,
       (severity_code IS NULL)::INTEGER + (tickets_count IS NULL)::INTEGER
           + (submitted <> '' AND submitted_on IS NULL)::INTEGER AS bad_fields
FROM trimmed
"""

LABELLED_DEFECTS_SQL = f"""
WITH exported AS (
    SELECT * FROM ({TRACKER_RECORDS_SQL}) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY export_id, line_no) = 1
)
SELECT identifier, e.project, e.component, e.state, {PLAIN_DESCRIPTION_COLUMNS_SQL},
       (c.converted_at IS NOT NULL)::INTEGER AS label, c.converted_at::DATE AS conversion_date
FROM exported e
LEFT JOIN ({FIRST_RECORDS_SQL}) d USING (identifier)
LEFT JOIN ({FIRST_CONVERSIONS_SQL}) c USING (identifier)
"""
