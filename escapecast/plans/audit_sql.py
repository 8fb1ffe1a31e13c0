"""DuckDB SQL equivalents of the audit log reports, using the default arguments."""

from escapecast.plans.defects_sql import FIRST_RECORDS_SQL

FIRST_CONVERSIONS_SQL = """
SELECT identifier, min(modified_at) AS converted_at FROM defect_audit
WHERE field_name = 'Found' AND new_value = 'customer-use' AND modified_at IS NOT NULL
GROUP BY ALL
"""

CONVERSION_EVENTS_SQL = """
SELECT identifier, modified_at::DATE AS conversion_date, old_value, new_value, field_name
FROM defect_audit
WHERE field_name = 'Found' AND new_value = 'customer-use'
  AND modified_at::DATE BETWEEN DATE '2016-01-01' AND DATE '2018-05-31'
  AND identifier IN (SELECT identifier FROM defects)
"""

COMPONENT_HISTORY_SQL = """
SELECT identifier, modified_at, old_value, new_value, field_name
FROM defect_audit
WHERE field_name = 'Component'
  AND identifier IN (SELECT identifier FROM defects WHERE defect_id IN (SELECT defect_id FROM query_members))
"""

LABEL_RECONCILIATION_SQL = f"""
SELECT identifier, d.ifd_cfd_indic AS label, d.converted_at::DATE AS label_date,
       a.converted_at::DATE AS audit_date,
       CASE WHEN d.record_id IS NULL THEN 'unknown_defect'
            WHEN label IS DISTINCT FROM 1 THEN 'label_missing'
            WHEN audit_date IS NULL THEN 'audit_missing'
            WHEN label_date IS NULL THEN 'date_missing'
            WHEN label_date <> audit_date THEN 'date_differs'
            ELSE 'agrees' END AS finding
FROM ({FIRST_RECORDS_SQL}) d FULL JOIN ({FIRST_CONVERSIONS_SQL}) a USING (identifier)
WHERE d.ifd_cfd_indic = 1 OR a.converted_at IS NOT NULL
"""

COMPONENT_AT_CONVERSION_SQL = f"""
WITH converted AS ({FIRST_CONVERSIONS_SQL}),
moves AS (
    SELECT *, row_number() OVER (
        PARTITION BY identifier ORDER BY modified_at, old_value NULLS FIRST, new_value NULLS FIRST) AS move_no
    FROM (SELECT DISTINCT * FROM defect_audit WHERE field_name = 'Component' AND modified_at IS NOT NULL)
),
counted AS (
    SELECT c.identifier, c.converted_at, count(m.move_no) AS earlier_moves
    FROM converted c LEFT JOIN moves m ON m.identifier = c.identifier AND m.modified_at <= c.converted_at
    GROUP BY ALL
)
SELECT c.identifier, c.converted_at,
       CASE WHEN m.move_no IS NULL THEN d.component
            WHEN earlier_moves > 0 THEN m.new_value ELSE m.old_value END AS component,
       d.component AS current_component, earlier_moves
FROM counted c
JOIN ({FIRST_RECORDS_SQL}) d ON d.identifier = c.identifier
LEFT JOIN moves m ON m.identifier = c.identifier AND m.move_no = greatest(earlier_moves, 1)
"""
