"""DuckDB SQL equivalents of the hardware failure reports with default arguments."""

_ANALYSIS_CTES = """
fa AS (SELECT * FROM analysis_cases WHERE case_type = 'FA'),
rc AS (SELECT * FROM analysis_cases WHERE case_type = 'RC'),
items AS (SELECT analysis_number, unnest(affected_items, recursive := true) FROM analysis_cases)
"""
_RETURN_LINES_SQL = """
SELECT * FROM (SELECT header_id, order_number, sr_number, unnest(order_lines, recursive := true)
               FROM return_orders)
WHERE line_category = 'RETURN'
"""

FAILURE_DETAILS_SQL = f"""
WITH {_ANALYSIS_CTES}
SELECT fa.sr_number, fa.product_family, fa.analysis_number AS fa_number, fa.root_cause_code,
       fa.review_summary, fa.originated_at, fi.item_number, fi.failure_mode, fi.failure_code,
       rc.analysis_number AS rc_number, rc.closure_code AS rc_closure_code, rc.case_status AS rc_status,
       ri.manufacturer, ri.part_number
FROM fa
JOIN items fi ON fi.analysis_number = fa.analysis_number
LEFT JOIN rc ON rc.parent_number = fa.analysis_number
LEFT JOIN items ri ON ri.analysis_number = rc.analysis_number AND ri.item_number = fi.item_number
WHERE fa.closure_code = 'Fault Isolated'
  AND fa.sr_number IN (SELECT sr_number::VARCHAR FROM case_details WHERE rma_count > 0)
"""

RETURN_ROOT_CAUSES_SQL = f"""
WITH {_ANALYSIS_CTES}
SELECT l.header_id, l.order_number, l.sr_number, l.item_name, fa.analysis_number AS fa_number,
       fa.product_family, fa.root_cause_code, fa.originated_at, fi.failure_mode, fi.failure_code,
       rc.analysis_number AS rc_number, rc.closure_code AS rc_closure_code, ri.manufacturer, ri.part_number
FROM fa
JOIN ({_RETURN_LINES_SQL}) l ON l.order_number = fa.service_order_number
JOIN items fi ON fi.analysis_number = fa.analysis_number
JOIN rc ON rc.parent_number = fa.analysis_number
JOIN items ri ON ri.analysis_number = rc.analysis_number
WHERE fa.closure_code = 'Fault Isolated' AND fa.product_family IS NOT NULL
  AND fa.originated_at > TIMESTAMP '2016-01-01'
"""

TOP_FAILING_PARTS_SQL = f"""
WITH {_ANALYSIS_CTES},
blames AS (
    SELECT fa.product_family, ri.manufacturer, ri.part_number, count(DISTINCT fa.analysis_number) AS fa_count
    FROM fa
    JOIN items fi ON fi.analysis_number = fa.analysis_number
    JOIN rc ON rc.parent_number = fa.analysis_number
    JOIN items ri ON ri.analysis_number = rc.analysis_number AND ri.item_number = fi.item_number
    WHERE fa.closure_code = 'Fault Isolated' AND fa.product_family IS NOT NULL
      AND ri.manufacturer IS NOT NULL AND ri.part_number IS NOT NULL
    GROUP BY ALL
)
SELECT product_family,
       (row_number() OVER (PARTITION BY product_family
                           ORDER BY fa_count DESC, manufacturer, part_number))::INTEGER AS part_rank,
       manufacturer, part_number, fa_count
FROM blames QUALIFY part_rank <= 3
"""

RETURNED_CASE_DOSSIER_SQL = f"""
WITH {_ANALYSIS_CTES},
cases AS (SELECT DISTINCT sr_number, case_number FROM case_details WHERE rma_count > 0),
noted AS (
    SELECT sr_number, count(n.case_number) AS note_count, max(n.updated_at) AS last_note_at
    FROM cases c LEFT JOIN case_notes n ON n.case_number = c.case_number GROUP BY ALL
)
SELECT s.*,
       (SELECT count(*) FROM ({_RETURN_LINES_SQL}) l WHERE l.sr_number = s.sr_number::VARCHAR) AS returned_lines,
       (SELECT count(*) FROM fa WHERE fa.sr_number = s.sr_number::VARCHAR) AS fa_count,
       (SELECT count(*) FROM fa
        WHERE fa.sr_number = s.sr_number::VARCHAR AND closure_code = 'Fault Isolated') AS isolated_count,
       (SELECT count(*) FROM fa JOIN rc ON rc.parent_number = fa.analysis_number
        WHERE fa.sr_number = s.sr_number::VARCHAR) AS rc_count
FROM noted s
"""
