"""DuckDB SQL equivalents of the catalog lookups."""

CONFIGURED_QUERIES_SQL = """
SELECT query_id, bu_name FROM query_catalog
WHERE entry_kind = 'config' AND view_enabled = 'Y' AND bu_enabled = 'Y' AND query_enabled = 'Y'
  AND query_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY entry_id) = 1
"""

ENABLED_SCORING_QUERIES_SQL = r"""
WITH entries AS (
    (SELECT c.entry_id, c.entry_kind, c.view_id, c.query_id, c.bu_name,
            d.view_name, d.query_name, d.query_definition, d.cutoff
     FROM query_catalog c
     JOIN query_catalog d ON d.entry_kind = 'definition'
      AND d.view_ref = c.view_id::VARCHAR AND d.query_ref = c.query_id::VARCHAR
     WHERE c.entry_kind = 'config' AND c.view_enabled = 'Y' AND c.bu_enabled = 'Y'
       AND c.query_enabled = 'Y' AND c.scoring_enabled = 'Y'
     QUALIFY row_number() OVER (PARTITION BY c.entry_id ORDER BY d.entry_id) = 1)
    UNION ALL
    SELECT entry_id, entry_kind, view_id, query_id, bu_name, view_name, query_name, query_definition, cutoff
    FROM query_catalog WHERE entry_kind = 'user'
)
SELECT * EXCLUDE (cutoff),
       CASE WHEN regexp_full_match(cutoff, ' *[0-9]+(\.[0-9]+)? *') THEN cutoff::DOUBLE END AS saved_cutoff
FROM entries
"""
