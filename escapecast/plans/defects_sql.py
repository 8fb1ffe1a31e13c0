"""DuckDB SQL equivalents of the defect record jobs, using the default arguments."""

from escapecast.plans.population_sql import CLUSTER_MEMBERS_SQL

FIRST_RECORDS_SQL = """
SELECT * FROM defects QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY record_id) = 1
"""

PLAIN_DESCRIPTION_COLUMNS_SQL = r"""
regexp_replace(regexp_replace(headline, ',|\\n', ' ', 'g'), '[^\x00-\x7F]', '', 'g') AS headline,
regexp_replace(regexp_replace(description, ',|\\n', ' ', 'g'), '[^\x00-\x7F]', '', 'g') AS description
"""

DAYS_TAKEN_SQL = (
    "floor((epoch_us(converted_at) - epoch_us(submitted_at)) / 86400e6)::BIGINT"
)

FIRST_RECORD_PER_DEFECT_SQL = """
SELECT identifier, record_id, project, engineer, lifecycle_state_code, submitted_at, headline,
       count(*) OVER (PARTITION BY identifier) AS stored_records
FROM defects QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY record_id) = 1
"""

DUPLICATE_FAMILIES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT identifier, duplicate_of, ifd_cfd_indic FROM ({FIRST_RECORDS_SQL})),
reached AS (
    SELECT identifier, identifier AS root, 0 AS hops, ifd_cfd_indic FROM nodes
    WHERE duplicate_of IS NULL OR duplicate_of NOT IN (SELECT identifier FROM nodes)
    UNION ALL
    SELECT n.identifier, r.root, r.hops + 1, n.ifd_cfd_indic
    FROM nodes n JOIN reached r ON n.duplicate_of = r.identifier
),
families AS (
    SELECT root, count(*) AS family_size, count(*) FILTER (ifd_cfd_indic = 1) AS family_converted
    FROM reached GROUP BY root
)
SELECT identifier, root, hops, family_size, family_converted
FROM nodes LEFT JOIN reached USING (identifier) LEFT JOIN families USING (root)
"""

DEFECT_DESCRIPTIONS_SQL = f"""
SELECT record_id, identifier, {PLAIN_DESCRIPTION_COLUMNS_SQL}
FROM defects WHERE defect_id IN (SELECT defect_id FROM query_members)
"""

DEFECT_DATE_FEATURES_SQL = f"""
SELECT record_id, month(submitted_at)::INTEGER AS submitted_month, year(submitted_at)::INTEGER AS submitted_year,
       strftime(submitted_at, '%Y%m') AS month_tag,
       submitted_at::DATE - (dayofweek(submitted_at) + 1)::INTEGER AS last_saturday,
       last_saturday - 6 AS week_sunday, strftime(last_saturday, '%y%m%d') AS week_tag,
       {DAYS_TAKEN_SQL} AS days_taken
FROM defects
"""

SECOND_CLUSTER_RECORDS_SQL = f"""
SELECT record_id, identifier, project, replace(project, '.', '_') AS collection_name,
       lifecycle_state_code, submitted_at, headline
FROM defects WHERE project IN (SELECT project FROM ({CLUSTER_MEMBERS_SQL}) WHERE cluster_id = 2)
"""

BULK_APPEND_STATUS_SQL = """
SELECT record_id, identifier, project, submitted_at,
       CASE WHEN incomplete THEN 'incomplete'
            WHEN record_id = min(record_id) OVER (PARTITION BY identifier, incomplete) THEN 'inserted'
            ELSE 'duplicate_key' END AS status
FROM (SELECT *, project IS NULL OR submitted_at IS NULL AS incomplete FROM defects)
"""

SUPPORT_LOAD_SQL = f"""
SELECT identifier, project, count(DISTINCT sr_number) AS service_requests,
       count(DISTINCT sr_number) FILTER (rma_count > 0) AS with_returns, min(created_at) AS first_case_at
FROM case_details JOIN ({FIRST_RECORDS_SQL}) ON identifier = defect_identifier
WHERE created_at::DATE BETWEEN DATE '2016-01-01' AND DATE '2018-05-31'
GROUP BY ALL
"""
