"""DuckDB SQL equivalents of the weekly engineer count jobs, using their default arguments."""

from escapecast.plans.catalog_sql import CONFIGURED_QUERIES_SQL

ENGINEER_ACTIVITY_SQL = """
SELECT m.query_id, m.week_end_date, k.kind, s.manager, s.engineer,
       greatest(m.loaded_on, s.loaded_on) AS loaded_on
FROM query_members m
JOIN defect_snapshots s ON s.defect_id = m.defect_id AND s.week_end_date = m.week_end_date
JOIN (VALUES ('IFD'), ('CFD')) k(kind) ON CASE k.kind WHEN 'IFD' THEN s.ifd_indic ELSE s.cfd_indic END = 1
WHERE m.disposed_indic = 1 AND s.severity_code IN (1, 2, 3)
"""

CALENDAR_WEEKS_SQL = "SELECT DATE '2016-01-02' + 7 * n::INTEGER AS week_end_date FROM range(127) weeks(n)"

ENABLED_ACTIVITY_SQL = f"""
SELECT * FROM ({ENGINEER_ACTIVITY_SQL})
JOIN ({CONFIGURED_QUERIES_SQL}) USING (query_id)
JOIN ({CALENDAR_WEEKS_SQL}) USING (week_end_date)
"""

WEEKLY_ENGINEER_COUNTS_SQL = f"""
SELECT query_id, week_end_date, kind, count(DISTINCT engineer) AS engineer_count
FROM ({ENGINEER_ACTIVITY_SQL}) GROUP BY ALL
"""

STORED_ENGINEER_COUNTS_SQL = f"""
SELECT query_id, week_end_date, kind, bu_name, left(upper(replace(bu_name, ' ', '')), 16) AS short_name,
       count(DISTINCT engineer) AS engineer_count
FROM ({ENABLED_ACTIVITY_SQL}) GROUP BY ALL
"""

STORED_MANAGER_COUNTS_SQL = f"""
SELECT query_id, week_end_date, kind, manager, bu_name, count(DISTINCT engineer) AS engineer_count
FROM ({ENABLED_ACTIVITY_SQL}) GROUP BY ALL
"""

RESUMED_ENGINEER_COUNTS_SQL = f"""
WITH activity AS ({ENABLED_ACTIVITY_SQL}),
first_run AS (
    SELECT *, DATE '2017-06-05' AS run_date FROM activity
    WHERE loaded_on < DATE '2017-06-05' AND week_end_date <= DATE '2017-06-03'
),
second_run AS (
    SELECT a.*, DATE '2018-06-04' AS run_date FROM activity a
    LEFT JOIN (SELECT query_id, max(week_end_date) AS latest FROM first_run GROUP BY ALL) USING (query_id)
    WHERE loaded_on < DATE '2018-06-04' AND (latest IS NULL OR week_end_date > latest)
)
SELECT query_id, week_end_date, kind, bu_name, count(DISTINCT engineer) AS engineer_count, run_date
FROM (FROM first_run UNION ALL FROM second_run) GROUP BY ALL
"""

WEEKS_WITHOUT_DATA_SQL = f"""
WITH empty AS (
    SELECT query_id, unnest((SELECT list(week_end_date) FROM ({CALENDAR_WEEKS_SQL}))) AS week_end_date
    FROM ({CONFIGURED_QUERIES_SQL})
    EXCEPT SELECT query_id, week_end_date FROM ({ENGINEER_ACTIVITY_SQL})
)
SELECT query_id, week_end_date, strftime(week_end_date, '%m-%d-%Y') AS week_text,
       count(DISTINCT defect_id) AS listed_defects
FROM empty LEFT JOIN query_members USING (query_id, week_end_date) GROUP BY ALL
"""

RESTATED_ENGINEER_COUNTS_SQL = f"""
WITH activity AS ({ENABLED_ACTIVITY_SQL}),
first_run AS (
    SELECT query_id, week_end_date, kind, count(DISTINCT engineer) AS previous_count FROM activity
    WHERE loaded_on < DATE '2018-03-05' AND week_end_date <= DATE '2018-02-24' GROUP BY ALL
),
second_run AS (
    SELECT query_id, week_end_date, kind, bu_name, count(DISTINCT engineer) AS engineer_count FROM activity
    WHERE loaded_on < DATE '2018-06-04' AND week_end_date <= DATE '2018-05-26' GROUP BY ALL
)
SELECT *,
       CASE WHEN previous_count IS NULL THEN 'added' WHEN previous_count <> engineer_count THEN 'corrected'
            ELSE 'unchanged' END AS status,
       if(status = 'unchanged', DATE '2018-03-05', DATE '2018-06-04') AS run_date
FROM second_run LEFT JOIN first_run USING (query_id, week_end_date, kind)
"""
