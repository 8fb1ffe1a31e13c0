"""DuckDB SQL for saved-query defects and cluster routing, assuming default arguments."""

from escapecast.plans.population_sql import CLUSTER_MEMBERS_SQL

SCORING_CANDIDATES_SQL = """
SELECT query_id, identifier, record_id, project, submitted_at
FROM (SELECT DISTINCT query_id, defect_id FROM query_members) JOIN defects USING (defect_id)
WHERE cfd_indic = 0
QUALIFY row_number() OVER (PARTITION BY query_id, identifier ORDER BY record_id) = 1
"""

VIEW_PROJECT_MIX_SQL = """
SELECT query_id, project, count(*) AS defect_count, count(*) / sum(count(*)) OVER (PARTITION BY query_id) AS share,
       (row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, project))::INTEGER AS project_rank
FROM (SELECT DISTINCT query_id, defect_id FROM query_members)
JOIN (SELECT defect_id, project FROM defects
      QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY record_id) = 1) USING (defect_id)
WHERE project IS NOT NULL
GROUP BY query_id, project
"""

VIEW_ROUTES_SQL = f"""
WITH mix AS (SELECT query_id, project, count(*) AS n FROM ({SCORING_CANDIDATES_SQL}) GROUP BY ALL),
queries AS (
    SELECT query_id, sum(n)::BIGINT AS candidates, count(project)::INTEGER AS project_count,
           list(project ORDER BY n DESC, project) FILTER (project IS NOT NULL) AS projects
    FROM mix GROUP BY query_id
),
required AS (
    SELECT *, list_filter(CASE WHEN project_count > 2 THEN projects[:1] ELSE projects END,
                          lambda project: project NOT IN ('ops.manuals', 'ops.sandbox')) AS needed
    FROM queries
),
clusters AS (SELECT cluster_id, list(project ORDER BY project) AS members FROM ({CLUSTER_MEMBERS_SQL}) GROUP BY ALL)
SELECT query_id, candidates, project_count, cluster_id, array_to_string(members, ',') AS cluster_projects
FROM required LEFT JOIN clusters ON len(needed) > 0 AND list_has_all(members, needed)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY cluster_id DESC) = 1
"""

CURRENT_QUERY_LISTS_SQL = """
SELECT DISTINCT query_id, identifier, strftime(week_end_date, '%y%m%d') AS week_tag
FROM query_members JOIN defects USING (defect_id)
WHERE week_end_date = (SELECT max(week_end_date) FROM defect_snapshots)
"""
