"""DuckDB SQL equivalents of the training population jobs with default arguments."""

CLUSTER_MEMBERS_SQL = """
SELECT DISTINCT (dense_rank() OVER (ORDER BY cluster_code))::INTEGER AS cluster_id, project
FROM project_clusters
"""

MODEL_RECORDS_SQL = """
SELECT *, ifd_cfd_indic AS label,
       CASE WHEN submitted_at >= TIMESTAMP '2017-06-01' THEN 'holdout' ELSE 'train' END AS split
FROM defects
WHERE lifecycle_state_code IN ('C', 'J', 'U', 'D', 'M', 'R', 'V') AND ifd_cfd_indic IN (0, 1)
  AND submitted_at IS NOT NULL
"""

POPULATION_RECORDS_SQL = (
    f"SELECT * FROM ({MODEL_RECORDS_SQL}) JOIN ({CLUSTER_MEMBERS_SQL}) USING (project)"
)

TRAINING_POPULATION_SQL = f"""
SELECT cluster_id, record_id, identifier, project, label, split FROM ({POPULATION_RECORDS_SQL})
"""

CAPPED_TRAINING_RECORDS_SQL = f"""
WITH projects AS (
    SELECT *, (row_number() OVER (PARTITION BY cluster_id ORDER BY project))::INTEGER AS project_rank
    FROM ({CLUSTER_MEMBERS_SQL})
),
records AS (
    SELECT record_id, project, (row_number() OVER (PARTITION BY project ORDER BY record_id))::INTEGER AS record_rank
    FROM defects
)
SELECT cluster_id, record_id, project, project_rank, record_rank
FROM projects JOIN records USING (project)
WHERE project_rank <= 4 AND record_rank <= 300000
"""
