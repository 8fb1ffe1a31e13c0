"""DuckDB SQL equivalent of the preprocessing job with default arguments."""

from escapecast.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from escapecast.plans.population_sql import CLUSTER_MEMBERS_SQL, TRAINING_POPULATION_SQL

_CATEGORICAL_EXPRS = [*CATEGORICAL_FEATURES, *["NULL"] * len(NUMERIC_FEATURES)]
_NUMERIC_EXPRS = ["NULL"] * len(CATEGORICAL_FEATURES) + [
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    for name in NUMERIC_FEATURES
]

PREPARED_CANDIDATES_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT cluster_id, record_id, cfd_indic, split, unnest(range({len(FEATURES)})) AS place,
           unnest([{", ".join(_CATEGORICAL_EXPRS)}]) AS text, unnest([{", ".join(_NUMERIC_EXPRS)}]) AS number
    FROM defects JOIN ({CLUSTER_MEMBERS_SQL}) USING (project)
    LEFT JOIN (SELECT cluster_id, record_id, split FROM ({TRAINING_POPULATION_SQL})) USING (cluster_id, record_id)
),
modes AS (
    SELECT cluster_id, place, text AS commonest FROM cells WHERE split = 'train' AND text IS NOT NULL
    GROUP BY cluster_id, place, text
    QUALIFY row_number() OVER (PARTITION BY cluster_id, place ORDER BY count(*) DESC, text) = 1
),
medians AS (SELECT cluster_id, place, median(number) AS middle FROM cells WHERE split = 'train' GROUP BY ALL),
completed AS MATERIALIZED (
    SELECT *, CASE WHEN place < {len(CATEGORICAL_FEATURES)} THEN coalesce(text, commonest, '') END AS category
    FROM cells JOIN medians USING (cluster_id, place) LEFT JOIN modes USING (cluster_id, place)
),
codes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, place ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT cluster_id, place, category FROM completed WHERE split = 'train' AND category IS NOT NULL)
),
sizes AS (SELECT cluster_id, place, count(*) AS size FROM codes GROUP BY ALL)
SELECT cluster_id, record_id, list(coalesce(code, size, number, middle, 0)::DOUBLE ORDER BY place) AS features,
       (count(*) FILTER (text IS NULL AND number IS NULL))::INTEGER AS filled,
       (count(category) - count(code))::INTEGER AS unseen
FROM completed LEFT JOIN codes USING (cluster_id, place, category) LEFT JOIN sizes USING (cluster_id, place)
WHERE cfd_indic = 0 GROUP BY ALL
"""
