"""DuckDB SQL equivalents of the tabular feature jobs with default arguments."""

from escapecast.domain import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from escapecast.plans.features import CORRELATION_COLUMNS
from escapecast.plans.population_sql import POPULATION_RECORDS_SQL


def _finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


_TRAINING_PERIOD_SQL = "FROM defects WHERE submitted_at < TIMESTAMP '2017-06-01'"
_IMPUTATION_EXPRS = (
    [
        f"""coalesce({name}, (SELECT {name} {_TRAINING_PERIOD_SQL} AND {name} IS NOT NULL
                          GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"""
        for name in CATEGORICAL_FEATURES
    ]
    + [
        f"coalesce({_finite_or_null(name)}, (SELECT median({_finite_or_null(name)}) {_TRAINING_PERIOD_SQL})) AS {name}"
        for name in NUMERIC_FEATURES
    ]
)

IMPUTED_FEATURES_SQL = f"SELECT record_id, {', '.join(_IMPUTATION_EXPRS)} FROM defects"

POPULATION_CATEGORIES_SQL = f"""
SELECT cluster_id, record_id, split, unnest({list(CATEGORICAL_FEATURES)}) AS feature_name,
       unnest([{", ".join(f"coalesce({name}, '')" for name in CATEGORICAL_FEATURES)}]) AS category
FROM ({POPULATION_RECORDS_SQL})
"""

CATEGORY_CODES_SQL = f"""
SELECT cluster_id, feature_name, category,
       (row_number() OVER (PARTITION BY cluster_id, feature_name ORDER BY category) - 1)::INTEGER AS code,
       count(*) AS records
FROM ({POPULATION_CATEGORIES_SQL}) WHERE split = 'train'
GROUP BY cluster_id, feature_name, category
"""

FEATURE_MATRIX_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL}),
sizes AS (SELECT cluster_id, feature_name, count(*) AS size FROM codes GROUP BY ALL),
encoded AS (
    SELECT cluster_id, record_id,
           list(coalesce(code, size, 0)::DOUBLE
                ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature_name)) AS codes
    FROM ({POPULATION_CATEGORIES_SQL})
    LEFT JOIN codes USING (cluster_id, feature_name, category)
    LEFT JOIN sizes USING (cluster_id, feature_name)
    GROUP BY ALL
)
SELECT cluster_id, record_id, split, label,
       codes || [{", ".join(f"coalesce({_finite_or_null(name)}, 0)" for name in NUMERIC_FEATURES)}] AS features
FROM ({POPULATION_RECORDS_SQL}) JOIN encoded USING (cluster_id, record_id)
"""

_IS_MISSING_EXPRS = [
    f"{name} IS NULL"
    + (f" OR isnan({name}::DOUBLE)" if name in NUMERIC_FEATURES else "")
    for name in FEATURES
]

COMPLETE_FEATURES_SQL = f"""
SELECT cluster_id, feature_name, count(*) AS positives, count(*) FILTER (absent) AS missing,
       NOT bool_or(absent) AS complete
FROM (SELECT cluster_id, unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(_IS_MISSING_EXPRS)}]) AS absent
      FROM ({POPULATION_RECORDS_SQL}) WHERE split = 'train' AND label = 1)
GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = f"""
WITH cells AS (
    SELECT record_id, unnest(range({len(CORRELATION_COLUMNS)})) AS place, unnest({list(CORRELATION_COLUMNS)}) AS name,
           unnest([{", ".join(map(_finite_or_null, CORRELATION_COLUMNS))}]) AS x
    FROM defects
),
names AS (SELECT unnest(range({len(CORRELATION_COLUMNS)})) AS place, unnest({list(CORRELATION_COLUMNS)}) AS name),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.place < b.place
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(pair_count, 0) AS pair_count,
       CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS r
FROM names a JOIN names b ON a.place < b.place
LEFT JOIN measured m ON m.column_a = a.name AND m.column_b = b.name
"""
