"""DuckDB SQL equivalents of the baseline evaluation jobs with default arguments."""

from escapecast.plans.population_sql import POPULATION_RECORDS_SQL

_BASELINE_SCORES_SQL = f"SELECT cluster_id, split, age, label FROM ({POPULATION_RECORDS_SQL}) WHERE isfinite(age)"

_THRESHOLD_COUNTS_SQL = f"""
SELECT DISTINCT cluster_id, split, age AS threshold,
       sum(label) OVER at_or_above AS tp, sum(1 - label) OVER at_or_above AS fp,
       sum(label) OVER everyone AS p, sum(1 - label) OVER everyone AS n
FROM ({_BASELINE_SCORES_SQL})
WINDOW everyone AS (PARTITION BY cluster_id, split),
       at_or_above AS (PARTITION BY cluster_id, split ORDER BY age DESC)
"""

ROC_CURVE_SQL = f"""
SELECT cluster_id, split, threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr
FROM ({_THRESHOLD_COUNTS_SQL})
"""

BALANCED_CUTOFF_AND_AUC_SQL = f"""
WITH balanced AS (
    SELECT * FROM ({_THRESHOLD_COUNTS_SQL}) WHERE p > 0 AND n > 0
    QUALIFY row_number() OVER (PARTITION BY cluster_id, split
                               ORDER BY abs(tp * n + fp * p - p * n), threshold DESC) = 1
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY cluster_id, split ORDER BY age)
              + (count(*) OVER (PARTITION BY cluster_id, split, age) - 1) / 2 AS middle_rank
    FROM ({_BASELINE_SCORES_SQL})
),
totals AS (
    SELECT cluster_id, split, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
           sum(middle_rank * label) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT cluster_id, split, positives, negatives, threshold AS cutoff, tp / p AS tpr, fp / n AS fpr,
       (rank_sum - p * (p + 1) / 2) / (p * n) AS auc
FROM totals LEFT JOIN balanced USING (cluster_id, split)
"""

CONFUSION_AT_CUTOFF_SQL = f"""
WITH judged AS (
    SELECT s.cluster_id, cutoff, label, unnest([true, false]) AS inclusive,
           unnest([age >= cutoff, age > cutoff]) AS flagged
    FROM ({_BASELINE_SCORES_SQL}) s JOIN ({BALANCED_CUTOFF_AND_AUC_SQL}) c ON c.cluster_id = s.cluster_id
    WHERE s.split = 'holdout' AND c.split = 'train' AND cutoff IS NOT NULL
)
SELECT cluster_id, inclusive, cutoff,
       count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM judged GROUP BY cluster_id, inclusive, cutoff
"""
