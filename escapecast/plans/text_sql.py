"""DuckDB SQL equivalents of the text jobs with default arguments."""

from escapecast.functions.text import NOISE_WORDS, STOP_WORDS
from escapecast.plans.features_sql import CATEGORY_CODES_SQL, POPULATION_CATEGORIES_SQL
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL

# DuckDB lowercases one character at a time, so handle the dotted capital I and word-final sigma explicitly first.
DEFECT_TOKENS_SQL = rf"""
WITH joined AS (
    SELECT record_id, replace(concat_ws(' ', description, headline, attribute), '\n', ' ') AS text FROM defects
),
lowered AS (
    SELECT record_id, lower(regexp_replace(
        replace(text, 'İ', 'i' || chr(775)), '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g')) AS text
    FROM joined
),
kept AS (
    SELECT record_id, list_filter(
        regexp_extract_all(text, '[\p{{L}}0-9_*=+]+'),
        lambda word: length(word) > 1 AND NOT regexp_matches(word, '^[0-9]+$|[*=]|\+\+|___')
                     AND NOT list_contains({list(NOISE_WORDS + STOP_WORDS)}, word)) AS tokens
    FROM lowered
)
SELECT record_id, tokens, len(tokens)::INTEGER AS token_count FROM kept
"""

STEMMED_TOKENS_SQL = rf"""
SELECT record_id, place, token,
       token.regexp_replace('^(.{{2,}}[^s])s$', '\1').regexp_replace('^(.{{3,}})(ing|ed)$', '\1')
            .regexp_replace('^(.{{3,}})e$', '\1').regexp_replace('^(.{{2,}})y$', '\1i') AS stem
FROM (SELECT record_id, unnest(range(token_count)) AS place, unnest(tokens) AS token FROM ({DEFECT_TOKENS_SQL}))
"""

STEM_COUNTS_SQL = f"""
SELECT token, stem, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY stem))::BIGINT AS stem_occurrences
FROM ({STEMMED_TOKENS_SQL}) GROUP BY token, stem
"""

CORPUS_VOCABULARY_SQL = f"""
SELECT stem AS term, (row_number() OVER (ORDER BY count(*) DESC, stem))::INTEGER AS idx, count(*) AS freq_estimate
FROM ({STEMMED_TOKENS_SQL}) GROUP BY stem QUALIFY idx <= 5000
"""

CLUSTER_VOCABULARIES_SQL = f"""
SELECT cluster_id, stem AS term,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, stem))::INTEGER AS idx, count(*) AS freq
FROM ({STEMMED_TOKENS_SQL}) JOIN ({TRAINING_POPULATION_SQL}) USING (record_id)
WHERE split = 'train' GROUP BY cluster_id, stem QUALIFY idx <= 5000
"""

_INDEXED_TOKENS_SQL = f"""
SELECT p.cluster_id, p.record_id, p.split, t.place, v.idx
FROM ({TRAINING_POPULATION_SQL}) p
LEFT JOIN ({STEMMED_TOKENS_SQL}) t ON t.record_id = p.record_id
LEFT JOIN ({CLUSTER_VOCABULARIES_SQL}) v ON v.cluster_id = p.cluster_id AND v.term = t.stem
"""

TOKEN_SEQUENCES_SQL = f"""
SELECT cluster_id, record_id, split, count(place)::INTEGER AS token_count,
       (list_resize([0], 150, 0) || list(coalesce(idx, 0) ORDER BY place))[-150:] AS sequence
FROM ({_INDEXED_TOKENS_SQL}) GROUP BY cluster_id, record_id, split
"""

HOLDOUT_COVERAGE_SQL = f"""
WITH totals AS (
    SELECT cluster_id, feature_name, count(*) AS total, count(*) - count(code) AS unseen
    FROM ({POPULATION_CATEGORIES_SQL}) LEFT JOIN ({CATEGORY_CODES_SQL}) USING (cluster_id, feature_name, category)
    WHERE split = 'holdout' GROUP BY ALL
    UNION ALL
    SELECT cluster_id, 'text', count(place), count(place) - count(idx)
    FROM ({_INDEXED_TOKENS_SQL}) WHERE split = 'holdout' GROUP BY cluster_id
)
SELECT *, unseen / nullif(total, 0) AS unseen_share FROM totals
"""
