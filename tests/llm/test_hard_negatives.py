"""Test hard negative mining against a brute-force ranking of all rows for every anchor and positive."""

import math
import random

import pytest
from pyspark.sql import functions as F

from escapecast.llm import hard_negatives, jobs, jobs_sql
from escapecast.llm.hard_negatives import MiningRule, mine_hard_negatives
from escapecast.operators.relational import local_table
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, label string, embedding array<double>"
EVERY_TENTH_FILTER = "vec_id % 10 = 0"


def mine_triplets_brute_force(rows, rule=MiningRule()):
    valid_by_id = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and abs(x) < 1e30 for x in vector
        ):
            entry = label, [math.floor(rule.scale * x) for x in vector]
            valid_by_id[vec_id] = min(entry, valid_by_id.get(vec_id, entry))
    triplets = []
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % 10 == 0):
        label, vector = valid_by_id[anchor]
        scores = {
            other: sum(x * y for x, y in zip(vector, valid_by_id[other][1]))
            for other in valid_by_id
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_by_id[other][0] == label][
            : rule.positives
        ]:
            low, high = (
                rule.lowest_percent * scores[positive],
                rule.highest_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if valid_by_id[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: rule.negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def make_random_rows(count, sample_component, labels="aaabcd", width=4):
    rng = random.Random(count)
    return [
        (
            n - 20,
            rng.choice(labels),
            [float(sample_component(rng)) for _ in range(width)],
        )
        for n in range(count)
    ]


def assert_matches_brute_force(spark, rows, rule=MiningRule()):
    expected = mine_triplets_brute_force(rows, rule)
    vectors_df = with_conflicting_columns(local_table(spark, VECTORS_SCHEMA, rows))
    assert_same_rows(
        mine_hard_negatives(vectors_df, F.expr(EVERY_TENTH_FILTER), rule).collect(),
        expected,
    )
    assert expected


def test_overlapping_score_windows_select_expected_negatives(spark):
    negative_scores = {3: 91, 4: 90, 5: 45, 6: 45, 7: 30, 8: 15, 9: 14}
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        (2, "a", [50.0]),
        *[(n, "b", [float(x)]) for n, x in negative_scores.items()],
    ]
    triplets_df = mine_hard_negatives(
        local_table(spark, VECTORS_SCHEMA, rows),
        F.expr(EVERY_TENTH_FILTER),
        MiningRule(scale=1),
    )
    assert collect_sorted_rows(triplets_df, "positive_id", "rank", "negative_id") == [
        *[(1, rank, negative) for rank, negative in enumerate([4, 5, 6, 7], start=1)],
        *[(2, rank, negative) for rank, negative in enumerate([5, 6, 7, 8], start=1)],
    ]


@pytest.mark.parametrize(
    "rule", [MiningRule(), MiningRule(30, 2, 0, 100, 1), MiningRule(3, 40, 55, 60, 7)]
)
def test_tied_scores_across_slices_match_brute_force(spark, rule):
    assert_matches_brute_force(
        spark, make_random_rows(1300, lambda rng: rng.randint(-3, 3)), rule
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_labels_and_vectors_across_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 300)
    rows = make_random_rows(240, lambda rng: rng.gauss(0, 1))
    assert_matches_brute_force(
        spark,
        [(n, label, vector if n % 3 else rows[0][2]) for n, label, vector in rows],
    )


def test_rare_labels_yield_positives_with_zero_and_negative_scores(spark):
    rows = make_random_rows(
        200, lambda rng: rng.randint(-1, 1), labels=[str(n) for n in range(70)], width=2
    )
    assert_matches_brute_force(spark, rows)


def test_scores_beyond_double_precision_are_exact(spark):
    assert_matches_brute_force(
        spark, make_random_rows(150, lambda rng: rng.uniform(-4e6, 4e6))
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_random_rows(120, lambda rng: rng.gauss(0, 1))
    edge_case_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
        [0.5] * 5000,
    ]
    edge_case_rows = [
        (200 + 5 * n, "ab"[n % 2], vector)
        for n, vector in enumerate(edge_case_vectors * 2)
    ]
    null_or_singleton_rows = [
        (None, "a", [1.0] * 4),
        (400, None, [1.0] * 4),
        (410, "alone", [1.0] * 4),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *edge_case_rows,
            *null_or_singleton_rows,
            *rows[:30],
            (20, "b", [0.25] * 4),
        ],
    )


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    for rows in ([], [(1, "a", [1.0]), (2, "a", [1.0]), (3, "b", [0.5])]):
        assert mine_hard_negatives(
            spark.createDataFrame(rows, VECTORS_SCHEMA), F.expr(EVERY_TENTH_FILTER)
        ).isEmpty()


def test_rejects_empty_score_window():
    with pytest.raises(ValueError):
        MiningRule(lowest_percent=95)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, jobs_sql.TRAINING_TRIPLES_SQL)
    assert_same_rows(jobs.mine_training_triples(spark, data_dir).collect(), expected)
    assert expected
