"""Tests for feature list comparison, saved estimator evaluation and walk-forward validation."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from escapecast.domain import FEATURES
from escapecast.operators.relational import local_table
from escapecast.plans import training, validation
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from escapecast.sources.tables import read_table
from tests.fixtures import get_sample_dir
from tests.support import compute_auc, collect_sorted_rows, run_sql

pytestmark = pytest.mark.fits_models

JOBS = [
    validation.compare_feature_lists,
    validation.evaluate_saved_estimators,
    validation.walk_forward_validation,
]


def assert_aucs_match_rows(rows, score_col):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:2]].append(row)
    for group in groups.values():
        expected = (
            pytest.approx(compute_auc(group, score_col))
            if len({row["label"] for row in group}) == 2
            else None
        )
        assert all(row["auc"] == expected for row in group)


def test_estimators_are_evaluated_on_selected_features_against_training_mean(
    spark, sample_dir, tmp_path
):
    report = validation.evaluate_saved_estimators(
        spark, sample_dir, str(tmp_path), trees=5, fewest_tickets=1
    ).collect()
    selected = collect_sorted_rows(
        training.select_important_features(spark, sample_dir, trees=5).filter(
            "selected"
        )
    )
    predictions = spark.read.parquet(f"{tmp_path}/judged_estimates").collect()
    training_means_sql = f"""
        SELECT cluster_id, (count(*), avg(tickets_count))
        FROM ({TRAINING_POPULATION_SQL}) JOIN defects USING (record_id)
        WHERE split = 'train' AND label = 1 AND isfinite(tickets_count) GROUP BY ALL"""
    assert len(report) == 12
    for row in report:
        allowed = {
            name for cluster_id, name, *_ in selected if cluster_id == row["cluster_id"]
        }
        assert (
            row["features"]
            == [name for name in FEATURES if name in allowed & set(row["features"])]
            != []
        )
        estimates, actuals = np.array(
            [
                (pred["estimate"], pred["actual"])
                for pred in predictions
                if pred[:2] == row[:2]
            ]
        ).T
        errors = estimates - actuals
        assert row[4:7] == pytest.approx(
            (len(errors), np.abs(errors).mean(), errors.mean())
        )
        if row["estimator"] == "tickets":
            train_count, mean = dict(run_sql(sample_dir, training_means_sql))[
                row["cluster_id"]
            ]
            assert (row["trained"], row["baseline_error"]) == pytest.approx(
                (train_count, np.abs(actuals - mean).mean())
            )
            assert estimates.min() >= 1


def test_every_saved_estimator_outperforms_training_mean_on_large_sample(spark):
    report = validation.evaluate_saved_estimators(
        spark, get_sample_dir("sf0.1")
    ).collect()
    for name in ("tickets", "days", "days_calendar"):
        metrics = [
            (row["judged"], row["mean_error"], row["baseline_error"])
            for row in report
            if row["estimator"] == name
        ]
        eval_counts, errors, baseline_errors = np.array(metrics).T
        assert (
            eval_counts.sum() >= 500
            and eval_counts @ errors < 0.8 * eval_counts @ baseline_errors
        )


def test_point_in_time_training_labels_use_only_conversions_before_cutoff(spark):
    cutoff = datetime(2017, 6, 1)
    before_cutoff = datetime(2017, 5, 31, 23)
    rows = [
        ("known", 1, before_cutoff, before_cutoff),
        ("later", 1, before_cutoff, cutoff),
        ("negative", 0, before_cutoff, None),
        ("undated", 1, before_cutoff, None),
        ("tested", 1, cutoff, None),
        ("too late", 0, datetime(2017, 12, 1), None),
    ]
    df = local_table(
        spark,
        "name string, label int, submitted_at timestamp_ntz, converted_at timestamp_ntz",
        rows,
    )
    assert collect_sorted_rows(
        validation.build_point_in_time_splits(df, [cutoff.date()], 6),
        "name",
        "split",
        "label",
    ) == [
        ("known", "train", 1),
        ("later", "train", 0),
        ("negative", "train", 0),
        ("tested", "holdout", 1),
    ]


def test_walk_forward_validation_ranks_out_of_time_records(spark, sample_dir, tmp_path):
    start_dates = [date(2016, 12, 1), date(2017, 6, 1)]
    rows = validation.walk_forward_validation(
        spark, sample_dir, str(tmp_path), start_dates, trees=10
    ).collect()
    assert {row[:2] for row in rows} == {
        (start, cluster_id) for start in start_dates for cluster_id in range(1, 5)
    }
    assert compute_auc(rows, "probability") > 0.65
    assert_aucs_match_rows(rows, "probability")
    summary = spark.read.parquet(f"{tmp_path}/walk_forward_summary").collect()
    assert sum(row["test_positives"] + row["test_negatives"] for row in summary) == len(
        rows
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, write_tables, job):
    assert job(spark, write_tables()).isEmpty()
