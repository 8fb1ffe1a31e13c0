"""Train once, then test view, backlog and stream scoring from the saved models and backtest the predictions."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Estimator
from escapecast.plans import backtest, training
from escapecast.plans.catalog_sql import ENABLED_SCORING_QUERIES_SQL
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from escapecast.plans.views_sql import SCORING_CANDIDATES_SQL, VIEW_ROUTES_SQL
from escapecast.sources.tables import read_table
from escapecast.streaming.jobs import stream_defect_scoring
from tests.support import (
    assert_same_rows,
    compute_auc,
    counted_jobs,
    run_sql,
    read_table_rows,
)

pytestmark = pytest.mark.fits_models

ROUTED_CANDIDATES_SQL = f"""
SELECT view_id, query_id, identifier, cluster_id, record_id, saved_cutoff, submitted_at
FROM (FROM ({ENABLED_SCORING_QUERIES_SQL})
      QUALIFY row_number() OVER (PARTITION BY view_id, query_id ORDER BY entry_id) = 1)
JOIN ({VIEW_ROUTES_SQL}) USING (query_id) JOIN ({SCORING_CANDIDATES_SQL}) USING (query_id)
WHERE cluster_id IS NOT NULL
"""


@pytest.fixture(scope="module")
def training_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training"))
    training.train_cluster_models(spark, sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def holdout(spark, training_dir):
    return training.get_holdout_table(spark, training_dir).read().collect()


@pytest.fixture(scope="module")
def cutoffs(holdout):
    return {row["cluster_id"]: row["cutoff"] for row in holdout}


def test_holdout_auc_is_high_and_cutoffs_balance_sensitivity_and_specificity(
    holdout, cutoffs
):
    assert compute_auc(holdout, "stacked_score") > 0.8
    for cluster_id, cutoff in cutoffs.items():
        labels, scores = np.array(
            [
                (row["label"], row["stacked_score"])
                for row in holdout
                if row[0] == cluster_id
            ]
        ).T
        positives, negatives = scores[labels == 1], scores[labels == 0]
        rate_gaps = {
            threshold: abs(
                (positives >= threshold).sum() * len(negatives)
                - (negatives < threshold).sum() * len(positives)
            )
            for threshold in sorted(scores, reverse=True)
        }
        assert cutoff == min(rate_gaps, key=rate_gaps.get)
    for row in holdout:
        if row["stacked_score"] > row["cutoff"]:
            assert row["predicted_tickets"] >= 0 and row["predicted_days"] >= 0
        else:
            assert row[6:10] == (None,) * 4


def test_training_job_count_does_not_grow_with_cluster_count(
    spark, small_dir, write_tables, monkeypatch
):
    records = [
        {**record, "project": "p"}
        for record in read_table_rows(small_dir, "defects")[:150]
    ]
    job_counts = []
    original_fit = Estimator.fit
    optimiser_job_counts = []

    def fit_and_count_jobs(estimator, train_df):
        with counted_jobs(spark) as fit_jobs:
            model = original_fit(estimator, train_df)
        optimiser_job_counts.append(len(fit_jobs))
        return model

    # The number of optimiser iterations depends on the data, so count those jobs separately.
    monkeypatch.setattr(Estimator, "fit", fit_and_count_jobs)
    for num_clusters in (4, 40):
        cluster_rows = [
            {"cluster_code": code, "project": "p"} for code in range(num_clusters)
        ]
        data_dir = write_tables(defects=records, project_clusters=cluster_rows)
        with counted_jobs(spark) as jobs:
            holdout_df = training.train_cluster_models(
                spark, data_dir, test_month="201606"
            )
        assert holdout_df.select("cluster_id").distinct().count() == num_clusters
        job_counts.append(len(jobs))
    assert job_counts[1] == pytest.approx(job_counts[0], abs=10) and job_counts[0] < 200
    assert len(optimiser_job_counts) == 2 * 2 and max(optimiser_job_counts) < 200


def test_backtest_reports_prediction_metrics_per_query(
    spark, sample_dir, training_dir, holdout, tmp_path
):
    queries_by_defect = dict(
        run_sql(
            sample_dir,
            "SELECT defect_id, list(DISTINCT query_id) FROM query_members GROUP BY ALL",
        )
    )
    groups, expected = defaultdict(list), []
    for row in holdout:
        for query_id in queries_by_defect.get(row["defect_id"], []):
            groups[query_id, row["cluster_id"]].append(row)
    for key, rows in groups.items():
        flagged = [row for row in rows if row["stacked_score"] > row["cutoff"]]
        converted, true_positives = sum(row["label"] for row in rows), [
            row for row in flagged if row["label"]
        ]
        errors = [
            abs(row["predicted_days"] - row["days_taken"])
            for row in true_positives
            if row["days_taken"] is not None
        ]
        ratios = (
            (len(true_positives), len(flagged)),
            (len(true_positives), converted),
            (sum(errors), len(errors)),
        )
        metrics = [
            numerator / denominator if denominator else None
            for numerator, denominator in ratios
        ]
        expected.append(
            (*key, len(rows), converted, len(flagged), len(true_positives), *metrics)
        )
    report = backtest.backtest_view_predictions(
        spark, sample_dir, training_dir, str(tmp_path)
    ).collect()
    assert_same_rows(report, expected)
    scored, converted, flagged, true_positives = (
        sum(row[column] for row in report) for column in range(2, 6)
    )
    assert true_positives / flagged > 2 * converted / scored
    assert list(Path(tmp_path).glob("confirmed_lead_times/*.csv"))
