"""Test the ridge and network estimators for ticket counts and days: training, and scoring with saved networks."""

import logging
import re
import tracemalloc
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escapecast.models import learners, passes
from escapecast.models.embedding_layers import (
    EMBEDDING_WIDTH,
    EmbeddingNetwork,
    gradient,
)
from escapecast.models.estimators import (
    NETWORK,
    PRIOR_RECORDS,
    EstimatorPlan,
    bucket_inputs,
    fit_estimators,
)
from escapecast.models.learners import Convergence
from escapecast.plans import training
from escapecast.plans.defects_sql import DAYS_TAKEN_SQL
from escapecast.plans.population_sql import POPULATION_RECORDS_SQL
from escapecast.sources.tables import read_table
from tests.fixtures import get_sample_dir
from tests.support import run_sql

pytestmark = pytest.mark.fits_models

INTERACTION_FEATURES = ["product", "component"]


def get_synthetic_ticket_count(record_id):
    """Return a high count for half of the (product, component) pairs: an interaction with no main effects."""
    return 2.0 + 8 * ((record_id // 2 % 4 + record_id // 8 % 4) % 2)


@pytest.fixture(scope="module")
def planted_dir(write_tables):
    records = []
    for n in range(1344):
        submitted_at = datetime(2016 if n < 1280 else 2018, 1, 1)
        label = n % 2
        features = {"product": f"p{n // 2 % 4}", "component": f"c{n // 8 % 4}"}
        # Each feature identifies half of the negatives, so that the trees select both.
        features |= {} if label else {INTERACTION_FEATURES[n // 32 % 2]: "other"}
        tickets = get_synthetic_ticket_count(n)
        outcome = {
            "tickets_count": tickets,
            "converted_at": submitted_at + timedelta(days=10 * tickets),
        }
        base_fields = {
            "project": "p",
            "lifecycle_state_code": "C",
            "ifd_cfd_indic": label,
            "submitted_at": submitted_at,
        }
        records.append(
            {
                "record_id": n,
                "defect_id": n,
                "identifier": str(n),
                **base_fields,
                **features,
                **outcome,
            }
        )
    return write_tables(
        defects=records, project_clusters=[{"cluster_code": 1, "project": "p"}]
    )


def read_positives(spark, data_dir, cluster_id_expr="1"):
    positives_df = read_table(spark, data_dir, "defects").filter("ifd_cfd_indic = 1")
    return positives_df.withColumn("cluster_id", F.expr(cluster_id_expr))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = EmbeddingNetwork.untrained(2, seed=0).weights.astype(float)
    weights += rng.normal(scale=0.2, size=len(weights))
    buckets = np.array([[0, 1], [0, 2], [3, 1]])
    targets = np.array([1.0, -1.0, 0.5])

    def loss(params):
        return (
            np.square(EmbeddingNetwork(2, params).predict(buckets) - targets).mean() / 2
        )

    analytic_grad = gradient(weights, buckets + [0, 1000], targets)
    for i in [
        *range(EMBEDDING_WIDTH),
        1001 * EMBEDDING_WIDTH,
        *range(32_000, len(weights), 37),
        len(weights) - 1,
    ]:
        delta = 1e-6 * (np.arange(len(weights)) == i)
        assert analytic_grad[i] == pytest.approx(
            (loss(weights + delta) - loss(weights - delta)) / 2e-6, abs=1e-6
        )


@pytest.mark.parametrize("most_slots", [learners.MOST_SLOTS, 1])
def test_batched_ridge_fits_match_closed_form_solutions(
    spark, sample_dir, monkeypatch, caplog, most_slots
):
    monkeypatch.setattr(learners, "MOST_SLOTS", most_slots)
    positives_df = (
        read_positives(spark, sample_dir, "int(record_id % 8 = 0)")
        .fillna("")
        .fillna(0, "severity_code")
    )
    selections = [(0, ["product", "severity_code"]), (1, ["impact"])]
    estimators = fit_estimators(
        positives_df, selections, EstimatorPlan(names=("tickets",))
    )
    assert "converged" not in caplog.text
    for (cluster_id, features), (ridge, days, _) in zip(selections, estimators):
        train_df = positives_df.filter(f"cluster_id = {cluster_id}").dropna(
            subset="tickets_count"
        )
        inputs = (
            train_df.select("tickets_count", *bucket_inputs([ridge]))
            .toArrow()
            .to_struct_array()
            .combine_chunks()
        )
        tickets, buckets = (
            inputs.field("tickets_count").to_numpy(),
            ridge.buckets(inputs).T,
        )
        design = np.hstack(
            [column[:, None] == np.unique(column) for column in buckets]
        ).astype(float)
        design -= design.mean(axis=0)
        coefficients = np.linalg.solve(
            design.T @ design + PRIOR_RECORDS * np.eye(design.shape[1]),
            design.T @ tickets,
        )
        raw_predictions = ridge.mean + ridge.spread * ridge.encode(inputs).dot(
            ridge.regressor
        )
        assert raw_predictions == pytest.approx(
            tickets.mean() + design @ coefficients, abs=0.01
        )
        assert list(ridge.features) == features and days.regressor is None


def test_logs_non_convergence_at_max_iterations(spark, sample_dir, caplog):
    plan = EstimatorPlan(convergence=Convergence(most_iterations=2))
    fit_estimators(
        read_positives(spark, sample_dir).fillna(""), [(1, INTERACTION_FEATURES)], plan
    )
    assert "had not converged after 2 passes" in caplog.text


def test_predicts_mean_with_single_record_or_no_features(spark, planted_dir):
    positives_df = read_positives(spark, planted_dir, "int(record_id = 3)")
    featureless, single_record = fit_estimators(
        positives_df,
        [(0, []), (1, INTERACTION_FEATURES)],
        EstimatorPlan(NETWORK, names=("tickets",)),
    )
    unseen = pa.array([{"bucket:product": 0, "bucket:component": 0}])
    assert (
        featureless.tickets.estimates(unseen).item(),
        single_record.tickets.estimates(unseen).item(),
    ) == (6, 10)


def test_networks_beat_training_mean_and_learn_visibility_severity_interaction(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = training.train_embedding_estimators(spark, data_dir).collect()
    segments_sql = f"SELECT cluster_id, record_id, is_customer_visible, s12_indic FROM ({POPULATION_RECORDS_SQL})"
    segments = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, f"{segments_sql} WHERE split = 'holdout'")
    }
    for name, target in (
        ("days", DAYS_TAKEN_SQL),
        ("tickets", "if(isfinite(tickets_count), tickets_count, NULL)"),
    ):
        estimator_rows = [row for row in rows if row["estimator"] == name]
        assert sorted(
            (row["cluster_id"], row["record_id"]) for row in estimator_rows
        ) == sorted(segments)
        train_clause = (
            f"FROM ({POPULATION_RECORDS_SQL}) WHERE split = 'train' AND label = 1"
        )
        means = dict(
            run_sql(
                data_dir,
                f"SELECT cluster_id, avg({target}) {train_clause} GROUP BY ALL",
            )
        )
        eval_rows = [
            row for row in estimator_rows if row["label"] and row["actual"] is not None
        ]
        errors = np.abs(
            [
                (
                    row["estimate"] - row["actual"],
                    means[row["cluster_id"]] - row["actual"],
                )
                for row in eval_rows
            ]
        )
        assert errors[:, 0].mean() < 0.8 * errors[:, 1].mean()
    tickets = defaultdict(list)
    for row in eval_rows:
        tickets[segments[row["cluster_id"], row["record_id"]]].append(row["estimate"])
    mild_effect, severe_effect = (
        np.mean(tickets["Y", s12]) - np.mean(tickets["N", s12]) for s12 in (0, 1)
    )
    assert severe_effect > 1.5 * mild_effect > 0


def test_slot_index_lookup_avoids_binary_search(monkeypatch):
    monkeypatch.delattr(np, "searchsorted")
    assert learners._get_slot_indices(
        np.array([0, 4, 900]), np.array([0, 900, 0, 4, 900])
    ).tolist() == [0, 2, 0, 1, 2]
