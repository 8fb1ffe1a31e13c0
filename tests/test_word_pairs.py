"""Tests for the TF-IDF unigram and bigram text model and the plain logistic regression text model."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from escapecast.models import learners, word_pairs
from escapecast.models.cross_fitting import get_trainable_variants
from escapecast.models.text import PENALTY, fit_text_classifiers, with_tokens
from escapecast.plans import population, training
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from escapecast.plans.text_sql import STEMMED_TOKENS_SQL
from escapecast.workspace import materialize
from tests.support import assert_same_rows, compute_auc, counted_jobs, run_sql

pytestmark = pytest.mark.fits_models

WEIGHTED_HOLDOUT_SQL = f"""
WITH stems AS (
    FROM ({STEMMED_TOKENS_SQL}) QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY place DESC) <= 150
), paired AS (
    SELECT record_id, stem, stem || ' ' || lead(stem) OVER (PARTITION BY record_id ORDER BY place) AS pair FROM stems
), terms AS MATERIALIZED (
    FROM ({TRAINING_POPULATION_SQL})
    LEFT JOIN (SELECT record_id, unnest([stem, pair]) AS term FROM paired) USING (record_id)
), sizes AS (
    SELECT cluster_id, count(DISTINCT record_id) AS size FROM terms WHERE split = 'train'
    GROUP BY ALL HAVING count(DISTINCT label) = 2
), uses AS (
    SELECT cluster_id, term, count(DISTINCT record_id) AS used FROM terms WHERE split = 'train' GROUP BY ALL
)
SELECT cluster_id, record_id, label, count(used) FILTER (contains(term, ' ')),
       coalesce(sum(ln((size + 1) / (used + 1))), 0)
FROM terms JOIN sizes USING (cluster_id) LEFT JOIN uses USING (cluster_id, term) WHERE split = 'holdout' GROUP BY ALL
"""


@pytest.fixture(scope="module")
def ordered_dir(write_tables):
    """Write two small clusters where word order alone determines the label, with opposite labels in each cluster."""
    records = [
        {
            "record_id": n,
            "defect_id": n,
            "identifier": str(n),
            "project": "ab"[n // 2 % 2],
            "ifd_cfd_indic": n % 2,
        }
        | {
            "lifecycle_state_code": "C",
            "submitted_at": datetime(2016 if n < 80 else 2018, 1, 1),
        }
        | {
            "description": ("fixed, never failing", "failing, never fixed")[
                (n + n // 2) % 2
            ]
        }
        for n in range(88)
    ]
    clusters = [
        {"cluster_code": code, "project": project} for code, project in enumerate("ab")
    ]
    return write_tables(defects=records, project_clusters=clusters)


def test_term_weights_match_sql_and_model_ranks_holdout(spark, data_dir):
    rows = training.train_word_pair_text_models(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], run_sql(data_dir, WEIGHTED_HOLDOUT_SQL))
    assert compute_auc(rows, "probability") > 0.8


@pytest.mark.usefixtures("as_if_large")
def test_large_scale_plan_term_weights_match_sql_on_edge_case_text(spark, awkward_dir):
    rows = training.train_word_pair_text_models(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_sql(awkward_dir, WEIGHTED_HOLDOUT_SQL)
    )
    assert rows and all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_terms_are_shuffled_once_per_batch_not_per_occurrence(spark, monkeypatch):
    monkeypatch.setattr(word_pairs, "RECORDS_PER_LOOKUP", 500, raising=False)
    tokens_expr = (
        "transform(sequence(1, 50), n -> concat('word', (id + n) % 5)) AS tokens"
    )
    df = materialize(
        spark.range(2000).selectExpr(
            "if(id < 10, 2, 1) AS cluster_id", "id AS record_id", tokens_expr
        )
    )
    term_weights = word_pairs.learn_term_weights(df.filter("cluster_id = 1"))
    with counted_jobs(spark) as jobs:
        weighted_df = word_pairs.with_weighted_terms(
            df, term_weights, F.col("cluster_id"), F.col("tokens")
        )
        positions = weighted_df.select(
            "record_id", F.col(word_pairs.TERMS_COLUMN)["place"]
        ).collect()
    assert sorted(map(tuple, positions)) == [
        (n, [] if n < 10 else list(range(99))) for n in range(2000)
    ]
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    assert (
        sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
        < 3 * 2000
    )


@pytest.mark.parametrize(("words", "tasks"), [(1, 16), (639, 2)])
def test_larger_vocabulary_uses_fewer_training_partitions(
    spark, monkeypatch, words, tasks
):
    partition_counts = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(learners, "ROWS_PER_TRAINING_TASK", 20)
    tokens_expr = f"array(concat('word', id % {words})) AS tokens"
    train_df = spark.range(64 * 20).selectExpr(
        "1 AS cluster_id", "id AS record_id", "int(id % 3 = 0) AS label", tokens_expr
    )
    fit_text_classifiers(train_df, get_trainable_variants(train_df, folded=False))
    assert partition_counts == [tasks]


def test_jointly_fitted_regressions_each_converge_to_their_optimum(
    spark, sample_dir, caplog
):
    tokenized_df = with_tokens(
        population.filter_train(population.read_population(spark, sample_dir))
    )
    folds_df = tokenized_df.selectExpr(
        "cluster_id", "record_id", "label", "tokens", "int(record_id % 2 + 1) AS fold"
    )
    train_df = materialize(folds_df)
    models = fit_text_classifiers(train_df, get_trainable_variants(train_df))
    rows = train_df.toArrow().to_pylist()
    assert len(models) == 12 and "converged" not in caplog.text
    for (cluster_id, held_out_fold), model in models.items():
        inputs = pa.array(
            [
                row
                for row in rows
                if row["cluster_id"] == cluster_id and row["fold"] != held_out_fold
            ]
        )
        errors = model.probabilities(inputs) - inputs.field("label").to_numpy()
        encoded = model.vocabulary.encode(inputs)
        gradient = (
            np.bincount(encoded.slots, errors[encoded.rows], len(model.weights))
            / len(errors)
            + PENALTY * model.weights
        )
        assert max(abs(errors.mean()), np.abs(gradient[1:]).max()) < 1e-3
