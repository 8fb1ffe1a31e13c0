"""Test that each model type generalizes to the holdout set and handles data with nothing to learn from."""

import inspect
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.types import StructType

from escapecast.models import passes
from escapecast.models.cross_fitting import Copy, get_trainable_variants, with_folds
from escapecast.plans import experiments, forecasts, population, training
from escapecast.plans.defects_sql import DAYS_TAKEN_SQL
from escapecast.plans.population_sql import MODEL_RECORDS_SQL
from escapecast.session import session_settings
from escapecast.sources.formats import CSV
from escapecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    compute_auc,
    counted_jobs,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)

pytestmark = pytest.mark.fits_models

CLASSIFIERS = {
    forecasts.tabular_conversion_scores: ("probability", 0.8),
    forecasts.text_conversion_scores: ("probability", 0.85),
    forecasts.stacked_conversion_scores: ("stacked_score", 0.88),
}
ESTIMATORS = {
    forecasts.estimate_ticket_counts: "tickets_count",
    forecasts.estimate_days_to_conversion: DAYS_TAKEN_SQL,
}


def name_of(job):
    return job.__name__


def get_holdout_ids(data_dir):
    return sorted(
        run_sql(
            data_dir,
            f"SELECT record_id FROM ({MODEL_RECORDS_SQL}) WHERE split = 'holdout'",
        )
    )


@pytest.mark.parametrize("job", CLASSIFIERS, ids=name_of)
def test_classifier_exceeds_min_holdout_auc(spark, sample_dir, job):
    score_col, min_auc = CLASSIFIERS[job]
    rows = job(spark, sample_dir).collect()
    assert sorted(row[:1] for row in rows) == get_holdout_ids(sample_dir)
    assert all(0 <= value <= 1 for row in rows for value in row[2:])
    assert compute_auc(rows, score_col) > min_auc


@pytest.mark.parametrize("job", ESTIMATORS, ids=name_of)
def test_estimator_beats_the_training_mean(spark, data_dir, sample_dir, job):
    positives_sql = f"SELECT {ESTIMATORS[job]} AS target FROM ({MODEL_RECORDS_SQL}) WHERE split = 'train' AND label = 1"
    ((mean,),) = run_sql(
        data_dir, f"SELECT avg(target) FROM ({positives_sql}) WHERE isfinite(target)"
    )
    rows = job(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == get_holdout_ids(data_dir)
    actual, predicted = np.array(
        [row[2:] for row in rows if row["label"] and row[2] is not None]
    ).T
    # Relax the threshold for data with nulls in every feature, which leaves almost no signal.
    max_error_ratio = 0.8 if data_dir == sample_dir else 1.0
    assert (
        np.abs(actual - predicted).mean()
        < max_error_ratio * np.abs(actual - mean).mean()
    )


@pytest.mark.parametrize(
    "job", [forecasts.stacked_conversion_scores, *ESTIMATORS], ids=name_of
)
def test_all_edge_case_records_get_a_prediction(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).collect()
    assert sorted(row[:1] for row in rows) == get_holdout_ids(awkward_dir)
    assert all(row[-1] >= 0 for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        *CLASSIFIERS,
        *ESTIMATORS,
        training.select_important_features,
        training.train_sequence_text_network,
    ],
    ids=name_of,
)
def test_returns_no_rows_without_training_positives(spark, write_tables, job):
    base_fields = {
        "identifier": "a",
        "defect_id": 1,
        "project": "p",
        "lifecycle_state_code": "C",
    }
    records = [
        {
            **base_fields,
            "record_id": year,
            "submitted_at": datetime(year, 1, 1),
            "ifd_cfd_indic": int(year == 2018),
        }
        for year in (2016, 2017, 2018)
    ]
    assert job(
        spark,
        write_tables(
            defects=records, project_clusters=[{"cluster_code": 1, "project": "p"}]
        ),
    ).isEmpty()


def test_model_is_independent_of_holdout_records_and_row_order(
    spark, small_dir, write_tables
):
    scores = collect_sorted_rows(
        forecasts.stacked_conversion_scores(spark, small_dir, trees=4)
    )
    dropped_ids = {row[0] for row in scores[3:]}
    subset = [
        record
        for record in read_table_rows(small_dir, "defects")[::-1]
        if record["record_id"] not in dropped_ids
    ]
    assert (
        collect_sorted_rows(
            forecasts.stacked_conversion_scores(
                spark, write_tables(defects=subset), trees=4
            )
        )
        == scores[:3]
        != []
    )


def test_jobs_default_to_full_tree_counts():
    experiment_jobs = (
        experiments.boosted_tree_experiment,
        experiments.oversampled_tree_experiment,
    )
    regular_jobs = (
        forecasts.tabular_conversion_scores,
        forecasts.stacked_conversion_scores,
        training.train_cluster_models,
    )
    for jobs, num_trees in (
        ((*experiment_jobs, experiments.grid_search_classifier), 300),
        (regular_jobs, 100),
    ):
        assert {inspect.signature(job).parameters["trees"].default for job in jobs} == {
            num_trees
        }


def test_scores_are_independent_of_shuffle_partitions(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 50)
    scores = []
    for partitions in ("2", "12"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            scores.append(
                collect_sorted_rows(
                    experiments.grid_search_classifier(
                        spark, sample_dir, trees=1, column_percents=[70]
                    )
                )
            )
    assert_same_rows(*scores)


def test_label_with_two_records_appears_in_both_folds(spark):
    df = spark.range(400).selectExpr(
        "id % 40 AS cluster_id", "id AS record_id", "int(id < 80) AS label"
    )
    folds_df = with_folds(df, ["cluster_id"])
    assert (
        folds_df.select("cluster_id", "label", "fold").distinct().count() == 40 * 2 * 2
    )
    assert get_trainable_variants(folds_df.filter("cluster_id = 0")) == {
        Copy(0): 10,
        Copy(0, 1): 5,
        Copy(0, 2): 5,
    }


def test_stacked_job_does_not_truncate_text(spark, write_tables):
    records = [
        {
            "record_id": n,
            "ifd_cfd_indic": n % 2,
            "submitted_at": datetime(2016 if n < 30 else 2018, 1, 1),
        }
        | {
            "lifecycle_state_code": "C",
            "description": ("cosmetic", "outage")[n % 2] + " filler" * 200,
        }
        for n in range(32)
    ]
    scored_df = forecasts.stacked_conversion_scores(
        spark, write_tables(defects=records), trees=1
    )
    assert compute_auc(scored_df.collect(), "text_score") == 1


def test_feature_selection_is_logged_and_skips_constant_feature(
    spark, sample_dir, tmp_path
):
    rows = training.select_important_features(
        spark, sample_dir, str(tmp_path)
    ).collect()
    logged = dict(
        collect_sorted_rows(
            training.feature_log(spark, str(tmp_path)).read(), "cluster_id", "features"
        )
    )
    for cluster_id in range(1, 5):
        cluster_rows = [row for row in rows if row["cluster_id"] == cluster_id]
        selected = [row["feature_name"] for row in cluster_rows if row["selected"]]
        assert [row["position"] for row in cluster_rows] == list(range(1, 31))
        assert sum(row["importance"] for row in cluster_rows) == pytest.approx(1)
        assert "final_test_escape_indic" not in selected
        assert {"severity_code", "s12_indic", "s123_indic"} & set(selected)
        assert logged[cluster_id] == ",".join(selected)


def test_tree_experiment_reports_its_confusion_matrix(spark, sample_dir, tmp_path):
    df = population.with_time_split(
        population.filter_labelled(read_table(spark, sample_dir, "defects"))
    )
    columns = StructType.fromDDL(experiments.EXPERIMENT_FILE_SCHEMA).names
    CSV.writer(df.select(*columns, "split")).partitionBy("split").save(
        f"{tmp_path}/sets"
    )
    paths = f"{tmp_path}/sets/split=train", f"{tmp_path}/sets/split=holdout"
    rows = experiments.boosted_tree_experiment(
        spark, *paths, str(tmp_path), trees=10
    ).collect()
    confusion = Counter((row["label"], int(row["probability"] > 0.5)) for row in rows)
    assert all(
        row["cell_records"] == confusion[row["label"], row["predicted"]] for row in rows
    )
    report = spark.read.parquet(f"{tmp_path}/boosted_tree_confusion").first()
    assert report[:4] == (
        confusion[1, 1],
        confusion[0, 1],
        confusion[1, 0],
        confusion[0, 0],
    )
    assert compute_auc(rows, "probability") > 0.68


def test_oversampled_experiment_scores_only_real_test_records(spark, sample_dir):
    rows = experiments.oversampled_tree_experiment(
        spark, sample_dir, trees=20
    ).collect()
    labelled_ids = run_sql(
        sample_dir, "SELECT record_id FROM defects WHERE ifd_cfd_indic IN (0, 1)"
    )
    assert sorted(row[:1] for row in rows) == sorted(labelled_ids)
    assert all(
        (row["probability"] is None) == (row["split"] == "train") for row in rows
    )
    assert (
        compute_auc([row for row in rows if row["split"] == "test"], "probability")
        > 0.68
    )


def test_grid_search_reuses_folds_and_refits_best_model(spark, sample_dir, tmp_path):
    with counted_jobs(spark) as jobs:
        rows = experiments.grid_search_classifier(
            spark, sample_dir, str(tmp_path)
        ).collect()
    assert len(jobs) < 100
    assert sorted(row[:2] for row in rows) == [
        (percent, fold) for percent in (60, 70) for fold in range(1, 6)
    ]
    assert len({row[1:4] for row in rows}) == 5
    assert (
        max(row["positives"] for row in rows) - min(row["positives"] for row in rows)
        <= 1
    )
    best_rows = [row for row in rows if row["is_best"]]
    assert (
        len(best_rows) == 5
        and best_rows[0]["mean_auc"] == max(row["mean_auc"] for row in rows) > 0.6
    )
    assert best_rows[0]["mean_auc"] == pytest.approx(
        np.mean([row["auc"] for row in best_rows])
    )
    predictions = spark.read.parquet(f"{tmp_path}/tuned_tree_predictions").collect()
    assert predictions and all(
        row["predicted"] == (row["probability"] > 0.45) for row in predictions
    )


def test_experiments_handle_empty_tables(spark, write_tables):
    empty_dir = write_tables()
    assert experiments.oversampled_tree_experiment(spark, empty_dir).isEmpty()
    assert experiments.project_tree_rules(spark, empty_dir).isEmpty()
    fold_metrics_df = experiments.grid_search_classifier(spark, empty_dir)
    results = set(
        collect_sorted_rows(
            fold_metrics_df, "column_percent", "records", "auc", "is_best"
        )
    )
    assert results == {(70, 0, None, True), (60, 0, None, False)}
