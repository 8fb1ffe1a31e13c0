"""Tests that warm-start boosting and successive halving match models trained from scratch."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from escapecast.domain import FeatureSet
from escapecast.models import boosting, passes
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.halving import count_candidates_per_rung, run_successive_halving
from escapecast.models.learning_curves import assign_folds
from escapecast.models.tabular import (
    Ensemble,
    extend_ensembles,
    fit_tabular_classifiers,
)
from escapecast.models.trees import ROOT, TreeSettings
from escapecast.plans import upkeep
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from tests.support import compute_auc, run_sql
from tests.test_boosting import FEATURES, to_dataframe, make_synthetic_records
from tests.test_diagnostics import to_struct_array

pytestmark = pytest.mark.fits_models

HOLDOUT_SQL = f"SELECT cluster_id, record_id FROM ({TRAINING_POPULATION_SQL}) WHERE split = 'holdout'"
JOBS = [upkeep.race_tree_settings, upkeep.train_tuned_trees, upkeep.extend_saved_trees]


def log_loss(forest, records, mask):
    probabilities = forest.probabilities(to_struct_array(records, forest, mask))
    return -np.log(
        np.where(records["label"][mask], probabilities, 1 - probabilities)
    ).mean()


@pytest.fixture(scope="module")
def older(spark):
    df = to_dataframe(spark, make_synthetic_records(1800, 3))
    settings = TreeSettings(3, 2, 0.3, 0.8, 0.75)
    forests = fit_tabular_classifiers(df, "cluster_id", range(3), settings, FEATURES)
    return df, {key: Ensemble(forest, settings) for key, forest in forests.items()}


@pytest.mark.parametrize("block_rows", [passes.BLOCK_ROWS, 250])
def test_warm_start_matches_training_from_scratch(
    spark, older, monkeypatch, block_rows
):
    df, ensembles = older
    expected = fit_tabular_classifiers(
        df, "cluster_id", range(3), replace(ensembles[0].settings, trees=5), FEATURES
    )
    monkeypatch.setattr(passes, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(boosting, "PASSES_PER_REWRITE", 2)
    monkeypatch.delattr(boosting, "learn_bins")
    for key, (forest, settings) in extend_ensembles(df, ensembles, 2).items():
        assert (
            settings.trees == 5
            and forest.bins == expected[key].bins
            and np.array_equal(forest.trees, expected[key].trees)
        )


def test_warm_start_learns_new_effect_and_skips_single_class_clusters(spark, older):
    ensembles = older[1]
    recent = make_synthetic_records(3000, 2)
    recent["label"] = np.where(recent["kind"] == "a", 1, recent["label"]) * (
        recent["cluster_id"] == 0
    )
    extended = extend_ensembles(
        to_dataframe(spark, recent).filter("fold < 3"), ensembles, 20
    )
    assert extended[1] is ensembles[1] and extended[2] is ensembles[2]
    assert np.array_equal(extended[0].forest.trees[:3], ensembles[0].forest.trees)
    holdout_mask = (
        (recent["cluster_id"] == 0) & (recent["fold"] == 3) & (recent["kind"] == "a")
    )
    assert (
        log_loss(extended[0].forest, recent, holdout_mask)
        < log_loss(ensembles[0].forest, recent, holdout_mask) / 3
    )


def test_warm_start_rejects_incompatible_plans(older):
    df, ensembles = older
    forest = ensembles[0].forest
    plan = ForestPlan(0, FEATURES, replace(ensembles[0].settings, trees=9))
    rebinned = replace(
        forest, bins=tuple(replace(bins, cuts=()) for bins in forest.bins)
    )
    for initial_forests, expected_error in (
        ({plan._replace(features=FeatureSet((), ("x",))): forest}, "own features"),
        ({plan._replace(settings=TreeSettings(depth=4)): forest}, "depth"),
        ({plan._replace(settings=ensembles[0].settings): forest}, "fewer trees"),
        ({plan: forest, plan._replace(left_out=1): rebinned}, "share their bins"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            fit_forests(df, initial_forests, begun=initial_forests)


def test_successive_halving_matches_refitting_at_every_tree_count(spark):
    records = make_synthetic_records(1500, 3)
    records["label"] *= records["cluster_id"] < 2
    candidates = [
        TreeSettings(8, depth, 0.5, column_share=fraction)
        for depth in (1, 4)
        for fraction in (0.5, 1.0)
    ]
    df = to_dataframe(spark, records)
    result = run_successive_halving(df, FEATURES, candidates, folds=2, one_in=2)
    folds_df = assign_folds(df, FEATURES, 2)
    plans = {
        (key, idx, trees): [
            ForestPlan(key, FEATURES, replace(settings, trees=trees), fold)
            for fold in (1, 2)
        ]
        for key in (0, 1)
        for idx, settings in enumerate(candidates)
        for trees in range(1, 9)
    }
    forests = fit_forests(
        folds_df, [plan for fold_plans in plans.values() for plan in fold_plans]
    )
    records = {
        name: np.array(values)
        for name, values in folds_df.toArrow().to_pydict().items()
    }

    def compute_validation_loss(plan):
        mask = (records["cluster_id"] == plan.group) & (
            records["fold"] == plan.left_out
        )
        return log_loss(forests[plan], records, mask)

    losses = {
        trial: np.mean(list(map(compute_validation_loss, fold_plans)))
        for trial, fold_plans in plans.items()
    }
    expected = []
    for key in (0, 1):
        remaining = range(4)
        for rung, trees in enumerate((2, 4, 8), start=1):
            best = {
                idx: min((losses[key, idx, n], n) for n in range(1, trees + 1))
                for idx in remaining
            }
            remaining = sorted(remaining, key=best.get)
            expected += [
                (key, rung, rank, idx, trees, *best[idx][::-1])
                for rank, idx in enumerate(remaining, start=1)
            ]
            remaining = remaining[: max(len(remaining) // 2, 1)]
        assert result.winners[key] == replace(
            candidates[remaining[0]], trees=best[remaining[0]][1]
        )
    assert np.array(sorted(result.standings)) == pytest.approx(np.array(expected))


def test_tied_single_tree_candidates_are_ranked_in_input_order(older):
    result = run_successive_halving(
        older[0].filter("cluster_id = 1"), FEATURES, [TreeSettings(trees=1)] * 2
    )
    assert [row[:6] for row in result.standings] == [
        (1, 1, 1, 0, 1, 1),
        (1, 1, 2, 1, 1, 1),
        (1, 2, 1, 0, 1, 1),
    ]


def test_candidates_per_rung_decrease_to_one():
    assert [count_candidates_per_rung(count, 3) for count in (1, 9, 10)] == [
        [1],
        [9, 3, 1],
        [10, 4, 2, 1],
    ]


def test_tuned_trees_are_saved_and_extended_on_new_records_only(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path)
    tuned = upkeep.train_tuned_trees(
        spark, sample_dir, model_dir, test_month="201609"
    ).collect()
    assert compute_auc(tuned, "probability") > max(
        0.65, compute_auc(tuned, "baseline") - 0.02
    )
    before = upkeep.load_ensembles(spark, model_dir)
    rows = upkeep.extend_saved_trees(
        spark, sample_dir, model_dir, model_dir, since_month="201609"
    ).collect()
    assert sorted((row.cluster_id, row.record_id) for row in rows) == sorted(
        run_sql(sample_dir, HOLDOUT_SQL)
    )
    tuned_probabilities = {
        (row.cluster_id, row.record_id): row.probability for row in tuned
    }
    assert all(
        row.baseline == tuned_probabilities[row.cluster_id, row.record_id]
        for row in rows
    )

    new_positives_sql = f"""
        SELECT cluster_id, sum(label) FROM ({TRAINING_POPULATION_SQL}) JOIN defects USING (record_id)
        WHERE split = 'train' AND submitted_at >= '2016-09-01' GROUP BY ALL"""
    after = upkeep.load_ensembles(spark, model_dir)
    for key, positives in run_sql(sample_dir, new_positives_sql):
        trees = after[key].forest.trees
        cluster_rows = [row for row in rows if row.cluster_id == key]
        assert np.array_equal(trees[:-10], before[key].forest.trees)
        assert set(trees["positives"][-10:, ROOT]) == {positives}
        assert after[key].settings == replace(
            before[key].settings, trees=cluster_rows[0].trees
        )
        assert (cluster_rows[0].auc, cluster_rows[0].baseline_auc) == pytest.approx(
            (
                compute_auc(cluster_rows, "probability"),
                compute_auc(cluster_rows, "baseline"),
            )
        )


def test_rejects_invalid_arguments(spark, older, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no models"):
        upkeep.extend_saved_trees(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="before the test month"):
        upkeep.extend_saved_trees(spark, small_dir, since_month="201801")
    with pytest.raises(ValueError, match="candidates"):
        run_successive_halving(older[0], FEATURES, [])
    with pytest.raises(ValueError, match="one tree"):
        extend_ensembles(*older, 0)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, write_tables, job):
    assert job(spark, write_tables()).collect() == []


def test_successive_halving_fits_best_and_baseline_models_without_extra_passes(
    spark, caplog
):
    df = to_dataframe(spark, make_synthetic_records(600, 2))
    baseline = TreeSettings(5)
    with caplog.at_level(logging.INFO, "escapecast"):
        result = run_successive_halving(
            df,
            FEATURES,
            [TreeSettings(20, depth, 1.0) for depth in (3, 5)],
            baseline=baseline,
        )
    assert caplog.text.count("Grew") == 2 and all(
        settings.trees < 20 for settings in result.winners.values()
    )
    fitted = {
        ForestPlan(key, FEATURES, result.winners[key]): result.refits[key]
        for key in (0, 1)
    }
    fitted |= {
        ForestPlan(key, FEATURES, baseline): result.baselines[key] for key in (0, 1)
    }
    for plan, expected in fit_forests(df, fitted).items():
        assert expected.bins == fitted[plan].bins and np.array_equal(
            expected.trees, fitted[plan].trees
        )
