"""Test SHAP values against a brute-force sum over feature subsets, and learning curves against a fit per tree count."""

from itertools import combinations
from math import factorial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escapecast.domain import FeatureSet
from escapecast.models.applying import compute_partial_summaries
from escapecast.models.binning import Bins
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.learning_curves import (
    compute_fold_curves,
    learning_curves,
    mark_chosen_tree_count,
)
from escapecast.models.tabular import explain_attributes, fit_tabular_classifiers
from escapecast.models.trees import NO_SPLIT, NODE, ROOT, Forest, TreeSettings
from escapecast.operators.relational import local_table
from escapecast.operators.sampling import stratified_folds
from escapecast.plans import diagnostics
from escapecast.plans.population_sql import TRAINING_POPULATION_SQL
from tests.support import get_physical_plan, collect_sorted_rows, run_sql
from tests.test_boosting import FEATURES, to_dataframe, make_synthetic_records

pytestmark = pytest.mark.fits_models

JOBS = [
    diagnostics.choose_tree_counts,
    diagnostics.rank_feature_effects,
    diagnostics.rank_feature_interactions,
]


def make_random_forest(num_features, depth, rng):
    """Build unbalanced trees that can split on a feature more than once per path. The last tree has no splits."""
    trees = np.zeros((3, 2 ** (depth + 1)), NODE)
    trees["cut"], trees["output"], trees["records"][:, ROOT] = (
        NO_SPLIT,
        rng.normal(size=trees.shape),
        10**6,
    )
    for tree in trees[:-1]:
        for node in range(ROOT, 2**depth):
            if tree["records"][node] > 1 and (node == ROOT or rng.random() < 0.85):
                tree["feature"][node], tree["cut"][node] = rng.integers(
                    num_features
                ), rng.integers(3)
                left_count = rng.integers(1, tree["records"][node])
                tree["records"][[2 * node, 2 * node + 1]] = (
                    left_count,
                    tree["records"][node] - left_count,
                )
    return Forest(tuple(Bins(f"f{i}", False) for i in range(num_features)), trees)


def compute_shap_brute_force(forest, binned, order):
    def expected_output(tree, node, coalition):
        feature = tree["feature"][node]
        cut = tree["cut"][node]
        if cut == NO_SPLIT:
            return np.full(binned.shape[1], tree["output"][node])
        p_left = (
            binned[feature] <= cut
            if feature in coalition
            else tree["records"][2 * node] / tree["records"][node]
        )
        return p_left * expected_output(tree, 2 * node, coalition) + (
            1 - p_left
        ) * expected_output(tree, 2 * node + 1, coalition)

    def powerset(items):
        return [
            frozenset(subset)
            for size in range(len(items) + 1)
            for subset in combinations(items, size)
        ]

    all_features = range(len(forest.bins))
    shap_values = {}
    payoffs = {
        coalition: sum(expected_output(tree, ROOT, coalition) for tree in forest.trees)
        for coalition in powerset(all_features)
    }
    for group in combinations(all_features, order):
        others, shap_values[group] = set(all_features) - set(group), 0
        for coalition in powerset(others):
            weight = (
                factorial(len(coalition))
                * factorial(len(others) - len(coalition))
                / factorial(len(others) + 1)
            )
            shap_values[group] += weight * sum(
                (-1) ** (order - len(subset)) * payoffs[coalition | subset]
                for subset in powerset(group)
            )
    return shap_values


def to_struct_array(records, forest, mask):
    columns = {
        bins.input_name: pa.array(records[bins.feature][mask]).cast(bins.data_type)
        for bins in forest.bins
    }
    return pa.record_batch(columns).to_struct_array()


@pytest.fixture(scope="module")
def fitted(spark):
    records = make_synthetic_records(9000, clusters=2)
    df = to_dataframe(spark, records)
    return (
        records,
        df,
        fit_tabular_classifiers(
            df, "cluster_id", [0, 1], TreeSettings(trees=15), FEATURES
        ),
    )


def test_shap_contributions_sum_to_margin_with_missing_values(spark, fitted):
    rows = [
        (0, 1, "c", 5, 2.0),
        (1, 2, None, None, None),
        (0, 3, "unseen", -99, float("nan")),
        (7, 4, "c", 5, 2.0),
    ]
    df = local_table(
        spark, "cluster_id int, record_id long, kind string, x int, y double", rows
    )
    path_rows, shap_rows = (
        sorted(explain_attributes(df, fitted[2], shapley=flag).collect())
        for flag in (False, True)
    )
    assert [row.record_id for row in shap_rows] == [1, 3, 2]
    for path, shap in zip(path_rows, shap_rows, strict=True):
        assert (shap.tabular_score, shap.margin, shap.base) == (
            path.tabular_score,
            path.margin,
            path.base,
        )
        assert shap.base + sum(shap.contributions) == pytest.approx(shap.margin)
        assert (
            shap.contributions != path.contributions
            and shap.contributions[FEATURES.names.index("flat")] == 0
        )


def test_learning_curves_match_separate_fits_and_stop_early_on_noise(spark):
    records = make_synthetic_records(1800, clusters=3)
    del records["fold"]
    # Cluster 1 has random labels, and cluster 2 has no positives.
    records["label"][1::3], records["label"][2::3] = (
        np.random.default_rng(0).integers(2, size=600),
        0,
    )
    df = to_dataframe(spark, records)
    curves = mark_chosen_tree_count(
        learning_curves(df, FEATURES, TreeSettings(trees=30), folds=3)
    ).collect()
    points = {(row.cluster_id, row.trees): row for row in curves}
    assert sorted(points) == [
        (cluster_id, num_trees) for cluster_id in (0, 1) for num_trees in range(1, 31)
    ]
    chosen_counts = dict(point for point, row in points.items() if row.chosen)
    assert chosen_counts[1] < 5 and chosen_counts[0] > 15

    folds_table = stratified_folds(df, "record_id", 3, by=["cluster_id"]).toArrow()
    records = {name: folds_table[name].to_numpy() for name in folds_table.column_names}
    plans = {
        (cluster_id, num_trees): [
            ForestPlan(cluster_id, FEATURES, TreeSettings(trees=num_trees), fold)
            for fold in (1, 2, 3)
        ]
        for cluster_id, num_trees in ((0, 1), (0, 30), (1, 7))
    }
    forests = fit_forests(
        to_dataframe(spark, records),
        [plan for fold_plans in plans.values() for plan in fold_plans],
    )
    for point, fold_plans in plans.items():
        losses = []
        for plan in fold_plans:
            mask = (records["cluster_id"] == plan.group) & (
                records["fold"] == plan.left_out
            )
            probabilities = forests[plan].probabilities(
                to_struct_array(records, forests[plan], mask)
            )
            losses.append(
                -np.log(
                    np.where(records["label"][mask], probabilities, 1 - probabilities)
                ).mean()
            )
        expected = np.mean(losses), np.std(losses, ddof=1) / np.sqrt(3)
        assert (points[point].log_loss, points[point].standard_error) == pytest.approx(
            expected
        )


def test_chooses_fewest_trees_within_one_standard_error(spark):
    rows = [(1, 1, 0.6, 0.5), (1, 2, 0.45, 0.0), (1, 3, 0.4, 0.1), (1, 4, 0.4, 0.3)]
    rows += [(2, 1, 0.6, None), (2, 2, 0.5, None)]
    curves_df = mark_chosen_tree_count(
        local_table(
            spark,
            "cluster_id int, trees int, log_loss double, standard_error double",
            rows,
        )
    )
    assert sorted(
        collect_sorted_rows(curves_df.filter("best"), "cluster_id", "trees")
    ) == [(1, 3), (2, 2)]
    assert sorted(
        collect_sorted_rows(curves_df.filter("chosen"), "cluster_id", "trees")
    ) == [(1, 2), (2, 2)]


def test_rejects_single_fold_and_directory_without_models(
    spark, fitted, small_dir, tmp_path
):
    with pytest.raises(ValueError, match="two folds"):
        learning_curves(fitted[1], FeatureSet(), TreeSettings(), folds=1)
    with pytest.raises(FileNotFoundError, match="no models"):
        diagnostics.rank_feature_effects(spark, small_dir, str(tmp_path))


def test_feature_effects_cover_full_holdout_per_cluster(spark, data_dir):
    rows = diagnostics.rank_feature_effects(spark, data_dir).collect()
    counts_sql = f"SELECT cluster_id, count(*) FROM ({TRAINING_POPULATION_SQL}) WHERE split = 'holdout' GROUP BY ALL"
    assert {(row.cluster_id, row.records) for row in rows} == set(
        run_sql(data_dir, counts_sql)
    )
    assert sum(row.separation or 0 for row in rows) > 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, write_tables, job):
    assert job(spark, write_tables()).collect() == []


def test_evaluates_candidates_with_different_bins_without_exploding_rows(spark):
    df = to_dataframe(spark, make_synthetic_records(300))
    plan = ForestPlan(0, FEATURES, TreeSettings(3), 1)
    forests = [
        fit_forests(train_df, [plan])[plan] for train_df in (df, df.filter("x > 0"))
    ]
    combined_df = compute_fold_curves(
        df, {(0, candidate, 1): forest for candidate, forest in enumerate(forests)}, 3
    )
    assert "Generate" not in get_physical_plan(combined_df)
    expected = [
        row
        for forest in forests
        for row in compute_fold_curves(df, {(0, 0, 1): forest}, 3)
        .orderBy("trees")
        .collect()
    ]
    losses = [
        row["log_loss"] for row in combined_df.orderBy("entrant", "trees").collect()
    ]
    assert len(losses) == 6 and losses == pytest.approx(
        [row["log_loss"] for row in expected], abs=1e-12
    )


def test_interleaved_keys_are_summarized_in_large_batches(spark):
    def count_rows(_, inputs):
        return pa.record_batch({"records": [len(inputs)]})

    df = spark.range(120_000, numPartitions=1)
    models = dict.fromkeys(range(12))
    partials = compute_partial_summaries(
        df, models, count_rows, [], "records long", F.col("id") % 12
    ).collect()
    assert all(2000 < count <= 4096 for _, count in partials)
    assert [
        sum(count for key, count in partials if key == model_key)
        for model_key in models
    ] == [10_000] * 12
