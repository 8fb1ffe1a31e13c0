"""Test that shared-pass boosting matches a brute-force split search, regardless of block partitioning."""

import logging
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from escapecast.domain import FeatureSet
from escapecast.models import boosting, passes
from escapecast.models.bin_sums import sums_by_bin, teams
from escapecast.models.binning import MAX_BINS, learn_bins
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.growth import Growth, TrainingRows
from escapecast.models.tabular import explain_attributes, score_attributes
from escapecast.models.trees import NO_SPLIT, ROOT, TreeSettings
from escapecast.operators.relational import local_table
from escapecast.workspace import materialize
from tests.support import counted_jobs

pytestmark = pytest.mark.fits_models

FEATURES = FeatureSet(("kind",), ("x", "y", "flat"))


def make_synthetic_records(count, clusters=1):
    rng = np.random.default_rng(count)
    kind = rng.choice(list("abcdéZ"), count)
    x = rng.integers(-20, 20, count)
    y = rng.integers(0, 9, count) / 4
    probabilities = 1 / (1 + np.exp(1 - x * (y - 1) / 4 - 2 * (kind == "c")))
    ids = np.arange(count)
    keys = {
        "cluster_id": ids % clusters,
        "record_id": ids,
        "fold": rng.integers(1, 4, count),
    }
    return {
        **keys,
        "kind": kind,
        "x": x,
        "y": y,
        "flat": np.ones(count),
        "label": (rng.random(count) < probabilities) * 1,
    }


def to_dataframe(spark, records):
    return materialize(spark.createDataFrame(pa.table(records)))


def boost_brute_force(records, plan):
    """Return splits as {(tree, node): (feature, left child size)}, plus training margins and feature contributions."""
    train_mask = (records["cluster_id"] == plan.group) & (
        records["fold"] != plan.left_out
    )
    settings = plan.settings
    values = {name: records[name][train_mask] for name in plan.features.names}
    labels = records["label"][train_mask]
    margins = np.zeros(len(labels))
    contributions = {name: np.zeros(len(labels)) for name in values}
    splits = {}

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    def grow_subtree(node, mask):
        best_split = 1e-6, None, None
        for name, column in values.items() if node < 2 ** settings.depth else ():
            for threshold in np.unique(column[mask]):
                child_masks = mask & (column <= threshold), mask & (column > threshold)
                gain = (
                    score_node(child_masks[0])
                    + score_node(child_masks[1])
                    - score_node(mask)
                )
                if (
                    all(
                        child_mask.sum() >= 4 and hessians[child_mask].sum() >= 1
                        for child_mask in child_masks
                    )
                    and gain > best_split[0] + 1e-9
                ):
                    best_split = gain, name, child_masks
        _, name, child_masks = best_split
        if name is None:
            outputs[mask] = (
                -settings.learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + 1)
            )
            return
        splits[tree, node] = name, child_masks[0].sum()
        for child, child_mask in enumerate(child_masks, start=2 * node):
            grow_subtree(child, child_mask)
        for child_mask in child_masks:
            contributions[name][child_mask] += (
                outputs[child_mask].mean() - outputs[mask].mean()
            )

    for tree in range(settings.trees):
        probabilities, outputs = 1 / (1 + np.exp(-margins)), np.zeros(len(labels))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        grow_subtree(ROOT, np.ones(len(labels), bool))
        margins += outputs
    return splits, margins, np.array(list(contributions.values())).T


def get_splits(forest):
    nodes = forest.trees
    return {
        (tree, node): (
            forest.bins[nodes["feature"][tree, node]].feature,
            nodes["records"][tree, 2 * node],
        )
        for tree, node in np.argwhere(nodes["cut"] != NO_SPLIT).tolist()
    }


def get_logged_pass_count(caplog):
    return int(re.findall(r"in (\d+) passes", caplog.text)[-1])


def test_splits_match_brute_force_for_all_clusters_folds_and_feature_sets(
    spark, caplog
):
    records = make_synthetic_records(900, clusters=2)
    settings = TreeSettings(trees=8, depth=4, learning_rate=0.3)
    feature_sets = (FEATURES, FeatureSet((), ("y", "x")))
    df = to_dataframe(spark, records)
    plans = [
        ForestPlan(group, features, settings, fold)
        for group in (0, 1)
        for features in feature_sets
        for fold in (0, 2)
    ]
    with caplog.at_level(logging.INFO, "escapecast"):
        forests = fit_forests(df, plans)
    assert get_logged_pass_count(caplog) == 2
    for plan in plans:
        assert get_splits(forests[plan]) == boost_brute_force(records, plan)[0]

    _, margins, contributions = boost_brute_force(records, plans[0])
    explanations = (
        explain_attributes(df, {0: forests[plans[0]]}).orderBy("record_id").collect()
    )
    assert [row["margin"] for row in explanations] == pytest.approx(margins, abs=1e-4)
    assert np.array([row["contributions"] for row in explanations]) == pytest.approx(
        contributions, abs=1e-4
    )
    assert explanations[0]["base"] == pytest.approx(margins.mean(), abs=1e-4)


@pytest.mark.parametrize("block_rows", [1500, 200])
def test_trees_are_independent_of_block_size(spark, monkeypatch, caplog, block_rows):
    df = to_dataframe(spark, make_synthetic_records(3000))
    settings = TreeSettings(trees=3, row_share=0.8, column_share=0.75)
    plans = [
        ForestPlan(0, FEATURES, settings),
        ForestPlan(0, FEATURES, replace(settings, trees=2, depth=2), 1),
    ]
    single_block = fit_forests(df, plans)
    monkeypatch.setattr(passes, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(passes, "MOST_SUMMANDS", 4)
    monkeypatch.setattr(boosting, "PASSES_PER_REWRITE", 2)
    with caplog.at_level(logging.INFO, "escapecast"):
        multi_block = fit_forests(df.repartition(3), plans)
    assert 3 <= get_logged_pass_count(caplog) <= 9
    assert all(
        np.array_equal(multi_block[plan].trees, single_block[plan].trees)
        for plan in plans
    )


def test_multi_block_training_runs_one_stage_per_tree_level(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 200)
    df = to_dataframe(spark, make_synthetic_records(3000))
    tracker = spark.sparkContext.statusTracker()
    stage_counts = []
    for num_trees in (1, 4):
        with counted_jobs(spark) as job_ids:
            fit_forests(df, [ForestPlan(0, FEATURES, TreeSettings(trees=num_trees))])
        stage_infos = [
            tracker.getStageInfo(stage)
            for job_id in job_ids
            for stage in tracker.getJobInfo(job_id).stageIds
        ]
        stage_counts.append(
            sum(1 for stage in stage_infos if stage and stage.numCompletedTasks)
        )
    assert stage_counts[1] - stage_counts[0] == 3 * 3


@pytest.mark.parametrize(
    "limit", ["UNSHUFFLED_BYTES", "REWRITES_PER_STORE", "KEPT_HISTOGRAM_BYTES"]
)
def test_exceeding_limits_preserves_deep_trees_and_leaks_no_cached_rdds(
    spark, monkeypatch, limit
):
    df = to_dataframe(spark, make_synthetic_records(5000))
    plan = ForestPlan(0, FEATURES, TreeSettings(trees=2, depth=7), 1)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    single_block = fit_forests(df, [plan])[plan]
    monkeypatch.setattr(passes, "BLOCK_ROWS", 1500)
    monkeypatch.setattr(passes if hasattr(passes, limit) else boosting, limit, 0)
    assert np.array_equal(fit_forests(df, [plan])[plan].trees, single_block.trees)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_low_cardinality_data_takes_same_pass_count_as_single_block(
    spark, monkeypatch, caplog
):
    df = to_dataframe(spark, make_synthetic_records(6000, clusters=2))
    features = FeatureSet(("kind",), ("y", "flat"))
    plans = [
        ForestPlan(group, features, TreeSettings(trees=20), fold)
        for group in (0, 1)
        for fold in (0, 2)
    ]
    unaggregated = fit_forests(df, plans)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 400)
    with caplog.at_level(logging.INFO, "escapecast"):
        aggregated = fit_forests(df, plans)
    assert get_logged_pass_count(caplog) == 2
    assert all(
        np.array_equal(aggregated[plan].trees, unaggregated[plan].trees)
        for plan in plans
    )


def test_oversized_block_histogram_is_exact_with_bounded_memory():
    count, num_features = passes.BLOCK_ROWS + 999, 30
    binned = np.zeros((num_features, count), np.uint8)
    labels = np.ones(count, np.int8)
    margins = np.full(count, -99.0)
    rows = TrainingRows(binned, labels, np.arange(count), margins, np.ones(count, bool))
    tracemalloc.start()
    try:
        histogram = Growth(
            TreeSettings(), np.full(num_features, MAX_BINS), count
        ).histogram(rows, halved=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        histogram[:, 0, ::MAX_BINS].T.tolist()
        == [[count, count, -count * 2**20, 0]] * num_features
    )
    assert peak_bytes < 8 * 2**20


def test_job_count_is_independent_of_cluster_count(spark):
    job_counts = []
    for clusters in (4, 40):
        df = to_dataframe(spark, make_synthetic_records(200 * clusters, clusters))
        plans = [
            ForestPlan(cluster_id, FEATURES, TreeSettings(trees=20), fold)
            for cluster_id in range(clusters)
            for fold in (0, 1)
        ]
        with counted_jobs(spark) as job_ids:
            assert len(fit_forests(df, plans)) == 2 * clusters
        job_counts.append(len(job_ids))
    assert 0 < job_counts[0] == job_counts[1] < 15


def test_rows_and_columns_are_subsampled_per_tree(spark):
    plan = ForestPlan(
        0, FEATURES, TreeSettings(trees=30, row_share=0.5, column_share=0.5)
    )
    trees = fit_forests(to_dataframe(spark, make_synthetic_records(2000)), [plan])[
        plan
    ].trees
    feature_subsets = {
        frozenset(tree["feature"][tree["cut"] != NO_SPLIT].tolist()) for tree in trees
    }
    assert max(map(len, feature_subsets)) == 2 and len(feature_subsets) > 3
    assert (
        len(set(trees["records"][:, ROOT])) > 15
        and np.abs(trees["records"][:, ROOT] - 1000).max() < 100
    )


@pytest.mark.usefixtures("as_if_large")
def test_bins_are_equal_frequency_and_isolate_heavy_hitter(spark):
    df = spark.range(9600).selectExpr(
        "id % 1 AS part", "if(id % 3 = 0, 4000.5D, id) AS x", "string(id) AS kind"
    )
    bins = learn_bins(df, FeatureSet(("kind",), ("x",)), "part")[0]
    inputs = (
        df.toArrow()
        .drop("part")
        .rename_columns(["double:x", "string:kind"])
        .to_struct_array()
        .combine_chunks()
    )
    assert np.bincount(bins["kind"].of(inputs)).tolist() == [150] * MAX_BINS
    *other_counts, heavy_hitter_count = sorted(np.bincount(bins["x"].of(inputs)))
    assert heavy_hitter_count == 3200 and max(other_counts) == 150


def test_missing_and_unseen_values_are_scored(spark):
    schema = "cluster_id int, record_id long, label int, kind string, x double"
    train_rows = [
        (0, n, n % 2, (None, "m")[n % 2], (float("nan"), 5.0)[n % 2]) for n in range(40)
    ]
    plans = [
        ForestPlan(0, features, TreeSettings(trees=3))
        for features in (FeatureSet(("kind",), ()), FeatureSet((), ("x",)))
    ]
    edge_cases = [(None, None), ("", float("inf")), ("", -1e300), ("never seen", 1e300)]
    test_df = local_table(
        spark, schema, [(0, n, 0, *values) for n, values in enumerate(edge_cases)]
    )
    for forest in fit_forests(local_table(spark, schema, train_rows), plans).values():
        scores = [
            row["probability"]
            for row in score_attributes(test_df, forest).orderBy("record_id").collect()
        ]
        assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]


def test_rejects_invalid_plans(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_forests(
            to_dataframe(spark, make_synthetic_records(10)),
            [ForestPlan(5, FEATURES, TreeSettings())],
        )
    for settings in ({"trees": 0}, {"depth": 40}, {"row_share": 0}):
        with pytest.raises(ValueError):
            TreeSettings(**settings)


@pytest.mark.parametrize(
    ("count", "nodes"), [(0, 1), (50, 3), (20_000, 1), (20_000, 5), (20_000, 2048)]
)
def test_grouped_feature_bin_sums_match_per_feature_sums(count, nodes):
    rng = np.random.default_rng(count)
    widths = (64, 1, 64, 7, *[2] * 9)
    binned_columns = [
        rng.integers(width, size=2 * count, dtype=np.uint8) for width in widths
    ]
    row_indices = 2 * np.arange(count)
    node_indices = rng.integers(nodes, size=count)
    weights = rng.integers(-99, 99, count)
    expected = [
        np.bincount(node_indices * width + column[row_indices], weights, nodes * width)
        for column, width in zip(binned_columns, widths)
    ]
    sums = sums_by_bin(
        binned_columns, widths, row_indices, node_indices, nodes, weights
    )
    assert np.array_equal(
        sums, np.hstack([feature_sums.reshape(nodes, -1) for feature_sums in expected])
    )
    assert len(teams(widths, 2**13)) == 2


def test_block_is_packed_in_batches_and_sorted_by_sampling_key(spark):
    def pack_batch(_, batch):
        return {
            "draws": batch["draw"].to_numpy(),
            "held": np.full((2, len(batch)), len(batch)),
        }

    def summarize(blocks):
        for _, _, arrays in blocks:
            yield (0,), arrays["draws"]
            yield (1,), arrays["held"]

    df = spark.range(25_000).selectExpr("0 AS group", "id * 7 % 25000 AS draw")
    with passes.BlockTable(df, {0: 25_000}, pack_batch) as table:
        totals = table.add_up(summarize, {0: 2**20})
    assert totals[(0,)].tolist() == list(range(25_000))
    assert totals[(1,)].shape == (2, 25_000) and totals[(1,)].max() <= 10_000


def test_blocks_omit_unused_sampling_keys_and_folds(spark, monkeypatch):
    original_grow, table_bytes = boosting._grow, []

    def measure_bytes(blocks):
        return (
            ((0,), np.array([array.nbytes]))
            for block in blocks
            for array in block.arrays.values()
        )

    def measure_and_grow(table, fits):
        table_bytes.append(table.add_up(measure_bytes, {0: 8})[(0,)].item())
        return original_grow(table, fits)

    monkeypatch.setattr(boosting, "_grow", measure_and_grow)
    fit_forests(
        to_dataframe(spark, make_synthetic_records(100)),
        [ForestPlan(0, FEATURES, TreeSettings(trees=1))],
    )
    assert table_bytes == [100 * (len(FEATURES.names) + 1)]


def test_margins_are_not_computed_for_excluded_rows():
    count = passes.BLOCK_ROWS
    binned = (np.arange(count) % 4).astype(np.uint8)[None]
    train_mask = np.arange(count) < 400
    rows = TrainingRows(
        binned, (binned[0] > 0).astype(np.int8), None, np.zeros(count), train_mask
    )
    growth = Growth(TreeSettings(depth=2), np.array([4]), 400)
    for _ in range(3):
        _, growth, _ = growth.step(growth.histogram(rows, halved=False), None)
    tracemalloc.start()
    try:
        histogram = growth.histogram(rows, halved=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert growth.recent and histogram[0].tolist() == [[100, 0, 0, 0]]
    assert peak_bytes < rows.margins.nbytes
