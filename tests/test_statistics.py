"""Check sampling, approximate statistics and model explanations against exact values."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from escapecast.domain import MEASURED_FEATURES
from escapecast.operators import correlation
from escapecast.operators.correlation import correlated_groups, correlation_matrix
from escapecast.operators.encoding import CodeBook, learn_codes
from escapecast.operators.evaluation import roc_summary
from escapecast.operators.imputation import impute, learn_fill_values
from escapecast.operators.relational import local_table
from escapecast.operators.tree_rules import tree_rules
from escapecast.plans import evaluation, experiments, features, population, weekly
from escapecast.plans.weekly_sql import ENGINEER_ACTIVITY_SQL
from escapecast.session import session_settings
from escapecast.sources.tables import read_table
from tests.support import assert_same_rows, auc, collect_sorted_rows, run_sql


def test_imputation_uses_smallest_mode_and_median(spark):
    rows = [("b", 1, None), ("a", 2, math.nan), (None, None, None)]
    df = local_table(spark, "word string, number int, never double", rows)
    column_groups = ["word"], ["number", "never"]
    imputed_df = impute(df, learn_fill_values(df, *column_groups), *column_groups)
    assert_same_rows(
        imputed_df.collect(), [("b", 1.0, None), ("a", 2.0, None), ("a", 1.5, None)]
    )


def test_label_encoding_uses_code_point_order_with_unseen_values_last(spark):
    codebook = CodeBook(
        learn_codes(
            local_table(spark, "word string", [("10",), ("2",), ("a",)]), ["word"]
        )
    )
    words_df = local_table(
        spark, "word string", [("10",), ("2",), ("a",), ("0",), (None,)]
    )
    encoded_df = codebook.label_encode(words_df, ["word"])
    assert dict(encoded_df.collect()) == {"10": 0, "2": 1, "a": 2, "0": 3, None: 3}


def test_balanced_cutoff_and_auc_of_small_groups(spark):
    rows = [
        ("mixed", 0.9, 1),
        ("mixed", 0.8, 0),
        ("mixed", 0.4, 1),
        ("mixed", 0.1, 0),
        ("mixed", math.nan, 1),
    ]
    rows += [("tied", 0.5, 1), ("tied", 0.5, 0), ("one label", 0.3, 1)]
    summary_df = roc_summary(
        local_table(spark, "grp string, score double, label int", rows),
        "score",
        ["grp"],
    )
    assert_same_rows(
        summary_df.collect(),
        [
            ("mixed", 2, 2, 0.8, 0.5, 0.5, 0.75),
            ("tied", 1, 1, 0.5, 1.0, 1.0, 0.5),
            ("one label", 1, 0, None, None, None, None),
        ],
    )


def test_correlation_is_numerically_stable_with_large_offset_across_partitions(spark):
    df = spark.range(0, 50_000, 1, 7).selectExpr(
        "1e12 + id % 10 AS a", "(id % 10) * (id % 3) AS b", "0.1D AS flat"
    )
    ids = np.arange(50_000)
    expected = np.corrcoef(ids % 10, (ids % 10) * (ids % 3))[0, 1]
    matrix = {
        row[:2]: row["r"]
        for row in correlation_matrix(df, ["a", "b", "flat"]).collect()
    }
    assert matrix == {
        ("a", "b"): pytest.approx(expected, rel=1e-6),
        ("a", "flat"): None,
        ("b", "flat"): None,
    }


def test_wide_correlation_matrix_with_missing_values_matches_pairwise_numpy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(correlation, "BLOCK_COLUMNS", 300)
    rng = np.random.default_rng(0)
    names = [f"c{index}" for index in range(500)]
    values = rng.normal(size=(500, 1)) * rng.normal(size=240) + rng.normal(
        size=(500, 240)
    )
    values[rng.random(values.shape) < 0.2] = np.nan
    # Make c1 constant and c2 tiny relative to its outliers, but only in rows where c0 is non-null.
    values[1], values[2] = np.where(np.isnan(values[0]), values[1], 0.1), np.where(
        np.isnan(values[0]), 1e12, values[2]
    )
    values[0, 60:], values[1, 60:], values[2, 60:], values[3], values[4, 0] = (
        np.nan,
        7.0,
        1e12,
        np.nan,
        np.inf,
    )
    for part, chunk in enumerate(np.split(values, 3, axis=1)):
        pq.write_table(
            pa.table([pa.array(column, from_pandas=True) for column in chunk], names),
            tmp_path / f"{part}.parquet",
        )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        matrix = (
            correlation_matrix(spark.read.parquet(str(tmp_path)), names)
            .toArrow()
            .to_pydict()
        )
    actual = {
        (int(a[1:]), int(b[1:])): (count, r) for a, b, count, r in zip(*matrix.values())
    }
    assert set(actual) == set(combinations(range(500), 2))
    for a, b in (pair for pair in actual if pair[0] < 5 or sum(pair) % 40 == 0):
        x, y = values[[a, b]][:, np.isfinite(values[[a, b]]).all(axis=0)]
        r = (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )
        assert actual[a, b] == (len(x), r)


def test_groups_rank_by_signed_correlation_and_break_ties_by_position(spark):
    pairs = [("a", "b", -0.9), ("a", "c", 0.2), ("a", "d", 0.2 + 1e-12)]
    pairs += [("b", "c", -0.95), ("b", "d", None), ("c", "d", 0.1)]
    matrix_df = local_table(spark, "column_a string, column_b string, r double", pairs)
    groups_df = correlated_groups(matrix_df, ["a", "b", "c", "d", "alone"], size=1)
    assert collect_sorted_rows(groups_df, "leader", "member", "member_rank") == [
        ("a", "c", 1),
        ("b", "a", 1),
        ("d", "a", 1),
    ]


def test_correlated_groups_cover_all_nonconstant_columns(spark, sample_dir):
    groups = features.correlated_feature_groups(spark, sample_dir).collect()
    nonconstant_columns = set(features.CORRELATION_COLUMNS) - {
        "final_test_escape_indic"
    }
    assert {name for row in groups for name in row[:2]} == nonconstant_columns
    assert set(Counter(row["leader"] for row in groups).values()) == {3}


def test_random_split_holds_out_a_third_of_each_label(spark, sample_dir):
    counts = Counter(
        collect_sorted_rows(
            population.random_holdout_split(spark, sample_dir), "label", "split"
        )
    )
    for label in (0, 1):
        total = counts[label, "test"] + counts[label, "train"]
        assert abs(counts[label, "test"] - 0.33 * total) <= 2 + 2 * math.sqrt(total)


def test_undersampling_keeps_three_negatives_per_positive_in_each_cluster(
    spark, data_dir
):
    counts = Counter(
        collect_sorted_rows(
            population.undersample_negatives(spark, data_dir),
            "cluster_id",
            "label",
            "kept",
        )
    )
    for cluster_id in range(1, 5):
        negatives = counts[cluster_id, 0, True] + counts[cluster_id, 0, False]
        assert counts[cluster_id, 1, False] == 0
        assert (
            counts[cluster_id, 0, True]
            == min(3 * counts[cluster_id, 1, True], negatives)
            > 0
        )


def test_hash_buckets_are_deterministic_and_well_distributed(spark, sample_dir):
    buckets = defaultdict(dict)
    for _, feature, category, bucket in features.hash_categories(
        spark, sample_dir
    ).collect():
        assert (
            buckets[feature].setdefault(category, bucket) == bucket
            and 0 <= bucket < 1000
        )
    assert len(buckets) == 12
    assert all(
        2 * len(set(mapping.values())) >= min(len(mapping), 1000)
        for mapping in buckets.values()
    )


def test_approx_quarterly_counts_are_within_tolerance(spark, data_dir):
    group_keys = "query_id, date_trunc('quarter', week_end_date)::DATE, kind"
    sql = f"SELECT {group_keys}, count(DISTINCT engineer) FROM ({ENGINEER_ACTIVITY_SQL}) GROUP BY ALL"
    exact_counts = run_sql(data_dir, sql)
    estimates = {
        row[:3]: row[3]
        for row in weekly.approx_quarterly_engineer_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact_counts
    )


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    columns = "list(severity_code::DOUBLE), list(age), list(sr_count::DOUBLE)"
    projects = run_sql(
        data_dir,
        f"SELECT project, {columns} FROM defects WHERE project IS NOT NULL GROUP BY ALL",
    )
    values = {
        (row[0], name): feature_values
        for row in projects
        for name, feature_values in zip(MEASURED_FEATURES, row[1:])
    }
    estimates = features.approx_fill_values(spark, data_dir).collect()
    assert len(estimates) == len(values)
    for project, name, count, missing, median in estimates:
        finite = np.array(
            [
                value
                for value in values[project, name]
                if value is not None and math.isfinite(value)
            ]
        )
        assert (count, count + missing) == (len(finite), len(values[project, name]))
        assert (
            median in finite
            and max((finite < median).sum(), (finite > median).sum())
            <= 0.501 * count + 1
        )


def test_approx_cutoff_and_auc_are_within_tolerance(spark, data_dir):
    from_clause = "FROM defects WHERE project IS NOT NULL AND ifd_cfd_indic IN (0, 1) AND isfinite(age)"
    rows = run_sql(
        data_dir,
        f"SELECT project, list([ifd_cfd_indic, age]) {from_clause} GROUP BY ALL",
    )
    projects = {project: np.array(pairs).T for project, pairs in rows}
    estimates = evaluation.approx_cutoff_and_auc(spark, data_dir).collect()
    assert len(estimates) == len(projects)
    for project, positives, negatives, approx_auc, cutoff in estimates:
        labels, ages = projects[project]
        assert (positives, negatives) == (labels.sum(), len(labels) - labels.sum())
        if not positives or not negatives:
            assert approx_auc is None and cutoff is None
            continue
        rate_gaps = [
            abs(
                (ages[labels == 1] >= threshold).mean()
                - (ages[labels == 0] < threshold).mean()
            )
            for threshold in [cutoff, *ages]
        ]
        assert approx_auc == pytest.approx(auc(labels, ages), abs=0.005)
        assert rate_gaps[0] <= min(rate_gaps) + 0.01


@pytest.mark.usefixtures("as_if_large")
def test_first_tree_recovers_known_rule_per_group(spark):
    rows = [("by word", "ab"[n % 2], float(n), n % 2) for n in range(40)]
    rows += [
        ("by number", "a", None if n == 0 else float(n), int(n > 29)) for n in range(40)
    ]
    rows += [("one label", "a", float(n), 0) for n in range(40)]
    df = local_table(spark, "grp string, word string, size double, label int", rows)
    imputed_size_sql = "CASE WHEN size - size = 0 THEN size ELSE 20.0E0 END"
    assert collect_sorted_rows(tree_rules(df, "grp", ["word"], ["size"])) == [
        ("by number", 1, f"{imputed_size_sql} <= 29.0E0", 30, 0, 0.0),
        ("by number", 2, f"{imputed_size_sql} > 29.0E0", 10, 10, 1.0),
        ("by word", 1, "coalesce(word, 'a') <= 'a'", 20, 0, 0.0),
        ("by word", 2, "coalesce(word, 'a') > 'a'", 20, 20, 1.0),
        ("one label", 1, "true", 40, 0, 0.0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_tree_rules_match_leaf_counts_in_both_sql_dialects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    leaves = experiments.project_tree_rules(spark, data_dir).collect()
    predicates = ", ".join(
        f"project = '{leaf['project']}' AND {leaf['rule']}" for leaf in leaves
    )
    sql = f"SELECT ifd_cfd_indic, {predicates} FROM defects WHERE ifd_cfd_indic IN (0, 1) AND project IS NOT NULL"
    read_table(spark, data_dir, "defects").createOrReplaceTempView("defects")
    for rows in (run_sql(data_dir, sql), spark.sql(sql).collect()):
        labels = np.array(rows)[:, 0]
        matches = np.array(rows)[:, 1:]
        assert (matches.sum(axis=1) == 1).all()
        assert list(zip(matches.sum(axis=0), labels @ matches)) == [
            (leaf["records"], leaf["positives"]) for leaf in leaves
        ]
    assert max(leaf["leaf"] for leaf in leaves) <= 8
