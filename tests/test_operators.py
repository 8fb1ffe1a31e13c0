"""Test the relational, join, ranking and sampling operators against plain Python equivalents."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from escapecast.operators import joins, ranking, relational, sampling
from escapecast.operators.chains import resolve_chain_roots
from escapecast.operators.relational import local_table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed_pair(spark):
    """Return two DataFrames with hot keys: 1 and null on the left, 2 and a 64-bit key on the right, and 3 on both."""
    left_keys = [1] * 300 + [None] * 100 + [3] * 40 + [2, 2, 4, 5]
    right_keys = [2] * 300 + [None] * 100 + [3] * 60 + [2**40] * 200 + [1, 4, 4, 6]
    return (
        local_table(spark, "key int, a string", [(key, "copy") for key in left_keys]),
        local_table(
            spark, "key bigint, b int", [(key, i) for i, key in enumerate(right_keys)]
        ),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(skewed_pair, how):
    left_df, right_df = skewed_pair
    joined_df = joins.skew_safe_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed_pair, how):
    df = skewed_pair[0]
    lookup_df = skewed_pair[1].filter("key != 3")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, 1, 16).select(
        (F.col("id") / 4000).cast("long").alias("key")
    )
    joined_df = joins.lookup_join(duplicates_df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) <= 2000


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    group_sizes = {"hot": 700, None: 30, "single": 1}
    rows = [
        (group, value, value % 7)
        for group, size in group_sizes.items()
        for value in range(size)
    ]
    df = local_table(
        spark,
        "grp string, value int, amount int",
        random.Random(0).sample(rows, len(rows)),
    )
    numbered_df = ranking.row_numbers(df, ["grp"], [F.desc("value")], "place")
    assert_same_rows(
        numbered_df.collect(), [(*row, group_sizes[row[0]] - row[1]) for row in rows]
    )
    sums = list(accumulate(value % 7 for value in range(700)))
    totals_df = ranking.running_totals(df, ["grp"], ["value"], ["amount"])
    assert_same_rows(
        totals_df.collect(),
        [(*row, sums[row[1]], sums[group_sizes[row[0]] - 1]) for row in rows],
    )


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_and_cap_per_group_keep_first_k_rows(spark, k):
    df = spark.range(3000).select((F.col("id") % 2).alias("grp"), "id")
    expected = [(row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2 * k)]
    assert_same_rows(ranking.top_k(df, ["grp"], ["id"], k, "place").collect(), expected)
    assert_same_rows(
        ranking.cap_per_group(df, ["grp"], ["id"], k, "place").collect(), expected
    )


def test_first_per_key_does_not_fill_nulls_from_later_rows(spark):
    df = local_table(
        spark,
        "key string, at int, value string",
        [("a", 2, "late"), ("a", 1, None), (None, 1, "x")],
    )
    assert_same_rows(
        relational.first_per_key(df, ["key"], ["at"]).collect(),
        [("a", 1, None), (None, 1, "x")],
    )


def test_union_matches_by_name_and_projection_drops_qualifiers(spark):
    wide_df = local_table(spark, "a int, b int", [(1, 2)] * 2)
    narrow_df = local_table(spark, "b int", [(3,)])
    union_df = relational.union_tables(wide_df, narrow_df)
    assert collect_sorted_rows(
        relational.project_columns(union_df, ["db.t.b", " a", "b"])
    ) == [(2, 1), (2, 1), (3, None)]


def test_resolves_chain_roots_and_excludes_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    cycle_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    roots_df = resolve_chain_roots(
        local_table(spark, "node int, target int", chain_edges + cycle_edges)
    )
    assert_same_rows(roots_df.collect(), [(node, 0, node) for node in range(1, 70)])


def test_undersampling_is_exact_uniform_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_RANGE_BITS", 3)
    class_counts = {
        "plenty": (200, 3000),
        "few": (2, 4),
        "no positives": (0, 5),
        "no negatives": (3, 0),
    }
    rows = [
        (group, n, int(n < counts[0]))
        for group, counts in class_counts.items()
        for n in range(sum(counts))
    ]
    df = local_table(spark, "grp string, id int, label int", rows)
    result = collect_sorted_rows(sampling.undersample(df, ["grp"], "id"))
    sampled_counts = Counter(
        (group, label) for group, _, label, is_sampled, _ in result if is_sampled
    )
    assert sampled_counts == {
        ("plenty", 1): 200,
        ("plenty", 0): 600,
        ("few", 1): 2,
        ("few", 0): 4,
        ("no negatives", 1): 3,
    }
    assert {(row[0], row[4]) for row in result} == {
        (group, sampled_counts[group, 0]) for group in class_counts
    }
    assert (
        250
        < sum(is_sampled and row_id >= 1700 for _, row_id, _, is_sampled, _ in result)
        < 350
    )
    assert result == collect_sorted_rows(
        sampling.undersample(df.repartition(5), ["grp"], "id")
    )


@pytest.mark.usefixtures("as_if_large")
def test_folds_differ_by_at_most_one_row_per_label(spark):
    df = spark.range(103).select("id", (F.col("id") < 12).cast("int").alias("label"))
    fold_sizes = Counter(
        collect_sorted_rows(sampling.stratified_folds(df, "id", 5), "label", "fold")
    )
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [3, 3, 2, 2, 2]
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [19, 18, 18, 18, 18]
