import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escapecast.llm import minhash
from escapecast.llm.jobs import group_near_copies
from escapecast.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from escapecast.llm.minhash import (
    NearDuplicateRule,
    drop_near_duplicate_documents,
    find_near_duplicates,
)
from escapecast.llm.shingles import minhash_signature, overlap_sizes, shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    run_corpus_sql,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def get_shingles(text, width):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def deduplicate_brute_force(rows, rule):
    doc_shingles = [get_shingles(text, rule.shingle_words) for _, text in rows]
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= rule.percent * len(a | b)
    ]
    components = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(rows, doc_shingles, components)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\t\u00a0", max_size=30), min_size=1, max_size=5))
def test_shingle_sets_and_overlaps_match_python_sets(texts):
    hashed = list(shingle_sets(pa.array(["skipped", *texts])[1:], 3))
    expected = [get_shingles(text, 3) for text in texts]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in expected
    ]
    overlaps = overlap_sizes(hashed)
    assert all(
        overlaps[i, j] == len(a & b)
        for (i, a), (j, b) in combinations(enumerate(expected), 2)
    )


def test_minhash_estimates_jaccard_similarity():
    texts = [
        make_random_text(1, 9000),
        replace_random_words(make_random_text(1, 9000), 1, 400),
    ]
    a, b = shingle_sets(pa.array(texts), 3)
    multipliers = np.random.default_rng(0).integers(
        2**32, size=4000, dtype=np.uint32
    ) | np.uint32(1)
    estimated_jaccard = (
        minhash_signature(a, multipliers) == minhash_signature(b, multipliers)
    ).mean()
    assert estimated_jaccard == pytest.approx(
        len(np.intersect1d(a, b)) / len(np.union1d(a, b)), abs=0.03
    )


def test_tensoring_needs_far_fewer_hashes_than_standard_banding():
    rule = NearDuplicateRule()
    num_tables = rule.halves * (rule.halves - 1) // 2
    assert (
        20 * rule.halves * rule.hashes_per_half < num_tables * 2 * rule.hashes_per_half
    )


def test_job_matches_brute_force_sql(spark, data_dir):
    assert_same_rows(
        group_near_copies(spark, data_dir).collect(),
        run_corpus_sql(data_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_edge_case_rows_and_near_threshold_pairs_match_brute_force(spark):
    long_text = make_random_text("long", 60_000)
    words = make_random_text("edge", 110).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    texts += [" ".join(words[:102]), " ".join(words[:87]), " ".join(words[16:102])]
    texts += [
        replace_random_words(make_random_text(seed, 120), edits, edits)
        for seed in range(25)
        for edits in (0, 3, 4)
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (30, make_random_text("other", 50)),
        (None, long_text),
        (None, make_random_text("alone", 9)),
    ]
    rule = NearDuplicateRule(shingle_words=3, percent=85)
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), rule
    )
    assert_same_rows(result_df.collect(), deduplicate_brute_force(rows, rule))


@pytest.mark.usefixtures("as_if_large")
def test_hot_cluster_spanning_many_blocks_matches_brute_force(spark):
    base_text = make_random_text("hot", 200)
    distant_variants = [replace_random_words(base_text, seed, 6) for seed in range(30)]
    texts = [base_text] * 100 + [
        replace_random_words(base_text, -seed, 2) for seed in range(60)
    ]
    texts += distant_variants + [
        replace_random_words(text, text, 1) for text in distant_variants
    ]
    rows = list(enumerate(reversed(texts)))
    rule = NearDuplicateRule(block_weight=16)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), rule).collect(),
        deduplicate_brute_force(rows, rule),
    )


def test_shuffle_scales_linearly_for_pages_sharing_only_a_template(spark, monkeypatch):
    template = make_random_text("template", 160)
    original_confirm = minhash._confirm
    shuffle_counts = []

    def count_and_confirm(tiles_df, *args):
        shuffle_counts[-1] += tiles_df.count()
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(minhash, "_confirm", count_and_confirm)
    for num_pages in (2000, 8000):
        texts = [
            f"{template} {make_random_text(seed, 40)}" for seed in range(num_pages)
        ]
        near_duplicates = [f"{text} Updated" for text in texts[:20]]
        shuffle_counts.append(0)
        result_df = find_near_duplicates(
            documents(spark, enumerate(texts + near_duplicates)),
            NearDuplicateRule(shingle_words=3, percent=85),
        )
        assert collect_sorted_rows(
            result_df.filter("NOT kept"), "doc_id", "component_id"
        ) == [(num_pages + n, n) for n in range(20)]
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    a, b, c = (make_random_text(seed, 200) for seed in "abc")
    retained_rows = [
        (1, a),
        (4, b),
        (4, c),
        (8, None),
        (9, ""),
        (9, ""),
        (None, make_random_text("d", 50)),
    ]
    duplicate_rows = [
        (1, a),
        (2, replace_random_words(a, 0, 1)),
        (None, a),
        (5, b.upper()),
    ]
    result_df = drop_near_duplicate_documents(
        with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    )
    expected_df = with_conflicting_columns(documents(spark, retained_rows))
    assert result_df.columns == expected_df.columns and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
