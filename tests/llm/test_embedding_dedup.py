import math
from itertools import combinations

import numpy as np
import pytest

from escapecast.llm import embedding_dedup
from escapecast.llm.embedding_dedup import PivotIndex, find_similar_vectors
from escapecast.llm.jobs import group_similar_embeddings
from escapecast.llm.jobs_sql import SIMILAR_EMBEDDING_GROUPS_SQL
from escapecast.operators.relational import local_table
from tests.llm.support import (
    run_corpus_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def deduplicate_brute_force(rows):
    unit_vectors = {
        position: np.array(vector) / math.hypot(*vector)
        for position, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.93
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    components = find_connected_components([row[0] for row in rows], edges)
    return [
        (row[0], degree, root, row[0] == root)
        for row, degree, root in zip(rows, degrees, components)
    ]


def test_job_matches_brute_force_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, SIMILAR_EMBEDDING_GROUPS_SQL)
    assert_same_rows(group_similar_embeddings(spark, data_dir).collect(), expected)


def test_job_finds_near_duplicates_injected_into_sample(spark, sample_dir, tmp_path):
    rng = np.random.default_rng(2)
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "embeddings")]
    for i, cosine in enumerate([0.99, 0.96, 0.92] * 40):
        _, vector, label = rows[-1] if i % 6 else rows[i]
        rows.append(
            (
                10_000 + i,
                make_vector_at_cosine(np.array(vector), cosine, rng).tolist(),
                label,
            )
        )
    local_table(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = run_corpus_sql(str(tmp_path), SIMILAR_EMBEDDING_GROUPS_SQL)
    assert_same_rows(group_similar_embeddings(spark, str(tmp_path)).collect(), expected)
    assert sum(row[1] for row in expected) >= 2 * 80


def test_edge_case_rows_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [[1.0, 0.0], [1.0, 0.0], [3.0, 0.3], [1e200, 1e199], [1e-200, 0.0]]
    valid_vectors += [[1.0, 0.5], [-1.0, 0.0], [1.0, 0.0, 0.0]]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], 2),
        (52, [1.0, 0.0], 2),
    ]
    rows += [(52, [0.0, 1.0], 2), (None, [1.0, 0.01], 2), (None, [1.0, 0.0], 3)]
    result_df = find_similar_vectors(
        with_conflicting_columns(local_table(spark, EMBEDDINGS_SCHEMA, rows))
    )
    assert_same_rows(result_df.collect(), deduplicate_brute_force(rows))


@pytest.mark.parametrize("shared_direction", [0.0, 1.0])
def test_high_recall_and_no_false_positives_near_threshold(spark, shared_direction):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(loc=shared_direction, size=(3000, 64))
    neighbors = [
        make_vector_at_cosine(base, 0.9301 if i < 2000 else 0.9299, rng)
        for i, base in enumerate(base_vectors)
    ]
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate([*base_vectors, *neighbors])
    ]
    matched_rows = (
        find_similar_vectors(local_table(spark, EMBEDDINGS_SCHEMA, rows))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 3000 < 2000
        for row in matched_rows
    )
    assert len(matched_rows) / 4000 >= 0.98


@pytest.mark.usefixtures("as_if_large")
def test_hot_cluster_edges_are_counted_once_across_blocks(spark):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=32)
    vectors = [centroid] * 100 + [
        make_vector_at_cosine(centroid, rng.uniform(0.94, 1), rng) for _ in range(150)
    ]
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate([*rng.normal(size=(40, 32)), *vectors])
    ]
    result_df = find_similar_vectors(
        local_table(spark, EMBEDDINGS_SCHEMA, rows), index=PivotIndex(block_size=32)
    )
    assert_same_rows(result_df.collect(), deduplicate_brute_force(rows))


@pytest.fixture
def postings(monkeypatch):
    """Capture the postings DataFrame built by each search, in call order."""
    captured = []
    original_postings = embedding_dedup._postings

    def capture_postings(vectors_df, index):
        captured.append(original_postings(vectors_df, index))
        return captured[-1]

    monkeypatch.setattr(embedding_dedup, "_postings", capture_postings)
    return captured


def test_splitting_large_posting_lists_reduces_shuffle_and_preserves_edges(
    spark, postings
):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(500, 32))
    neighbors = [make_vector_at_cosine(base, 0.96, rng) for base in base_vectors]
    vectors_df = local_table(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            (vec_id, vector.tolist(), 0)
            for vec_id, vector in enumerate([*base_vectors, *neighbors])
        ],
    )
    index_options = {
        "listed_under": 2,
        "split_among": 4,
        "most_sampled_values": 20 * 32,
    }
    unsplit_df, split_df = (
        find_similar_vectors(
            vectors_df, index=PivotIndex(**index_options, block_size=size)
        )
        for size in (1024, 16)
    )
    assert_same_rows(split_df.collect(), unsplit_df.collect())
    assert split_df.filter("n_links = 1").count() > 900
    assert postings[0].filter("second >= 0").isEmpty()
    lengths = [count for _, count in postings[0].groupBy("pivot").count().collect()]
    unsplit_shuffle_rows = sum(length * math.ceil(length / 16) for length in lengths)
    assert postings[1].agg({"blocks": "sum"}).first()[0] < 0.9 * unsplit_shuffle_rows


@pytest.mark.usefixtures("as_if_large")
def test_tight_cluster_stays_unsplit_when_other_posting_lists_are_split(
    spark, postings
):
    rng = np.random.default_rng(4)
    centroid, *other_vectors = rng.normal(size=(401, 32))
    vectors = [
        *[make_vector_at_cosine(centroid, 0.99999, rng) for _ in range(100)],
        *other_vectors,
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    index = PivotIndex(
        listed_under=2, split_among=3, most_sampled_values=20 * 32, block_size=16
    )
    result_df = find_similar_vectors(
        local_table(spark, EMBEDDINGS_SCHEMA, rows), index=index
    )
    assert_same_rows(result_df.collect(), deduplicate_brute_force(rows))
    assert postings[0].filter("second < 0 AND blocks > 6").count() >= 100
    assert not postings[0].filter("second >= 0").isEmpty()


def test_pivot_index_requires_extra_pivots_for_splitting():
    with pytest.raises(ValueError, match="split among"):
        PivotIndex(listed_under=12)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_vectors(local_table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )
