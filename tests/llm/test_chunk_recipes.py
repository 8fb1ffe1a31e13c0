"""Test exact deduplication against a reference that groups by full text, including under hash collisions."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escapecast.llm import jobs, jobs_sql
from escapecast.llm.chunk_recipes import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_verified_recipes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_CHUNKER = Chunker(shortest=16, spacing=16, longest=64)
COLLIDING_CHUNKER = Chunker(shortest=16, spacing=16, longest=64, digest_bits=1)


def deduplicate_by_full_text(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    max_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            max_ids[text or ""],
            len(ids_by_text[text or ""]),
            doc_id == max_ids[text or ""],
        )
        for doc_id, text in rows
    ]


def split_chunks(text, chunker=Chunker()):
    (boundaries,) = chunker.cut(pa.array([text])).to_pylist()
    return [text.encode()[start:end] for start, end in pairwise(boundaries)]


def make_edge_case_rows():
    base = make_random_text("base", 300)
    other = make_random_text("other", 300)
    near_duplicates = [
        base + " ",
        base.upper(),
        base[:-1],
        base + other,
        other + base,
        replace_random_words(base, 1, 1),
        "é",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:5],
        base,
        base,
        base,
        other,
        *near_duplicates,
        "a" * 500,
        "a" * 501,
        "a" * 500,
    ]
    return [
        *enumerate(texts),
        (0, None),
        (3, other),
        (None, base),
        (None, "nameless"),
        (None, "nameless"),
        (90, "one"),
    ]


def test_chunks_reconstruct_text_and_respect_size_limits():
    for text in (make_random_text(1, 20_000), "😀" * 9000, "\x00" * 20_000):
        *full_chunks, last_chunk = chunks = split_chunks(text)
        assert b"".join(chunks) == text.encode()
        assert (
            all(
                Chunker.shortest <= len(chunk) <= Chunker.longest
                for chunk in full_chunks
            )
            and len(last_chunk) > 0
        )


def test_chunk_boundaries_are_content_defined():
    text = make_random_text(2, 10_000)
    assert (
        len(
            set(split_chunks(text)) - set(split_chunks("A new first sentence. " + text))
        )
        <= 2
        < len(split_chunks(text)) / 10
    )
    assert (
        Chunker().cut(pa.array(["x" * 77, text, ""]))[1]
        == Chunker().cut(pa.array([text]))[0]
    )


@pytest.mark.parametrize(
    "chunker",
    [Chunker(), SMALL_CHUNKER, COLLIDING_CHUNKER, Chunker(16, 16, 64, digest_bits=9)],
)
def test_edge_cases_match_full_text_grouping(spark, chunker):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), chunker
    )
    assert_same_rows(
        result_df.collect(), deduplicate_by_full_text(make_edge_case_rows())
    )


def test_chunks_with_colliding_digests_get_distinct_ids(spark):
    df = spark.range(40).select(
        F.col("id").alias("row"),
        F.format_string("text %d", F.col("id") % 20).alias("text"),
    )
    recipes_df = build_verified_recipes(df, COLLIDING_CHUNKER)
    assert recipes_df.select("digests").distinct().count() == 2
    assert recipes_df.select("digests", "variants").distinct().count() == 20


@pytest.mark.usefixtures("as_if_large")
def test_handles_skew_and_very_long_texts(spark):
    long_text = make_random_text("long", 300_000)
    rng = random.Random(0)
    texts = [
        long_text,
        long_text,
        long_text[:-1] + "!",
        *[make_random_text(rng.choice([0, n]), 60) for n in range(300)],
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).collect(),
        deduplicate_by_full_text(rows),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [*make_edge_case_rows(), (90, "one")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = drop_exact_duplicates(docs_df)
    expected = {
        (keep_id, text or "")
        for (_, text), (_, keep_id, _, _) in zip(rows, deduplicate_by_full_text(rows))
    }
    assert result_df.columns == docs_df.columns
    assert Counter(
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(result_df, "doc_id", "text")
    ) == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        Chunker(shortest=4)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(jobs.group_exact_copies(spark, data_dir).collect(), expected)
