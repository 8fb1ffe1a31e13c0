from collections import Counter

import pytest

import corpus_pipeline
from escapecast.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import iter_expected_chunks, get_sequence_lengths
from tests.support import assert_same_rows


def test_each_stage_transforms_previous_stage_output(spark):
    clean_texts = {doc_id: make_random_text(doc_id, 200) for doc_id in range(60)} | {
        None: make_random_text("no id", 200)
    }
    # The email address and the corrupted text are synthetic test data.
    pii_texts = {60: f"Write to someone@example.org now. {make_random_text(60, 200)}"}
    duplicate_rows = [
        (70, clean_texts[1]),
        (71, replace_random_words(clean_texts[2], 0, 1)),
        (3, clean_texts[3]),
    ]
    low_quality_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(80, 200).replace(" ", "### "),
                "spam " * 100_000,
            ],
            80,
        )
    )
    rows = [
        *clean_texts.items(),
        *pii_texts.items(),
        *duplicate_rows,
        *low_quality_rows,
    ]
    sources = ["a", "b", None]
    docs = with_conflicting_columns(
        documents(spark, [(n, text, "en", sources[(n or 0) % 3]) for n, text in rows])
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    assert all(result.columns == docs.columns for result in results[:-1])
    filtered, deduplicated, redacted, mixed = [
        result.select("doc_id", "text").collect() for result in results[:-1]
    ]

    assert_same_rows(filtered, rows[: -len(low_quality_rows)])
    assert_same_rows(deduplicated, (clean_texts | pii_texts).items())
    assert_same_rows(
        redacted,
        (
            clean_texts | {60: pii_texts[60].replace("someone@example.org", "[EMAIL]")}
        ).items(),
    )
    assert results[2].filter("n_chars <> length(text)").isEmpty()
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_words(text)) for _, text in stage) for stage in (redacted, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 3 * 102
    chunks = (
        results[-1].select("doc_id", "start", "length", "ids", "doc_tokens").collect()
    )
    assert_same_rows(chunks, iter_expected_chunks(mixed, 2048))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, name):
    long_row = (20, make_random_text("long", 60_000))
    duplicate_row = (21, make_random_text(21, 50))
    null_id_row = (None, make_random_text(22, 50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        long_row,
        duplicate_row,
        null_id_row,
        duplicate_row,
    ]
    docs = with_conflicting_columns(documents(spark, rows).drop("n_chars"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        chunks = result.select(
            "doc_id", "start", "length", "ids", "doc_tokens"
        ).collect()
        return assert_same_rows(chunks, iter_expected_chunks(rows, 2048))
    actual_counts = Counter(map(tuple, result.select("doc_id", "text").collect()))
    min_counts = Counter(
        {"quality": rows[-4:], "near_dedup": rows[:-1]}.get(name, rows)
    )
    assert result.columns == docs.columns and min_counts <= actual_counts <= (
        Counter(rows * 2) if name == "mixing" else min_counts
    )


def test_run_packs_documents_from_data_dir(spark, small_dir):
    lengths = get_sequence_lengths(corpus_pipeline.run(spark, small_dir).collect())
    assert max(lengths.values()) <= 2048 and lengths.total() >= 0.95 * 2048 * len(
        lengths
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
