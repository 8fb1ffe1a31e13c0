import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from escapecast.llm.jobs import judge_quality
from escapecast.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    assess_quality,
    fit_label_model,
    filter_by_quality,
    text_signals,
)
from tests.fixtures import get_sample_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "#", "é\t"], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "x " * 100_000,
        make_random_text(0, 100_000) + "\n" + make_random_text(0, 30),
        "😀y" * 200_000,
    ]
    rows = [
        *enumerate(texts),
        (None, make_random_text(1, 40)),
        (3, "one"),
        (3, make_random_text(2, 10)),
    ]
    assessed_df = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        assessed_df.select(BASE_COLUMNS).collect(),
        [(doc_id, *compute_base_counts(text)) for doc_id, text in rows],
    )
    assert assessed_df.where("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_job_matches_reference_counts_and_held_out_labels(spark, sample):
    data_dir = get_sample_dir(sample)
    results_by_id = {
        row.doc_id: row for row in judge_quality(spark, data_dir).collect()
    }
    expected = [
        (row["doc_id"], *compute_base_counts(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in results_by_id.values()], expected
    )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] is not None and row["doc_id"] in results_by_id
    ]
    is_correct = [
        results_by_id[row["doc_id"]].kept == row["quality"]
        for row in labels
        if not results_by_id[row["doc_id"]].base_failed
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_filter_tolerates_one_negative_vote_but_drops_low_quality_documents(spark):
    clean_rows = [(doc_id, make_random_text(doc_id, 60)) for doc_id in range(30)] + [
        (30, make_random_text(30, 120).replace(".\n", "\n")[:-1])
    ]
    # Synthetic, deliberately corrupted texts.
    corrupted_texts = [
        make_random_text(40, 60).replace(" ", " | "),
        make_random_text(41, 60).replace(" ", "$$$ "),
        " ".join(map(str, range(500, 600))),
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(
            documents(
                spark, [*clean_rows, *enumerate(corrupted_texts + EDGE_CASE_TEXTS, 40)]
            )
        )
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.6]
    pattern_counts = Counter()
    for true_label in rng.choices([GOOD, BAD], [0.7, 0.3], k=40_000):
        weights = [
            [0.8 * accuracy, 0.8 * (1 - accuracy), 0.2] for accuracy in accuracies
        ]
        pattern_counts[
            tuple(
                rng.choices([true_label, -true_label, ABSTAIN], rule_weights)[0]
                for rule_weights in weights
            )
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert [*model.accuracies, model.good_share] == pytest.approx(
        [*accuracies, 0.7], abs=0.02
    )


def test_posteriors_match_reference_em_over_all_documents(spark, sample_dir):
    assessed_df = assess_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).where("NOT base_failed")
    rows = np.array(
        assessed_df.select(
            "quality", *[rule.vote(F.struct(*assessed_df.columns)) for rule in RULES]
        ).collect()
    )
    votes, accuracies, prior = rows[:, 1:], np.full(len(RULES), 0.8), 0.8
    for _ in range(2000):
        good_likelihoods, bad_likelihoods = (
            np.select(
                [votes == label, votes == -label], [accuracies, 1 - accuracies], 1
            )
            for label in (GOOD, BAD)
        )
        posteriors = (
            prior
            * good_likelihoods.prod(axis=1)
            / (
                prior * good_likelihoods.prod(axis=1)
                + (1 - prior) * bad_likelihoods.prod(axis=1)
            )
        )
        expected_correct = posteriors @ (votes == GOOD) + (1 - posteriors) @ (
            votes == BAD
        )
        accuracies = np.clip(
            (expected_correct + 16) / ((votes != ABSTAIN).sum(axis=0) + 20), 0.5, 0.99
        )
        prior = np.clip((posteriors.sum() + 16) / (len(votes) + 20), 0.5, 0.99)
    assert rows[:, 0] == pytest.approx(posteriors, abs=1e-4)


def test_plan_has_no_python_udfs(spark):
    docs = documents(spark, [(1, "text")]).repartition(2)
    for df in (docs.select(text_signals("text")), assess_quality(docs)):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
