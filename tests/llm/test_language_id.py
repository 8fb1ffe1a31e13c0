import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from escapecast.llm.jobs import identify_languages
from escapecast.llm.language_id import LanguageModel, _code_lengths, fit_language_model
from escapecast.llm.suffix_automaton import build_automaton, cross_parse
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows

# Synthetic test languages. The first two have identical letter frequencies.
SYLLABLES = {
    "aa": ["ka", "to", "mi"],
    "bb": ["ak", "ti", "mo"],
    "cc": ["жи", "дом", "語"],
}


def make_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_counts_match_naive_longest_match_search(reference_text, text):
    num_phrases, start = 0, 0
    while start < len(text):
        start = max(
            end
            for end in range(start + 1, len(text) + 1)
            if end == start + 1 or text[start:end] in reference_text
        )
        num_phrases += 1
    byte_column = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    counts = cross_parse(build_automaton(reference_text.encode()), byte_column)
    assert np.ravel(counts).tolist() == [
        num_phrases,
        sum(letter not in reference_text for letter in text),
    ]


def test_predictions_match_naive_longest_match_search(spark):
    reference_texts = {
        "aa": f" {make_language_text('aa', 0, 900)} ",
        "ab": f" {make_language_text('aa', 1, 1100)} {'k' * 700} ",
    }

    def compute_code_length(text, reference):
        total, start = 0, 0
        for end in range(1, len(text) + 1):
            if end == len(text) or text[start : end + 1] not in reference:
                total = (
                    total
                    + math.log2(len(reference))
                    + 3
                    + 8 * (text[start] not in reference)
                )
                start = end
        return total

    texts = [
        *[make_language_text("aa", seed, 850) + " x" for seed in range(2, 22)],
        reference_texts["aa"].strip(),
        "k" * 5000,
    ]
    model = LanguageModel(
        {
            language: build_automaton(reference.encode())
            for language, reference in reference_texts.items()
        }
    )
    for row in model.predict(documents(spark, enumerate(texts))).collect():
        (min_bits, best_language), (max_bits, _) = sorted(
            (compute_code_length(f" {row.text} ", reference), language)
            for language, reference in reference_texts.items()
        )
        assert (row.lang_pred, row.score) == (
            best_language,
            pytest.approx(1 / (1 + 2 ** (min_bits - max_bits))),
        )
    lengths = _code_lengths(
        model.automata.values(), [f" {text} ".encode() for text in texts]
    )
    assert lengths == pytest.approx(
        np.array(
            [
                [compute_code_length(f" {t} ", reference) for t in texts]
                for reference in reference_texts.values()
            ]
        )
    )


def test_single_long_document_fills_reference_text(spark):
    model = fit_language_model(
        documents(spark, [(1, make_language_text("aa", 0, 17_000), "aa")]),
        specimen_bytes=2**15,
    )
    assert model.automata["aa"].length == 2**15


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    predictions = identify_languages(spark, data_dir).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and docs[row.doc_id]["lang"] and docs[row.doc_id]["text"]
    ]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows
    ) >= 0.95 * len(eval_rows)


def test_handles_edge_case_rows_and_scores_full_text(spark):
    train_rows = [
        (n, make_language_text(language, n, 40), language)
        for language in ("aa", "bb")
        for n in range(30)
    ]
    train_rows += [(None, make_language_text("cc", 0, 6), "cc")] * 50 + [
        (1, None, "dd"),
        (2, "1 2", "ee"),
        (3, "unlabelled", None),
    ]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_rows)))
    assert list(model.automata) == ["aa", "bb", "cc"]
    cases = [
        (make_language_text(language, 99, 12).upper(), language)
        for language in SYLLABLES
    ]
    cases += [
        (
            make_language_text("aa", 1, 20_000)
            + " "
            + make_language_text("bb", 1, 200_000),
            "bb",
        )
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 😀", "und"), ("12 + 3 😀", "und")]
    predictions_df = model.predict(
        with_conflicting_columns(documents(spark, [(None, *case) for case in cases]))
    )
    assert collect_sorted_rows(predictions_df, "lang", "lang_pred") == sorted(
        (language, language) for _, language in cases
    )
    assert all(
        (row.score == 0) == (row.lang == "und")
        for row in predictions_df.select("lang", "score").collect()
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert set(
        collect_sorted_rows(
            fit_language_model(docs_df).predict(docs_df), "lang_pred", "score"
        )
    ) == {("yy", 0.5)}


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        model.predict(documents(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert model.predict(documents(spark, [])).collect() == []
