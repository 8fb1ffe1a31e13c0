import random
import re
import unicodedata

import pytest

from escapecast.llm.corpus import WORD_PATTERN
from escapecast.llm.jobs import remove_repeated_text
from escapecast.llm.line_dedup import remove_repeats
from escapecast.llm.units import UnitRule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, read_table_rows

WHOLE_LINE_RULE = UnitRule(shortest=1, passage_words=None)
PUNCTUATION_PATTERN = "[.,;:!?\"'()«»“”„‘’…¿¡。、]"


def remove_spans(text, spans):
    removed_offsets = {offset for start, end in spans for offset in range(start, end)}
    return text and "".join(
        character
        for offset, character in enumerate(text)
        if offset not in removed_offsets
    )


def get_word_ngrams(text, length):
    words = split_words(text)
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def normalize_words(text):
    casefolded = (
        unicodedata.normalize("NFKC", word).casefold() for word in split_words(text)
    )
    return tuple(
        filter(
            None,
            (
                re.sub(
                    rf"\A{PUNCTUATION_PATTERN}+(?!\d)|{PUNCTUATION_PATTERN}+\Z",
                    "",
                    word,
                )
                for word in casefolded
            ),
        )
    )


def find_duplicate_line_spans(text, seen):
    """Return the word spans of lines already in ``seen``, adding each normalized line to it along the way."""
    spans = []
    for line in re.finditer(".+", text or ""):
        if (normalized := normalize_words(line[0])) in seen:
            spans += [
                word.span()
                for word in re.compile(WORD_PATTERN).finditer(text, *line.span())
                if normalize_words(word[0])
            ]
        seen.add(normalized)
    return spans


@pytest.mark.usefixtures("as_if_large")
def test_keeps_only_first_occurrence_of_duplicate_lines(spark):
    rng = random.Random(0)
    lines = (
        ["hot line"] * 20
        + [make_random_text(seed, 4) + " 😀é" for seed in range(40)]
        + ["", " "]
    )
    transforms = [
        str,
        str.upper,
        lambda line: line.replace(" ", "\t ").replace(".", "!") + "\r",
    ]
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=5))
        for _ in range(60)
    ]
    cleaned = (
        remove_repeats(documents(spark, reversed([*enumerate(texts)])), WHOLE_LINE_RULE)
        .orderBy("doc_id")
        .collect()
    )
    seen = set()
    for text, row in zip(texts, cleaned, strict=True):
        expected = []
        for line in text.split("\n"):
            normalized = tuple(line.lower().replace("!", "").replace(".", "").split())
            expected += [] if normalized in seen else line.split()
            seen.add(normalized)
        assert row.text.split() == expected and row.text == remove_spans(
            text, row.removed
        )


@pytest.mark.usefixtures("as_if_large")
def test_job_removes_boilerplate_license_lines_and_short_duplicates(spark, tmp_path):
    # Synthetic web page boilerplate and license lines.
    boilerplate = [
        "Home",
        "Accept cookies",
        "All rights reserved.",
        "ALL RIGHTS RESERVED",
        "Under the MIT License.",
        "7",
    ]
    rng = random.Random(0)
    texts = [
        "\n".join(
            rng.sample([*rng.choices(boilerplate, k=2), make_random_text(n, 8)], 3)
        )
        for n in range(30)
    ]
    texts += ["Hi", "A short note.\nIn two lines."] * 2
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cleaned = sorted(remove_repeated_text(spark, str(tmp_path)).collect())
    seen = set()
    assert [row.text.split() for row in cleaned] == [
        remove_spans(text, find_duplicate_line_spans(text, seen)).split()
        for text in texts
    ]
    assert [row.text for row in cleaned[-4:]] == [*texts[-2:], "", ""]


def test_removes_boilerplate_but_keeps_lines_with_different_numbers(spark):
    texts = [
        "The dose is 1.5 mg per day\nPrice: 1,000\nAdd .5 l at 1:30\nWe'll see\nAll rights reserved.",
        'The dose is 15 mg per day\nPrice: 10.00\nAdd 5 l at 1:30\nWell see\n"ALL RIGHTS RESERVED"',
        "the dose is 1.5 mg (per day)!\nAdd .5 l at 130\nPrice 1,000.",
    ]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == [
        (0, texts[0]),
        (1, "The dose is 15 mg per day\nPrice: 10.00\nAdd 5 l at 1:30\nWell see\n"),
        (2, "\nAdd .5 l at 130\n"),
    ]


def test_removes_short_duplicate_line_but_keeps_adjacent_matching_words(spark):
    texts = [
        "We saw it\nRead more\nThe cat sat",
        "They took it\nRead more\nThe dog ran",
    ]
    cleaned_df = remove_repeats(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "They took it\n\nThe dog ran"),
    ]


def test_removes_duplicate_passage_with_short_lines_near_boundaries(spark):
    passages = [
        f"opens{n}\nHome\n{make_random_text(n, 50, 60)}\nHome\ncloses{n}"
        for n in range(10)
    ]
    texts = [
        "Home",
        *[
            f"{make_random_text(f'a{n}', 30)} {passages[n % 10]} {make_random_text(f'b{n}', 30)}"
            for n in range(20)
        ],
    ]
    cleaned = (
        remove_repeats(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned[1:11]] == [
        text.replace("\nHome\n", "\n\n") for text in texts[1:11]
    ]
    assert [row.text for row in cleaned[11:]] == [
        text.replace(passage, "") for text, passage in zip(texts[11:], passages)
    ]


def test_removes_inline_duplicate_passage_and_keeps_surrounding_text(spark):
    texts = []
    for i in range(60):
        context_words = make_random_text(i, 90).split(" ")
        texts.append(
            " ".join(
                [
                    *context_words[:i],
                    make_random_text(f"passage {i % 20}", 51, 60),
                    *context_words[i:],
                ]
            )
        )
    cleaned = (
        remove_repeats(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned[:20]] == texts[:20]
    for row in cleaned[20:]:
        [(start, end)] = row.removed
        removed_text = texts[row.doc_id][start:end]
        assert removed_text == make_random_text(f"passage {row.doc_id % 20}", 51, 60)


@pytest.mark.usefixtures("as_if_large")
def test_fully_deduplicates_passage_shared_by_all_documents_regardless_of_formatting(
    spark,
):
    passage = f"😀é {make_random_text('hot', 37, 60)} ... Ende"
    variants = [passage, passage.upper().replace(".", "!"), passage.replace(" ", "\t ")]
    doc_parts = [
        (make_random_text(i, i), variants[i % 3], make_random_text(-i - 1, 40 - i))
        for i in range(41)
    ]
    rows = [(doc_id, " ".join(parts)) for doc_id, parts in enumerate(doc_parts)]
    expected = [
        rows[0],
        rows[0],
        *[
            (n, f"{before}  {after}")
            for n, (before, _, after) in enumerate(doc_parts)
            if n
        ],
    ]
    assert (
        sorted(
            collect_sorted_rows(
                remove_repeats(documents(spark, [*rows, rows[0]])), "doc_id", "text"
            )
        )
        == expected
    )


def test_merges_adjacent_removed_spans_and_keeps_first_occurrence(spark):
    first, second, repeated = (
        make_random_text(seed, 50, 60) for seed in ("one", "other", "own")
    )
    texts = [
        f"a {first} b",
        f"c {second} d",
        f"e {first} {second} f",
        f"g {repeated} {repeated} {repeated} h",
    ]
    cleaned = (
        remove_repeats(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned] == [*texts[:2], "e  f", f"g {repeated}  h"]
    assert [len(row.removed) for row in cleaned] == [0, 0, 1, 1]


def test_deduplicates_paragraphs_in_rank_column_order(spark):
    rows = [
        (1, "a\nb\n\nc", None, "late"),
        (2, "a b\n \nd\nc", None, "early"),
        (0, "d c", None, None),
    ]
    rule = UnitRule("paragraph", shortest=1, passage_words=None)
    cleaned_df = remove_repeats(documents(spark, rows), rule, rank_col="source")
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, ""),
        (1, "\n\nc"),
        (2, "a b\n \nd\nc"),
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text("long", 100_000)
    line = make_random_text("line", 30)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (22, line),
        (22, line),
    ]
    cleaned_duplicates = [None, "", " \t\r\n", "", "", "...", "", "", "\n\n\n"]
    rows = [
        *unchanged_rows,
        *enumerate(EDGE_CASE_TEXTS, 9),
        (21, long_text),
        (None, line),
        (23, "echo " * 5000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeats(docs_df)
    expected_df = documents(
        spark,
        [
            *unchanged_rows,
            *enumerate(cleaned_duplicates, 9),
            (21, ""),
            (None, ""),
            (23, "echo " * 24),
        ],
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == collect_sorted_rows(
        expected_df, "doc_id", "text"
    )
    assert collect_sorted_rows(
        cleaned_df.drop("text", "removed")
    ) == collect_sorted_rows(docs_df.drop("text", "removed"))


def test_heavily_duplicated_rows_are_cleaned_like_a_single_row(spark):
    line_a, line_b, line_c = (
        make_random_text(seed, 30) for seed in ("shared", "own", "other")
    )
    rows = [
        (1, line_a),
        *[(2, f"{line_a}\n{line_b}")] * 3000,
        (3, f"{line_c}\n{line_b}"),
    ]
    counts_df = (
        remove_repeats(documents(spark, rows).repartition(5))
        .groupBy("doc_id", "text", "removed")
        .count()
    )
    actual = sorted(
        (row.doc_id, row.text.strip(), len(row.removed), row["count"])
        for row in counts_df.collect()
    )
    assert actual == [(1, line_a, 0, 1), (2, line_b, 1, 3000), (3, line_c, 1, 1)]


def test_job_removes_all_duplicate_lines_and_leaves_no_long_duplicate_ngrams(
    spark, data_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    cleaned = sorted(remove_repeated_text(spark, data_dir).collect())
    seen = set()
    assert [row.doc_id for row in cleaned] == sorted(texts)
    for row in cleaned:
        spans = [
            map(int, span.split(":")) for span in row.removed_spans.split(",") if span
        ]
        assert (
            row.text == remove_spans(texts[row.doc_id], spans)
            and not get_word_ngrams(row.text, 45) & seen
        )
        seen |= get_word_ngrams(texts[row.doc_id], 45)

    seen_lines = set()
    seen_ngrams = set()
    num_line_only_docs = 0
    for row in cleaned:
        text = texts[row.doc_id] or ""
        removed_offsets = {
            offset
            for span in row.removed_spans.split(",")
            if span
            for offset in range(*map(int, span.split(":")))
        }
        removed_word_spans = {
            word.span()
            for word in re.finditer(WORD_PATTERN, text)
            if word.start() in removed_offsets and normalize_words(word[0])
        }
        expected_spans, words = set(
            find_duplicate_line_spans(text, seen_lines)
        ), normalize_words(text)
        ngrams = [words[i : i + 24] for i in range(len(words) - 23)]
        assert expected_spans <= removed_word_spans
        assert (
            row.n_removed == 0
            or expected_spans
            or len(set(ngrams) - seen_ngrams) < len(ngrams)
        )
        seen_ngrams.update(ngrams)
        num_line_only_docs += removed_word_spans == expected_spans
    assert 0.7 < num_line_only_docs / len(cleaned) < 1


def test_job_has_high_recall_against_exhaustive_ngram_search(spark, sample_dir):
    spans_by_doc = {
        row.doc_id: row.removed_spans
        for row in remove_repeated_text(spark, sample_dir).collect()
    }
    seen, num_duplicate_words, num_missed_words = set(), 0, 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ):
        words, starts = split_words(text), [
            match.start() for match in re.finditer(WORD_PATTERN, text or "")
        ]
        expected_offsets = {
            offset
            for i in range(len(words))
            if tuple(words[i : i + 39]) in seen
            for offset in starts[i : i + 39]
        }
        removed_offsets = {
            offset
            for span in spans_by_doc[doc_id].split(",")
            if span
            for offset in range(*map(int, span.split(":")))
        }
        num_duplicate_words = num_duplicate_words + len(expected_offsets)
        num_missed_words = num_missed_words + len(expected_offsets - removed_offsets)
        seen |= get_word_ngrams(text, 39)
    assert num_missed_words < 0.001 * num_duplicate_words


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
