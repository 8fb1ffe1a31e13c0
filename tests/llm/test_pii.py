"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escapecast.llm.jobs import find_personal_data
from escapecast.llm.pii import LEARNED_KINDS, find_spans, fit_on_examples, fit_pii_model
from escapecast.llm.pii_examples import inject_mentions
from escapecast.llm.pii_patterns import find_pattern_spans
from escapecast.llm.skip_chain import Graph, Potentials, propagate_beliefs
from escapecast.llm.token_graph import SAME_WORD, SIMILAR_WORD, build_token_graph
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "+1",
    " ",
    "-",
    "(",
    "0",
    "1.",
    "255",
    "256",
    "0001",
    "4111 1111",
    "11111111",
    "😀",
]
# Handwritten, unlike the model's training examples. Braces mark the PII spans.
HAND_LABELLED = [
    "password={ab12-Cd34_ef56/Gh78+ij90}",
    'token = "{ghp_madeUp00madeUp11madeUp22madeUp33made}"',
    "Set DB_PASSWORD={Tr0ub4dor&3!x} in the file, and never send {Tr0ub4dor&3!x} by mail.",
    "Authorization: Bearer {eyJub3Q1.cmVhbDk.c2lnbmF0dXJl7w==}",
    "The secret is {sk_test_madeUp4Tests9}. Keep it safe.",
    '"apikey": "{0f0f-1a1a-2b2b-3c3c}", "retries": 3',
    "I saw Dr. {Brown}. The brown dog followed {Brown} home.",
    "{John Smith} met {Maria Garcia} in Lisbon, and {Garcia} paid.",
    "Dear Mrs. {Achterberg}, thank you for your letter. We told {Achterberg} senior too.",
    "The report was written by {Ngozi Adeyemi} and checked twice. Later {Adeyemi} left the company.",
    "Patient: {Tobias Lindgren}\nAdmitted on Monday. We moved {Lindgren} to Ward Seven.",
    "Thanks for the quick reply.\nRegards,\n{Wanjiru Kamau}",
    "Bonjour, je m'appelle {Aurélie Fontaine} et j'habite à Lyon.",
    "Gestern hat Frau {Oberhauser} angerufen.",
    "Deliver it to {48 Maple Avenue} before noon.",
    "The keynote was given by {Siobhan Okonkwo}.",
    "Dear Customer, your order is late. Every Customer gets a voucher from Customer Care.",
    "The key question is whether New York or San Francisco will host the World Cup.",
    "A token economy needs rules. Version 2.4.1 fixed the password reset-page.",
    "Commit 9fceb02d0ae5 renamed the Street View layer.",
]


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_entities(potentials, text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(potentials, [text])[0]
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        documents(
            spark, [(doc_id, make_random_text(doc_id, 80)) for doc_id in range(200)]
        )
    )


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_character_runs_take_linear_time():
    assert (
        find_pattern_spans(
            "a" * 300_000 + "@ +" + "9" * 300_000 + ".1.1.1 " + "7" * 300_000
        )
        == []
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    unary = np.array([[2.0], [-1.0], [0.5], [-1.5]])
    weight = 0.8
    graph = Graph(
        [np.arange(4)], np.array([0, 1, 2, 0]), np.array([1, 2, 3, 3]), np.zeros(4, int)
    )
    beliefs, _ = propagate_beliefs(graph, Potentials(unary, np.full((1, 1, 1), weight)))
    labels = np.array(list(product([0, 1], repeat=4)))
    mass = np.exp(
        labels @ unary[:, 0]
        + weight * (labels[:, graph.left] * labels[:, graph.right]).sum(axis=1)
    )
    assert 1 / (1 + np.exp(-beliefs[:, 0])) == pytest.approx(
        mass @ labels / mass.sum(), abs=0.01
    )


def test_multiclass_skip_chain_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    edges = [*[(n, n + 1, 0) for n in range(6)], (0, 4, 1), (2, 6, 1)]
    unary, weights = rng.uniform(-1, 2, (7, 2)), rng.uniform(-0.4, 0.8, (2, 2, 2))
    beliefs, _ = propagate_beliefs(
        Graph([np.arange(7)], *np.array(edges).T), Potentials(unary, weights)
    )
    labels = np.array(list(product(range(3), repeat=7)))
    unary, weights = np.pad(unary, [(0, 0), (1, 0)]), np.pad(
        weights, [(0, 0), (1, 0), (1, 0)]
    )
    pairwise_scores = sum(
        weights[kind, labels[:, left], labels[:, right]] for left, right, kind in edges
    )
    mass = np.exp(unary[np.arange(7), labels].sum(axis=1) + pairwise_scores)
    exact = np.array([mass @ (labels == label) for label in (1, 2)]).T / mass.sum()
    assert np.exp(beliefs) / (
        1 + np.exp(beliefs).sum(axis=1, keepdims=True)
    ) == pytest.approx(exact, abs=0.01)


def test_training_and_inference_converge_or_warn_at_max_iterations(caplog):
    examples = [inject_mentions("", seed) for seed in range(60)]
    potentials = fit_on_examples(examples).potentials
    assert not caplog.text
    fit_on_examples(examples, most_steps=3)
    propagate_beliefs(
        build_token_graph(["Dr. Okafor" + " and Okafor" * 99])[1],
        potentials,
        most_passes=2,
    )
    assert (
        "had not settled after 3 steps" in caplog.text
        and "still changing after 2 passes" in caplog.text
    )


def test_precision_and_recall_on_hand_labelled_texts(model):
    expected = Counter(
        (n, mention)
        for n, text in enumerate(HAND_LABELLED)
        for mention in re.findall("{(.*?)}", text)
    )
    texts = [re.sub("[{}]", "", text) for text in HAND_LABELLED]
    predicted = Counter(
        (n, mention)
        for n, text in enumerate(texts)
        for _, mention in extract_entities(model.potentials, text)
    )
    assert not predicted - expected
    # The model cannot detect a name that has neither a context cue nor a common given name.
    assert [mention for _, mention in expected - predicted] == ["Siobhan Okonkwo"]


def test_skip_edges_propagate_labels_to_distant_repeated_and_similar_mentions(model):
    text_without_cue = f"Okafor came first. {make_random_text(0, 5000)} Then OKAFOR wrote, and the Okafors left Berlin."
    text = f"{text_without_cue} We thank Dr. Okafor for it."
    assert extract_entities(model.potentials, text_without_cue) == []
    assert extract_entities(model.potentials, text) == [
        ("name", name) for name in ("Okafor", "OKAFOR", "Okafors", "Okafor")
    ]
    chain_only = model.potentials.links.copy()
    chain_only[[SAME_WORD, SIMILAR_WORD]] = 0
    assert extract_entities(model.potentials._replace(links=chain_only), text) == [
        ("name", "Okafor")
    ]


def test_texts_in_a_batch_are_labelled_independently(model):
    texts = [
        "Ask Dr.",
        "Lindqvist left.",
        "",
        "my name is Maria Lindqvist",
        "Lindqvist Street",
        "12",
    ]
    assert find_spans(model.potentials, texts) == [
        find_spans(model.potentials, [text])[0] for text in texts
    ]


def test_detects_held_out_mentions(model):
    examples = [
        inject_mentions(make_random_text(seed, 60), seed)
        for seed in range(10_000, 10_400)
    ]
    spans_per_text = find_spans(model.potentials, [text for text, _ in examples])
    expected = {
        (n, span)
        for n, (text, spans) in enumerate(examples)
        for span in spans
        if text[span.end] != "@"
    }
    predicted = {
        (n, span)
        for n, spans in enumerate(spans_per_text)
        for span in spans
        if span.kind in LEARNED_KINDS
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_redaction_handles_edge_cases(spark, model):
    long_text = make_random_text("long", 200_000)
    cases = {
        "😀 Write to jane.doerr@example.org, as Jane Doerr asks.": "😀 Write to [EMAIL], as [NAME] asks.",
        "Use password=k3yb0ardk3yb0ard7 at 221 Baker Street now.": "Use password=[SECRET] at [ADDRESS] now.",
        "Call +1 (202) 555-0100 or 10.0.0.1@example.org today.": "Call [PHONE] or [EMAIL] today.",
        'token = "ab4111111111111111cd0011ff"': 'token = "[SECRET][CARD][SECRET]"',
        f"{long_text} 4111 1111 1111 1111": f"{long_text} [CARD]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*cases, *cases]])
    )
    redacted_df = model.redact(docs)
    assert [row.text for row in redacted_df.collect()] == [
        *cases.values(),
        *cases.values(),
    ]
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    assert [len(row.spans) for row in model.find(docs).collect()] == [
        2,
        2,
        3,
        3,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ] * 2


def test_job_reports_all_pattern_matches_and_ignores_plain_prose(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    rows = find_personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans


def test_empty_input_returns_no_rows(spark):
    assert (
        fit_pii_model(documents(spark, [])).find(documents(spark, [])).collect() == []
    )
