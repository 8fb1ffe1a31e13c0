"""Detect and redact PII using regex patterns and a skip-chain conditional random field (CRF).

Patterns detect fixed-format PII. The CRF adds names, street addresses and secrets. It links repeated and similar
tokens within a document, so one mention with a context cue ("Dr. Okafor") also labels the mentions without one.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.llm.batches import map_texts
from escapecast.llm.corpus import spread
from escapecast.llm.pii_examples import inject_mentions
from escapecast.llm.pii_patterns import Span, find_pattern_spans
from escapecast.llm.skip_chain import (
    MOST_STEPS,
    Potentials,
    fit_potentials,
    predict_labels,
)
from escapecast.llm.token_graph import (
    FEATURE_COUNT,
    LINK_KINDS,
    SAME_WORD,
    SIMILAR_WORD,
    build_token_graph,
)

LEARNED_KINDS = ("name", "address", "secret")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SLICE_BYTES = 2**18
# Prior log odds that a token is not PII. Also scales the prior that mentions of the same word share a label.
_PRIOR_LOG_ODDS = 10.0
# A secret extends right to the next whitespace, quote, bracket or list separator, and left to one of those, = or :.
_SECRET_DELIMITERS = r"""\s"'`“”‘’«»<>()\[\]{},;"""
_SECRET_TAIL = re.compile(f"[^{_SECRET_DELIMITERS}]*")
_SECRET_HEAD = re.compile(f"[^{_SECRET_DELIMITERS}=:]*")


@dataclass(frozen=True)
class PiiModel:
    """A PII detector backed by fitted CRF potentials."""

    potentials: Potentials

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``spans``, an array of ``kind, start, end`` with offsets in code points.

        Spans are sorted by start and then by kind. All pattern matches are included, and predicted spans are
        trimmed so they do not overlap them. Secrets are captured in full, including internal punctuation.
        Null and empty texts have no spans. Each text is labelled independently and without truncation, so ids,
        duplicate rows and other columns have no effect. Empty input produces empty output.
        """
        spans = map_texts(
            text_col,
            partial(_find_spans_batch, self.potentials),
            _SPANS_TYPE,
            _SLICE_BYTES,
        )
        return spread(docs).withColumn("spans", spans)

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the spans from ``find`` with placeholders such as ``[EMAIL]``. Nulls and other data are unchanged."""
        masked = map_texts(
            text_col, partial(_mask_batch, self.potentials), "string", _SLICE_BYTES
        )
        return spread(docs).withColumn(text_col, F.when(F.isnotnull(text_col), masked))


def fit_pii_model(
    docs: DataFrame,
    num_examples: int = 600,
    passage_chars: int = 200,
    most_steps: int = MOST_STEPS,
    text_col: str = "text",
) -> PiiModel:
    """Fit a model on an unlabelled corpus by injecting synthetic mentions into sampled passages.

    At most ``num_examples`` passages of ``passage_chars`` characters are sampled by hash, so the result is
    independent of row order. Synthetic passages fill the gaps if the corpus is small or empty.
    """
    text_hash = F.xxhash64(text_col)
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length(text_col) - passage_chars + 1, F.lit(1))
    ).cast("int")
    candidates = docs.select(
        text_hash.alias("draw"),
        F.substring(text_col, start, passage_chars).alias("passage"),
    ).dropna()
    buckets = candidates.groupBy(F.pmod("draw", F.lit(num_examples))).agg(
        F.min_by("passage", "draw")
    )
    passages = dict(buckets.collect())
    return fit_on_examples(
        [
            inject_mentions(passages.get(bucket, ""), bucket)
            for bucket in range(num_examples)
        ],
        most_steps,
    )


def fit_on_examples(
    examples: Sequence[tuple[str, Iterable[Span]]], most_steps: int = MOST_STEPS
) -> PiiModel:
    """Fit a model on texts annotated with spans of the ``LEARNED_KINDS``, such as a hand-labelled sample."""
    tokens, graph = build_token_graph([text for text, _ in examples])
    labels = np.zeros(len(tokens.text), int)
    for i, (_, spans) in enumerate(examples):
        doc_slice = slice(*np.searchsorted(tokens.text, [i, i + 1]))
        for kind, start, end in spans:
            labels[doc_slice][
                (tokens.start[doc_slice] >= start) & (tokens.end[doc_slice] <= end)
            ] = (LEARNED_KINDS.index(kind) + 1)
    num_kinds = len(LEARNED_KINDS)
    feature_priors = np.full(
        (FEATURE_COUNT, num_kinds), -_PRIOR_LOG_ODDS / len(graph.features), np.float32
    )
    link_priors = np.zeros((len(LINK_KINDS), num_kinds, num_kinds), np.float32)
    link_priors[[SAME_WORD, SIMILAR_WORD]] = 2 * _PRIOR_LOG_ODDS * np.eye(num_kinds)
    return PiiModel(
        fit_potentials(
            graph, labels, Potentials(feature_priors, link_priors), most_steps
        )
    )


def find_spans(potentials: Potentials, texts: Sequence[str]) -> list[list[Span]]:
    """Return the PII spans of each text in a small batch. Runs locally within a task."""
    tokens, graph = build_token_graph(texts)
    labels = predict_labels(graph, potentials)
    is_continuation = tokens.joins_previous & (labels == np.roll(labels, 1))
    first_tokens = np.flatnonzero((labels > 0) & ~is_continuation)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
    predicted = [[] for _ in texts]
    for first, last in zip(first_tokens, last_tokens):
        kind = LEARNED_KINDS[labels[first] - 1]
        predicted[tokens.text[first]].append(
            Span(kind, int(tokens.start[first]), int(tokens.end[last]))
        )
    return [
        _merge_spans(text, find_pattern_spans(text), spans)
        for text, spans in zip(texts, predicted)
    ]


def _find_spans_batch(potentials: Potentials, texts: pa.Array) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(find_spans(potentials, texts.to_pylist()), pa.list_(span_type))


def _mask_batch(potentials: Potentials, texts: pa.Array) -> pa.Array:
    text_list = texts.to_pylist()
    return pa.array(
        map(_mask_spans, text_list, find_spans(potentials, text_list)), pa.string()
    )


def _merge_spans(
    text: str, pattern_spans: list[Span], predicted: list[Span]
) -> list[Span]:
    """Merge spans, trimming predicted ones by priority: pattern matches, then expanded secrets, then the rest."""
    spans = list(pattern_spans)
    uncovered = np.ones(len(text) if predicted else 0, bool)
    for span in pattern_spans:
        uncovered[span.start : span.end] = False
    for kind, start, end in [
        *_expand_secret_spans(text, predicted),
        *(span for span in predicted if span.kind != "secret"),
    ]:
        boundaries = (
            np.flatnonzero(np.diff(uncovered[start:end], prepend=False, append=False))
            + start
        )
        spans += [
            Span(kind, *interval) for interval in boundaries.reshape(-1, 2).tolist()
        ]
        uncovered[start:end] = False
    return sorted(spans, key=attrgetter("start"))


def _expand_secret_spans(text: str, predicted: list[Span]) -> Iterator[Span]:
    cursor = 0
    for kind, start, end in predicted:
        if kind == "secret" and end > cursor:
            start = (
                max(start, cursor) - _SECRET_HEAD.match(text[cursor:start][::-1]).end()
            )
            cursor = end + len(_SECRET_TAIL.match(text, end)[0].rstrip(".:"))
            yield Span(kind, start, cursor)


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans share the placeholder of the first."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
