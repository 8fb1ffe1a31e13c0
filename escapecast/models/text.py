"""Predict conversion probability from a defect's text using bag-of-words logistic regression.

The ``tokens`` column holds either a token array or the string from ``unsplit_tokens``. Both produce the same models.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.functions.text import (
    CODE_MARKERS,
    NOISE_WORDS,
    SEQUENCE_LENGTH,
    MIN_STEM_LENGTH,
    STEMMING_STEPS,
    STOP_WORDS,
    EXTRA_WORD_CHARS,
    combine_text,
    tokenize,
)
from escapecast.models.applying import compute_partial_summaries, sigmoid
from escapecast.models.cross_fitting import Copy, training_variant_ids
from escapecast.models.learners import Convergence, Regression, SparseRows
from escapecast.operators.vocabulary import merge_word_counts, count_words, rank_terms

PENALTY = 0.01

_SEPARATOR_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in ascii_letters + EXTRA_WORD_CHARS
)
_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))


@dataclass(frozen=True)
class Vocabulary:
    """Stemmed terms, indexed from 1. Only a record's last ``last_tokens`` tokens are encoded, or all if ``None``."""

    terms: tuple[str, ...]
    last_tokens: int | None

    @property
    def width(self) -> int:
        """The vocabulary size, including index 0 for out-of-vocabulary stems."""
        return len(self.terms) + 1

    def look_up(
        self, inputs: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, position from the row's end and term index of each token within the token limit."""
        tokens = inputs.field("tokens")
        tokens = tokens if pa.types.is_nested(tokens.type) else tokenize_batch(tokens)
        lengths = tokens.value_lengths().to_numpy()
        row_indexes = np.repeat(np.arange(len(lengths)), lengths)
        positions_from_end = lengths.cumsum()[row_indexes] - np.arange(len(row_indexes))
        encoded = tokens.flatten().dictionary_encode()
        stems = stem_batch(encoded.dictionary)
        term_indexes = (
            pc.index_in(stems, pa.array(self.terms, stems.type))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        within_limit = (
            slice(None)
            if self.last_tokens is None
            else positions_from_end <= self.last_tokens
        )
        return (
            row_indexes[within_limit],
            positions_from_end[within_limit],
            term_indexes[encoded.indices.to_numpy()[within_limit]],
        )

    def encode(self, inputs: pa.StructArray) -> SparseRows:
        """Encode each row as a binary bag-of-words vector, ignoring out-of-vocabulary terms."""
        row_indexes, _, term_indexes = self.look_up(inputs)
        # The indexes are already ordered by row, so deduplicating by sorting is much faster than by hashing.
        flat_indexes = np.sort(
            (row_indexes * self.width + term_indexes)[term_indexes > 0]
        )
        unique_indexes = flat_indexes[np.diff(flat_indexes, prepend=0) > 0]
        return SparseRows(
            len(inputs),
            unique_indexes // self.width,
            unique_indexes % self.width,
            np.ones(len(unique_indexes)),
        )


@dataclass(frozen=True, eq=False)
class TextModel:
    """Per-term weights and the vocabulary they were fitted on."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def probabilities(self, inputs: pa.StructArray) -> np.ndarray:
        """Predict each row's conversion probability from its ``tokens``."""
        return sigmoid(self.vocabulary.encode(inputs).dot(self.weights))


def with_tokens(df: DataFrame) -> DataFrame:
    """Tokenize the combined text fields into a ``tokens`` column."""
    return df.withColumn("tokens", tokenize(combine_text()))


def tokenize_batch(texts: pa.Array) -> pa.ListArray:
    """Tokenize a batch of ``unsplit_tokens`` in a task. Tokens are dictionary-encoded, so each word is checked once."""
    validity, offsets, characters = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(characters.to_pybytes().translate(_TO_SPACES)),
    ]
    words = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    encoded = words.flatten().dictionary_encode()
    distinct_words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    exclusion_masks = [
        pc.less(pc.utf8_length(distinct_words), pa.scalar(2, "int32")),
        pc.ascii_is_decimal(distinct_words),
        pc.is_in(
            distinct_words, pa.array(NOISE_WORDS + STOP_WORDS, distinct_words.type)
        ),
        *[pc.match_substring(distinct_words, marker) for marker in CODE_MARKERS],
    ]
    is_valid = ~np.any(
        [mask.to_numpy(zero_copy_only=False) for mask in exclusion_masks], axis=0
    )
    valid_positions = np.flatnonzero(is_valid.take(codes))
    list_offsets = np.searchsorted(valid_positions, words.offsets.to_numpy()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.DictionaryArray.from_arrays(codes[valid_positions], distinct_words),
    )


def stem_batch(tokens: pa.Array) -> pa.Array:
    """Apply light stemming to a batch's distinct tokens in a task."""
    for step in STEMMING_STEPS:
        step_input = tokens
        lengths = pc.utf8_length(tokens)
        for suffix, replacement in reversed(step.items()):
            long_enough = pc.greater_equal(
                lengths,
                pa.scalar(MIN_STEM_LENGTH + len(suffix) - len(replacement), "int32"),
            )
            matches = pc.and_(pc.ends_with(step_input, suffix), long_enough).fill_null(
                False
            )
            stems = pc.binary_replace_slice(
                step_input.filter(matches), -len(suffix), step_input.nbytes, replacement
            )
            tokens = (
                pc.replace_with_mask(tokens, matches, stems) if len(stems) else tokens
            )
    return tokens


def learn_vocabularies(
    train: DataFrame, cluster_ids: Iterable[int], last_tokens: int | None
) -> dict[int, Vocabulary]:
    """Build each cluster's vocabulary from the most frequent stems in all its ``tokens``, up to a fixed size."""
    clusters = dict.fromkeys(cluster_ids)
    tokens = F.col("tokens")
    group_cols = ["cluster_id"]
    if dict(train.dtypes)["tokens"] == "string":
        partial_counts_df = compute_partial_summaries(
            train,
            clusters,
            _count_batch,
            [tokens],
            "token string, occurrences long",
            F.col(*group_cols),
        )
        counts_df = merge_word_counts(
            partial_counts_df.withColumnRenamed("key", *group_cols), group_cols
        )
    else:
        counts_df = count_words(train, tokens, group_cols)
    ranked_terms = rank_terms(counts_df, group_cols).toArrow().sort_by("idx")
    return {
        key: Vocabulary(
            tuple(
                ranked_terms.filter(pc.field("cluster_id") == key)["term"].to_pylist()
            ),
            last_tokens,
        )
        for key in clusters
    }


def logistic_regression(
    penalty: float, convergence: Convergence = Convergence()
) -> Regression:
    """Create the logistic regression estimator used by both linear text models."""
    return Regression(
        partial(LogisticRegression, family="binomial"),
        penalty,
        averaged=True,
        convergence=convergence,
    )


def fit_text_classifiers(
    train: DataFrame,
    copies: Mapping[Copy, int],
    last_tokens: int | None = SEQUENCE_LENGTH,
    convergence: Convergence = Convergence(),
) -> dict[Copy, TextModel]:
    """Learn vocabularies and weights from records with ``cluster_id``, ``record_id``, ``label`` and ``tokens``."""
    vocabularies = learn_vocabularies(
        train, [variant.cluster_id for variant in copies], last_tokens
    )
    encoders = {variant.number: vocabularies[variant.cluster_id] for variant in copies}
    row_counts = {variant.number: count for variant, count in copies.items()}
    regression = logistic_regression(PENALTY, convergence)
    weights = regression.fit_shared(
        train, training_variant_ids(copies), [F.col("tokens")], encoders, row_counts
    )
    return {
        variant: TextModel(vocabularies[variant.cluster_id], weights[variant.number])
        for variant in copies
    }


def _count_batch(_: None, inputs: pa.StructArray) -> pa.RecordBatch:
    tokens = tokenize_batch(inputs.field("tokens")).flatten()
    counts = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
    return pa.record_batch({"token": tokens.dictionary, "occurrences": counts}).filter(
        counts > 0
    )
