"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

Each language is modelled by a suffix automaton built from a sample of labelled text. An input text is split
greedily into the longest phrases that occur in the sample. Longer samples produce more chance matches, so each
phrase costs the bits needed to encode an offset into the sample. The language with the lowest total is predicted.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.llm.batches import map_texts
from escapecast.llm.corpus import wrap_rows, spread, unwrap_rows
from escapecast.llm.suffix_automaton import (
    PADDING,
    SuffixAutomaton,
    build_automaton,
    cross_parse,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Each text is parsed in full, in vectorized lanes of this many bytes. Phrases can span lane boundaries.
_LANE_BYTES = 512
_PREDICTION_TYPE = "struct<lang_pred: string, score: double>"
_LENGTH_BITS, _UNKNOWN_BYTE_BITS = 3, 8
_PIECE_CHARS, _BYTES_PER_TURN = 2048, 128
# Non-letter ASCII characters say little about the language, so they are treated as word separators.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one suffix automaton per trained language."""

    automata: Mapping[str, SuffixAutomaton]

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, using only the full text of each row.

        The score is the predicted language's posterior probability, derived from the code lengths; ties resolve
        to the first language in order. Texts that are null or contain no letters get ``und`` with score 0, as do
        all texts if the model has no languages. Rows are scored independently, so duplicates and null ids have
        no effect.
        """
        prediction = map_texts(
            text_col, partial(_predict_languages, self.automata), _PREDICTION_TYPE
        )
        predicted_rows = wrap_rows(spread(docs), guess=prediction)
        return unwrap_rows(
            predicted_rows,
            lang_pred=F.col("guess.lang_pred"),
            score=F.col("guess.score"),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    specimen_bytes: int = 2**15,
    max_total_bytes: int = 2**20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled texts that contain at least one letter, ignoring other rows and columns.

    The training sample is capped at ``specimen_bytes`` per language and ``max_total_bytes`` overall.
    Chunks are sampled by hash from all texts, so duplicates count once, row order does not matter,
    and a single long text can fill the sample. Texts shorter than 128 bytes leave it underfilled.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    valid_docs = labelled_docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).dropna()
    language_count = labelled_docs.select(lang_col).dropna().distinct().count()
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"{language_count} different labels are too many to be languages"
        )
    specimen_bytes = min(specimen_bytes, max_total_bytes // max(language_count, 1))

    chunk_array = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
    chunks = valid_docs.withColumn("draw", F.xxhash64("text")).select(
        "lang", "draw", F.posexplode(chunk_array).alias("n", "text")
    )
    bucket_count = F.lit(math.ceil(specimen_bytes / _BYTES_PER_TURN))
    bucket = F.pmod(F.pmod("draw", bucket_count) + F.col("n"), bucket_count).alias(
        "cell"
    )
    sort_key = F.struct(~F.col("text").rlike(r"\p{L}"), F.xxhash64("draw", "n"))
    sample = chunks.groupBy("lang", bucket).agg(
        F.min_by("text", sort_key).alias("text")
    )
    sample = sample.filter(F.col("text").rlike(r"\p{L}")).toArrow().sort_by("cell")

    automata = {}
    for language in sorted(set(sample["lang"].to_pylist())):
        texts = _normalize(sample.filter(pc.field("lang") == language)["text"])
        automata[language] = build_automaton(_interleave(texts)[:specimen_bytes])
    return LanguageModel(automata)


def _predict_languages(
    automata: Mapping[str, SuffixAutomaton], texts: pa.Array
) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if automata and has_letters.any():
        bits = _code_lengths(automata.values(), _normalize(texts.filter(has_letters)))
        predictions[has_letters] = np.array(list(automata), object)[bits.argmin(axis=0)]
        scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _code_lengths(
    automata: Iterable[SuffixAutomaton], texts: Sequence[bytes]
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per language and one column per text."""
    lane_counts = [math.ceil(len(text) / _LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * _LANE_BYTES, bytes([PADDING]))
        for text, n in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    text_indices = np.repeat(np.arange(len(texts)), lane_counts)
    lengths = []
    for automaton in automata:
        phrase_counts, unknown_counts = cross_parse(
            automaton, lanes, np.diff(text_indices, prepend=-1) == 0
        )
        bits = (
            phrase_counts * (math.log2(automaton.length) + _LENGTH_BITS)
            + unknown_counts * _UNKNOWN_BYTE_BITS
        )
        lengths.append(np.bincount(text_indices, bits))
    return np.array(lengths)


def _normalize(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to lowercase UTF-8 words, separated and surrounded by single spaces."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
        for text in lowercased
    ]


def _interleave(texts: Sequence[bytes]) -> bytes:
    """Interleave chunks round-robin so that the start of the result samples every text."""
    chunks = [
        [text[i : i + _BYTES_PER_TURN] for i in range(0, len(text), _BYTES_PER_TURN)]
        for text in texts
    ]
    return b"".join(chain.from_iterable(zip_longest(*chunks, fillvalue=b"")))
