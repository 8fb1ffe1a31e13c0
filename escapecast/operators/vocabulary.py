"""Corpus term counts, and encoding of tokens as vocabulary indexes."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.functions.text import (
    SEQUENCE_LENGTH,
    is_valid_token,
    last_items,
    pad_sequence,
    expand_stem,
    split_words,
    stem,
)
from escapecast.operators.joins import lookup_join
from escapecast.operators.ranking import top_k
from escapecast.operators.sizing import fits_broadcast
from escapecast.workspace import materialize

VOCABULARY_SIZE = 5000

Stemmer = Callable[[Column], Column]


def count_tokens(
    df: DataFrame, text: Column, by: Sequence[str] = (), stemmer: Stemmer = stem
) -> DataFrame:
    """Return each group's distinct tokens with their ``stem`` and ``occurrences``."""
    return count_words(df, split_words(text), by, stemmer)


def count_words(
    df: DataFrame, words: Column, by: Sequence[str] = (), stemmer: Stemmer = stem
) -> DataFrame:
    """Compute ``count_tokens`` for pre-tokenized text. Each distinct token is stemmed only once per group."""
    return merge_word_counts(
        df.select(*by, F.explode(words).alias("token"), F.lit(1).alias("occurrences")),
        by,
        stemmer,
    )


def merge_word_counts(
    partial_counts: DataFrame, by: Sequence[str] = (), stemmer: Stemmer = stem
) -> DataFrame:
    """Sum partial ``occurrences`` per ``token`` to produce the same output as ``count_tokens``."""
    total = F.coalesce(F.sum("occurrences"), F.lit(0)).alias("occurrences")
    counts = (
        partial_counts.filter(is_valid_token(F.col("token")))
        .groupBy(*by, "token")
        .agg(total)
    )
    return counts.select(
        *by, "token", stemmer(F.col("token")).alias("stem"), "occurrences"
    )


def rank_terms(
    token_counts: DataFrame, by: Sequence[str] = (), size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each group's ``size`` most frequent stems as ``term, idx, freq``. Index 0 is reserved for unknown terms."""
    terms = token_counts.groupBy(*by, F.col("stem").alias("term")).agg(
        F.sum("occurrences").alias("freq")
    )
    return top_k(terms, by, [F.desc("freq"), "term"], size, "idx").select(
        *by, "term", "idx", "freq"
    )


def encode_tokens(
    df: DataFrame,
    vocabularies: DataFrame,
    group: str,
    length: int = SEQUENCE_LENGTH,
    stemmer: Stemmer = stem,
) -> DataFrame:
    """Replace ``tokens`` with ``sequence``: the left-padded vocabulary indexes of the last ``length`` stems.

    Each row uses the vocabulary of its ``group``, an integer column. Out-of-vocabulary stems are encoded
    as 0 and keep their position. To avoid stemming every occurrence, each term is expanded to its word forms.
    These are derived from the term for the default light stemmer, and from the input's distinct tokens otherwise.
    If the word forms fit the broadcast threshold, they are looked up without a shuffle.
    Otherwise they are joined, which requires the remaining columns to uniquely identify each row.
    """
    truncated = df.withColumn("terms", last_items(F.col("tokens"), length)).drop(
        "tokens"
    )
    entries = vocabularies.select(group, F.col("term").alias("stem"), "idx")
    if stemmer is stem:
        expanded = entries.withColumn("term", F.explode(expand_stem(F.col("stem"))))
        expanded = expanded.filter(stem(F.col("term")) == F.col("stem"))
    else:
        distinct_terms = (
            truncated.select(group, F.explode_outer("terms").alias("term"))
            .distinct()
            .dropna()
        )
        expanded = materialize(
            distinct_terms.withColumn("stem", stemmer(F.col("term")))
        ).join(entries, [group, "stem"])
    word_forms = materialize(expanded.select(group, "idx", "term"))
    indexed = (_look_up_terms if fits_broadcast(word_forms) else _join_terms)(
        truncated, word_forms, group
    )
    return indexed.withColumn("sequence", pad_sequence(F.col("sequence"), length))


def _look_up_terms(texts: DataFrame, entries: DataFrame, group: str) -> DataFrame:
    broadcast_entries = texts.sparkSession.sparkContext.broadcast(entries.toArrow())

    @F.arrow_udf("array<int>")
    def look_up_indexes(group_ids: pa.Array, term_lists: pa.Array) -> pa.Array:
        terms = term_lists.flatten()
        lengths = term_lists.value_lengths().to_numpy()
        term_group_ids = np.repeat(group_ids.to_numpy(), lengths)
        indexes = np.zeros(len(terms), dtype=np.int32)
        for group_id in group_ids.unique().to_pylist():
            vocabulary = broadcast_entries.value.filter(pc.field(group) == group_id)
            group_mask = term_group_ids == group_id
            positions = pc.index_in(
                terms.filter(group_mask), vocabulary["term"].combine_chunks()
            )
            indexes[group_mask] = (
                vocabulary["idx"].take(positions).fill_null(0).to_numpy()
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), indexes
        )

    return texts.withColumn("sequence", look_up_indexes(group, "terms")).drop("terms")


def _join_terms(texts: DataFrame, entries: DataFrame, group: str) -> DataFrame:
    key_cols = texts.drop("terms").columns
    exploded = texts.select(
        *key_cols, F.posexplode_outer("terms").alias("place", "term")
    )
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("idx", F.lit(0)).alias("idx")))
    )
    return (
        lookup_join(exploded, entries, [group, "term"], "left")
        .groupBy(*key_cols)
        .agg(sorted_terms["idx"].alias("sequence"))
    )
