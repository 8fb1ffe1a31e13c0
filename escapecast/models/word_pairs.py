"""Predict a defect's conversion probability from IDF-weighted unigrams and bigrams of its stemmed tokens.

Bigrams capture word order even in clusters far too small to train a neural network. A term that occurs in ``d`` of a
cluster's ``N`` records has weight ln((N + 1) / (d + 1)); out-of-vocabulary terms are ignored. The vocabulary grows with
the corpus, so the weights are stored in a table and joined. The regression uses feature hashing and has a fixed size.
"""

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escapecast.functions.text import SEQUENCE_LENGTH, last_items
from escapecast.models.applying import sigmoid
from escapecast.models.cross_fitting import Copy, explode_by_variant
from escapecast.models.learners import SparseRows
from escapecast.models.text import logistic_regression, stem_batch
from escapecast.operators.relational import lookup_by_key
from escapecast.workspace import materialize, new_scratch_path

PENALTY = 0.02
TERMS_COLUMN = "_terms"
TERM_WEIGHT_SCHEMA = "owner long, term string, records long, weight double"
# Approximate number of records per term lookup batch.
RECORDS_PER_LOOKUP = 2**13

# Most bigrams occur only once, so they are downweighted relative to unigrams.
_PAIR_SCALE = 0.5
_LOOKUPS_PER_TASK = 2
_TERMS_SCHEMA = f"{TERMS_COLUMN} array<struct<place: int, hash: long, is_pair: boolean, weight: double>>"


@dataclass(frozen=True)
class TermWeights:
    """A cluster's IDF table, stored in ``folder``. Rows carry an ``owner`` ID so that tables can share a scan."""

    folder: str
    owner: int


@dataclass(frozen=True)
class HashedTerms:
    """A feature-hashing encoder with ``slots`` buckets each for unigrams and bigrams. Bucket weights are log-scaled."""

    slots: int = 2**15

    @property
    def width(self) -> int:
        """The feature vector size: unigram slots, bigram slots and the intercept."""
        return 2 * self.slots + 1

    def encode(self, inputs: pa.StructArray) -> SparseRows:
        """Sum each row's term weights per slot, including repeated terms, and log-scale the totals."""
        lists = inputs.field(TERMS_COLUMN)
        terms = lists.flatten()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        hashes, is_bigram, weights = (
            terms.field(name).to_numpy(False) for name in ("hash", "is_pair", "weight")
        )
        cells, inverse = np.unique(
            rows * self.width + 1 + hashes % self.slots + is_bigram * self.slots,
            return_inverse=True,
        )
        slots = cells % self.width
        totals = np.log1p(np.bincount(inverse, weights, len(cells)))
        return SparseRows(
            len(lists),
            cells // self.width,
            slots,
            totals * np.where(slots > self.slots, _PAIR_SCALE, 1),
        )


@dataclass(frozen=True, eq=False)
class WordPairModel:
    """A logistic regression model and the IDF weights it was trained with."""

    term_weights: TermWeights
    encoder: HashedTerms
    weights: np.ndarray

    def probabilities(self, inputs: pa.StructArray) -> np.ndarray:
        """Predict each row's conversion probability from its weighted terms."""
        return sigmoid(self.encoder.encode(inputs).dot(self.weights))


def words_and_pairs(tokens: Column) -> Column:
    """Return the stemmed unigrams and space-joined bigrams of the trailing tokens."""
    return F.arrow_udf(_list_terms, "array<string>")(last_items(tokens))


def learn_term_weights(corpus: DataFrame) -> dict[int, TermWeights]:
    """Compute per-cluster document frequencies and IDF weights from the ``tokens`` column and write them to Parquet."""
    cluster_sizes = dict(corpus.groupBy("cluster_id").count().collect())
    base_owner_id = uuid.uuid4().int % 2**62
    # Add the empty term to every record so that a cluster with no tokens still gets a table.
    terms = F.array_union(words_and_pairs(F.col("tokens")), F.array(F.lit("")))
    doc_freq_df = (
        corpus.select("cluster_id", F.explode(terms).alias("term"))
        .groupBy("cluster_id", "term")
        .count()
    )
    idf = F.log(
        (lookup_by_key(F.col("cluster_id"), cluster_sizes, "long") + 1)
        / (F.col("count") + 1)
    )
    idf_df = doc_freq_df.withColumns(
        {"owner": F.col("cluster_id").cast("long") + base_owner_id, "weight": idf}
    )
    path = new_scratch_path(corpus.sparkSession, "term-weights")
    idf_df.withColumnRenamed("count", "records").write.partitionBy(
        "cluster_id"
    ).parquet(path)
    return {
        key: TermWeights(f"{path}/cluster_id={key}", base_owner_id + key)
        for key in cluster_sizes
    }


def with_weighted_terms(
    df: DataFrame, tables: Mapping[int, TermWeights], key: Column, tokens: Column
) -> DataFrame:
    """Add ``TERMS_COLUMN``: the ``hash``, ``is_pair`` and ``weight`` of each term found in the table for ``key``.

    A record's terms are never shuffled individually. Records are hashed into batches of bounded size, and each batch
    deduplicates its terms before the join, so even a term that occurs in every record does not become a hot key.
    """
    spark = df.sparkSession
    paths = sorted({table.folder for table in tables.values()})
    idf_df = (
        spark.read.schema(TERM_WEIGHT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    owner = lookup_by_key(
        key, {table_key: table.owner for table_key, table in tables.items()}, "long"
    )
    lookup_columns = {
        "_owner": owner,
        "_tokens": F.when(F.isnotnull(owner), last_items(tokens)),
    }
    staged_df = materialize(
        df.withColumns({**lookup_columns, "_draw": F.monotonically_increasing_id()})
    )
    schema = StructType([*df.schema, *StructType.fromDDL(_TERMS_SCHEMA)]).toNullable()
    empty_terms = F.array().cast(schema[TERMS_COLUMN].dataType).alias(TERMS_COLUMN)
    unmatched_df = staged_df.filter(F.isnull("_owner")).select(*df.columns, empty_terms)
    matched_df = staged_df.dropna(subset="_owner")
    batch_counts = {
        owner_id: math.ceil(count / RECORDS_PER_LOOKUP)
        for owner_id, count in matched_df.groupBy("_owner").count().collect()
    }
    if not batch_counts:
        return unmatched_df

    batch_keys = ["_owner", "_lot"]
    columns = df.columns
    num_batches = sum(batch_counts.values())
    num_partitions = max(
        math.ceil(num_batches / _LOOKUPS_PER_TASK),
        min(num_batches, spark.sparkContext.defaultParallelism),
    )
    batched_df = matched_df.withColumn(
        "_lot",
        F.pmod(
            F.xxhash64("_draw"), lookup_by_key(F.col("_owner"), batch_counts, "long")
        ),
    )
    grouped_tokens = (
        batched_df.select(*batch_keys, "_tokens")
        .repartition(num_partitions, *batch_keys)
        .groupBy(*batch_keys)
    )
    distinct_terms_df = grouped_tokens.applyInArrow(
        _distinct_terms, "owner long, lot long, term string"
    )
    known_terms_df = distinct_terms_df.repartition(
        num_partitions, "owner", "term"
    ).join(idf_df, ["owner", "term"])
    weights_df = known_terms_df.select("owner", "lot", "term", "weight").repartition(
        num_partitions, "owner", "lot"
    )
    grouped_weights = weights_df.withColumn("hash", F.xxhash64("term")).groupBy(
        "owner", "lot"
    )

    def add_terms(records: pa.Table, found: pa.Table) -> pa.Table:
        return records.select(columns).append_column(
            TERMS_COLUMN, _weighted_terms(records["_tokens"], found)
        )

    return (
        batched_df.repartition(num_partitions, *batch_keys)
        .groupBy(*batch_keys)
        .cogroup(grouped_weights)
        .applyInArrow(add_terms, schema)
        .union(unmatched_df)
    )


def fit_word_pair_classifiers(
    train: DataFrame,
    copies: Mapping[Copy, int],
    last_tokens: int | None = SEQUENCE_LENGTH,
    corpus: DataFrame | None = None,
) -> dict[Copy, WordPairModel]:
    """Fit every model variant on the ``tokens`` column. IDF weights come from ``corpus`` if given, else ``train``."""
    if last_tokens != SEQUENCE_LENGTH:
        raise ValueError(f"word pairs are taken from the last {SEQUENCE_LENGTH} tokens")
    tables = learn_term_weights(train if corpus is None else corpus)
    encoder = HashedTerms()
    variants_df = explode_by_variant(
        with_weighted_terms(train, tables, F.col("cluster_id"), F.col("tokens")), copies
    )
    counts = {variant.number: count for variant, count in copies.items()}
    weights = logistic_regression(PENALTY).fit(
        variants_df, [F.col(TERMS_COLUMN)], dict.fromkeys(counts, encoder), counts
    )
    return {
        variant: WordPairModel(
            tables[variant.cluster_id], encoder, weights[variant.number]
        )
        for variant in copies
    }


def _list_terms(lists: pa.Array) -> pa.Array:
    encoded = lists.flatten().dictionary_encode()
    stems = stem_batch(encoded.dictionary).take(encoded.indices)
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    starts = np.flatnonzero(rows[:-1] == rows[1:])
    bigrams = pc.binary_join_element_wise(
        stems.take(starts), stems.take(starts + 1), pa.scalar(" ", stems.type)
    )
    term_rows = np.append(rows, rows[starts])
    order = np.argsort(term_rows, kind="stable")
    offsets = np.searchsorted(term_rows[order], np.arange(len(lists) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([stems, bigrams]).take(order)
    )


def _distinct_terms(lot: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
    terms = _list_terms(records["_tokens"].combine_chunks()).flatten().unique()
    return pa.table(
        [*[pa.repeat(key_part, len(terms)) for key_part in lot], terms],
        ["owner", "lot", "term"],
    )


def _weighted_terms(tokens: pa.ChunkedArray, found: pa.Table) -> pa.Array:
    """Look up each record's terms in ``found``, preserving their order and dropping unmatched terms."""
    lists = _list_terms(tokens.combine_chunks())
    matches = (
        pc.index_in(lists.flatten(), found["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    matched_indices = np.flatnonzero(matches >= 0)
    input_offsets = lists.offsets.to_numpy()
    offsets = np.searchsorted(matched_indices, input_offsets).astype(np.int32)
    columns = {
        "hash": found["hash"],
        "is_pair": pc.match_substring(found["term"], " "),
        "weight": found["weight"],
    }
    positions = (
        matched_indices - np.repeat(input_offsets[:-1], np.diff(offsets))
    ).astype(np.int32)
    fields = [
        positions,
        *[
            column.combine_chunks().take(matches[matched_indices])
            for column in columns.values()
        ],
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["place", *columns])
    )
