"""Near-duplicate vector search with a pivot-permutation index (Chavez, Figueroa and Navarro 2008; Tellez et al. 2013).

A vector's signature is the ordered list of its nearest pivots, and it is indexed in the posting lists of the first few.
Two vectors in a posting list form a candidate pair if their signatures share enough pivots, and candidates are verified
by cosine similarity. Long lists are split into blocks that are compared pairwise, which bounds task size without
losing candidates. Each task returns edge counts and a spanning forest instead of the matching pairs.

A vector is shuffled once per block of its list, and lists grow with the data once the pivot sample reaches its cap.
Candidates must also share a second nearby pivot, so an oversized list is split into one sublist per second pivot
whenever that shuffles fewer vectors. Splitting does not change the resulting edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.llm.corpus import select_as, spread
from escapecast.llm.groups import (
    collapse_duplicates,
    find_duplicate_groups,
    find_local_roots,
    with_component,
)
from escapecast.operators.joins import lookup_join
from escapecast.workspace import materialize

_POSTING_LIST_KEYS = ["label", "width", "pivot"]
_SUBLIST_KEYS = [*_POSTING_LIST_KEYS, "second"]
# Sentinel for the second pivot of a posting list that is not split.
_UNSPLIT_LIST = -1
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for indexing vectors and retrieving candidates.

    A signature holds the ``described_by`` nearest pivots, and the vector is indexed under the first ``listed_under``.
    Candidates share at least ``least_shared`` pivots, including two of the first ``split_among``. Pivots are drawn
    from a sample of ``pivots_per_root`` times the square root of the vector count, capped at ``most_sampled_values``
    components in total. ``block_size`` bounds task size without dropping candidates.
    """

    described_by: int = 32
    listed_under: int = 6
    least_shared: int = 8
    pivots_per_root: float = 4.0
    most_sampled_values: int = 2**22
    block_size: int = 1024
    split_among: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.listed_under < self.split_among:
            raise ValueError(
                "a vector must be listed under at least one pivot, and lists split among more than those"
            )


def find_similar_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Vectors with the same label and dimension are linked only if their cosine similarity, in double precision, is at
    least ``least_cosine``. A row is never linked if its label is null, or if its vector is null, empty, all zeros or
    has a null or non-finite component. Each row is a separate vector even if its id is duplicated or null, so exact
    duplicates count towards ``n_links``. Other columns are ignored, and empty input produces empty output.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    vector = F.col(vector_col)
    digest = F.when(
        label.isNotNull() & _is_finite_nonzero(vector), _vector_digest(label, vector)
    )
    rows = select_as(
        vectors, id=F.col(id_col), digest=digest, label=label, vector=vector
    )
    distinct_vectors = collapse_duplicates(rows.filter(F.isnotnull("digest")))
    described = _with_nearest_pivots(
        distinct_vectors, choose_pivots(distinct_vectors, least_cosine, index), index
    )
    edges = _find_links(described, least_cosine, index)

    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    groups = find_duplicate_groups(distinct_vectors, edges).join(
        distinct_vectors.select("node", "copies"), "node"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    groups = groups.join(degrees, "node", "left").select(
        "digest", "component_id", n_links.alias("n_links")
    )
    return with_component(rows.select("id", "digest"), groups).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )


def choose_pivots(
    vectors: DataFrame, least_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit vectors as pivots, separated by at least twice the angle of the similarity threshold.

    If a tight cluster held many pivots, noise would determine their order and its members would share few of them.
    """
    num_vectors, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_size = max(
        min(
            math.ceil(index.pivots_per_root * math.sqrt(num_vectors)),
            index.most_sampled_values // width,
        ),
        1,
    )
    sample = (
        vectors.orderBy("digest")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    max_pivot_cosine = 2 * least_cosine**2 - 1
    pivots = np.zeros((sample_size, width), np.float32)
    num_pivots = 0
    for vector in _normalize_vectors(sample, width).astype(np.float32):
        if not (pivots[:num_pivots] @ vector > max_pivot_cosine).any():
            pivots[num_pivots] = vector
            num_pivots += 1
    return pivots[:num_pivots]


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _vector_digest(label: Column, vector: Column) -> Column:
    return F.concat(
        *[
            F.lpad(F.hex(F.xxhash64(F.lit(salt), label, vector)), 16, "0")
            for salt in "ab"
        ]
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad and L2-normalize vectors in double precision. Scaling first prevents the squares from overflowing."""
    padded = np.zeros((len(vectors), width))
    padded[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    padded /= np.abs(padded).max(axis=1, keepdims=True)
    return padded / np.linalg.norm(padded, axis=1, keepdims=True)


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add ``nearest``, each vector's nearest pivots ordered by distance."""
    batch_size = _MAX_MATRIX_CELLS // max(*pivots.shape) + 1

    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sub_batch in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            distances = -_normalize_vectors(sub_batch, pivots.shape[1]) @ pivots.T
            k = min(index.described_by, len(pivots))
            top_indices = np.argpartition(distances, k - 1)[:, :k]
            sorted_indices = np.take_along_axis(
                top_indices, np.take_along_axis(distances, top_indices, 1).argsort(), 1
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(sub_batch) + 1) * k,
                sorted_indices.ravel().astype(np.int32),
            )

    signature_columns = {
        "width": F.size("vector"),
        "nearest": F.arrow_udf(find_nearest_pivots, "array<int>")("vector"),
    }
    return materialize(
        spread(vectors)
        .select("node", "copies", "label", "vector")
        .withColumns(signature_columns)
    )


def _postings(described: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per vector and posting list or sublist, with its ``pivot``, ``second`` pivot and ``blocks``."""
    exploded = described.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.listed_under))
    )
    postings = exploded.withColumn("second", F.lit(_UNSPLIT_LIST))
    multi_block_lists = materialize(
        _compute_list_stats(postings, index).filter(F.col("blocks") > 1)
    )
    oversized_lists = multi_block_lists.filter(F.col("blocks") >= index.split_among)
    if not oversized_lists.isEmpty():
        second_pivots = F.array_remove(
            F.slice("nearest", 1, index.split_among), F.col("pivot")
        )
        oversized_postings = lookup_join(
            exploded.select(*_POSTING_LIST_KEYS, "nearest"),
            oversized_lists.select(*_POSTING_LIST_KEYS),
            _POSTING_LIST_KEYS,
            "left_semi",
        )
        sublist_stats = materialize(
            _compute_list_stats(
                oversized_postings.withColumn("second", F.explode(second_pivots)), index
            )
        )
        shuffle_costs = (
            sublist_stats.groupBy(*_POSTING_LIST_KEYS)
            .agg(F.sum("moves").alias("split_moves"))
            .join(oversized_lists, _POSTING_LIST_KEYS)
        )
        lists_to_split = materialize(
            shuffle_costs.filter("split_moves < moves").select(
                *_POSTING_LIST_KEYS, F.lit(True).alias("split")
            )
        )
        second_pivot = F.explode(
            F.when(F.col("split"), second_pivots).otherwise(
                F.array(F.lit(_UNSPLIT_LIST))
            )
        )
        postings = (
            lookup_join(exploded, lists_to_split, _POSTING_LIST_KEYS, "left")
            .withColumn("second", second_pivot)
            .drop("split")
        )
        multi_block_lists = materialize(
            multi_block_lists.union(sublist_stats.filter(F.col("blocks") > 1))
        )
    return lookup_join(
        postings, multi_block_lists.drop("moves"), _SUBLIST_KEYS, "left"
    ).fillna({"blocks": 1})


def _compute_list_stats(postings: DataFrame, index: PivotIndex) -> DataFrame:
    """Count the ``blocks`` in each list or sublist and the rows shuffled to compare all its pairs (``moves``)."""
    num_blocks = F.ceil(F.count("*") / index.block_size)
    return postings.groupBy(*_SUBLIST_KEYS).agg(
        num_blocks.cast("int").alias("blocks"),
        (F.count("*") * num_blocks).alias("moves"),
    )


def _find_links(
    described: DataFrame, least_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return one row per linked vector and tile: ``node``, its degree there (``partners``) and an edge to ``other``."""
    tiles = (
        _postings(described, index)
        .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, index)
        is_match = _cosine_similarities(tile["vector"], left, right) >= least_cosine
        left, right = left[is_match], right[is_match]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(nodes)
        ).astype(np.int64)
        forest = pa.table(
            {
                "node": nodes,
                "other": find_local_roots(nodes, left, right),
                "partners": degrees,
            }
        )
        return forest.filter(degrees > 0)

    grouped = tiles.drop("blocks", "facing").groupBy(*_SUBLIST_KEYS, "low", "high")
    return materialize(
        grouped.applyInArrow(search_tile, "node long, other long, partners long")
    )


def _find_candidate_pairs(
    tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that share enough pivots, each only in its first common list and sublist."""
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)
    block = tile["block"].to_numpy()
    pivots, columns = np.unique(nearest, return_inverse=True)
    membership = np.zeros((len(nearest), len(pivots)), np.float32)
    np.put_along_axis(membership, columns[:, : index.listed_under], 1, axis=1)
    pivot = tile["pivot"][0].as_py()
    second_pivot = tile["second"][0].as_py()
    earlier_lists = membership[:, pivots < pivot]
    np.put_along_axis(membership, columns[:, : index.split_among], 1, axis=1)
    is_candidate = (
        _count_shared_columns(
            np.hstack(
                [
                    earlier_lists,
                    membership[:, (pivots < second_pivot) & (pivots != pivot)],
                ]
            )
        )
        == 0
    )
    is_candidate &= _count_shared_columns(membership) >= min(2, nearest.shape[1])
    np.put_along_axis(membership, columns, 1, axis=1)
    is_candidate &= _count_shared_columns(membership) >= min(
        index.least_shared, nearest.shape[1]
    )
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block[:, None] != block
    return np.nonzero(np.triu(is_candidate, 1))


def _count_shared_columns(indicators: np.ndarray) -> np.ndarray:
    """For each pair of different rows in a binary matrix, count the columns where both are 1."""
    shared = indicators[:, indicators.sum(axis=0) > 1]
    return shared @ shared.T


def _cosine_similarities(
    vectors: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
    (rows, left), (columns, right) = np.unique(left, return_inverse=True), np.unique(
        right, return_inverse=True
    )
    return (unit_vectors[rows] @ unit_vectors[columns].T)[left, right]
