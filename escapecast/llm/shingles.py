"""Task-local helpers for computing word shingle sets, MinHash signatures and pairwise intersection sizes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from escapecast.llm.batches import make_range_hasher, split_words

_SHINGLE_BATCH_SIZE = 4096
_MAX_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as 64-bit hashes, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    hash_range = make_range_hasher(word_hashes[word_ids])
    for doc_start, doc_end in pairwise(offsets.tolist()):
        length = max(min(shingle_size, doc_end - doc_start), 1)
        starts = np.arange(doc_start, doc_end - length + 1)
        hashes = np.sort(hash_range(starts, starts + length))
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation defined by the odd 32-bit ``multipliers``."""
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            multipliers, high_bits[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def overlap_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix whose off-diagonal entries are the pairwise intersection sizes of the shingle sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)[: len(shingles)]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    batch_size = _MAX_MATRIX_CELLS // len(sets)
    column_count = columns.max(initial=-1) + 1
    for start in range(0, column_count, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, column_count - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
