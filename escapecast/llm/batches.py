"""Utilities for processing Arrow text batches in tasks: size-bounded slicing, word splitting and range hashing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
_MAX_BATCH_ROWS = 128
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured.

    The default suits numeric data. Document batches would reach it, with several copies held off-heap on the executor.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


@contextmanager
def returned_memory() -> Iterator[None]:
    """Release memory freed within the context to the OS. Arrow's default allocator would retain it in idle workers."""
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``func`` to whole texts in batches of about ``slice_bytes`` bytes. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch.fill_null(""), slice_bytes))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)(text)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for record-at-a-time file processing."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _MAX_BATCH_ROWS)
            for batch in batches
            for i in range(0, len(batch), _MAX_BATCH_ROWS)
        )
        for rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _MAX_BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so expensive operations run once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, blanks),
        bounds - np.searchsorted(blanks, bounds),
    )


def as_list(texts: pa.Array) -> list:
    """Convert to a Python list, avoiding the per-value Arrow scalars that ``to_pylist`` would create."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points, so array indexes match character offsets."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.concatenate([np.zeros(1, values.dtype), values]).cumsum()


def make_range_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a position-independent rolling hash function that hashes each [start, end) range of ``values`` in O(1)."""
    sums = prefix_sums(
        values * np.full(len(values), _HASH_MULTIPLIER, np.uint64).cumprod()
    )
    inverse_powers = np.full(len(values), _HASH_MULTIPLIER_INVERSE, np.uint64).cumprod()
    return lambda starts, ends: (sums[ends] - sums[starts]) * inverse_powers[starts]


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    slice_ids = prefix_sums(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, counts)
