"""Training data packed once into blocks of arrays, for repeated passes by multiple models.

Executors cache the blocks, so a pass is a single stage with no query planning or file decoding. The cache is backed by
a checkpoint table, from which Spark recovers blocks after an executor is lost. Each pass sums integers, so its result
is deterministic regardless of aggregation order or cluster configuration.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import accumulate, chain
from operator import add
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.operators.relational import lookup_by_key
from escapecast.workspace import RollingTable

BLOCK_ROWS = 2**16
# Approximate limit on the task results merged in one place for a key. Above it, aggregation uses two levels.
MOST_SUMMANDS = 512
# Maximum total size of the partial sums that can be merged without a shuffle.
UNSHUFFLED_BYTES = 64 * 2**20
# Checkpoint the blocks after this many rewrites to limit recomputation when an executor is lost.
REWRITES_PER_STORE = 16

_BLOCKS_PER_TASK = 16
_MAX_BUFFER_BYTES = 32 * 2**20
_BLOCK_SCHEMA = "task int, group long, lane int, arrays binary"

Arrays = dict[str, np.ndarray]
# Converts a batch of a group's rows to arrays whose last axis indexes the rows.
Packer = Callable[[int, pa.RecordBatch], Arrays]
Key = tuple[int, ...]
Sums = Iterator[tuple[Key, np.ndarray]]


class Block(NamedTuple):
    """A subset of one group's rows. When a block is replicated across tasks, ``lane`` identifies the replica."""

    group: int
    lane: int
    arrays: Arrays


class BlockTable:
    """Each group's rows, randomly split into blocks of about ``BLOCK_ROWS``. ``counts`` holds the blocks per group.

    Use as a context manager to unpersist the cached blocks on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_counts: Mapping[int, int],
        pack: Packer,
        max_lanes: int = 1,
    ) -> None:
        """Pack ``rows``, which need an integer ``group`` and a random ``draw``. Skip groups not in ``row_counts``.

        If there are spare cores, each block is replicated to up to ``max_lanes`` tasks that can share its work.
        """
        self._spark = rows.sparkSession
        self._table = RollingTable()
        self.counts = {
            group: count_blocks(num_rows) for group, num_rows in row_counts.items()
        }
        num_blocks = sum(self.counts.values())
        num_cores = self._spark.sparkContext.defaultParallelism
        self.lanes = lanes = max(min(max_lanes, num_cores // num_blocks), 1)
        tasks_per_lane = min(
            num_blocks,
            num_cores * math.ceil(num_blocks / (num_cores * _BLOCKS_PER_TASK)),
        )
        self._tasks = tasks_per_lane * lanes
        self._versions = []
        self._changes = []
        self._summands = {
            group: min(n, math.ceil(n * tasks_per_lane / num_blocks) + 1)
            for group, n in self.counts.items()
        }

        def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches)
            group = first["group"][0].as_py()
            first_task = (
                first["block"][0].as_py() * tasks_per_lane // num_blocks * lanes
            )
            arrays = pickle.dumps(_pack_block(pack, group, chain([first], batches)))
            lane_ids = np.arange(lanes, dtype=np.int32)
            yield pa.record_batch(
                dict(
                    task=first_task + lane_ids,
                    group=[group] * lanes,
                    lane=lane_ids,
                    arrays=[arrays] * lanes,
                )
            )

        block_ranges = zip(
            accumulate(self.counts.values(), initial=0), self.counts.values()
        )
        block_range = lookup_by_key(
            F.col("group"), dict(zip(self.counts, block_ranges)), "array<int>"
        )
        assigned_df = rows.withColumn(
            "block", (block_range[0] + F.pmod("draw", block_range[1])).cast("int")
        ).filter(F.isnotnull("block"))
        self._store(
            assigned_df.repartitionById(tasks_per_lane, "block")
            .groupBy("block")
            .applyInArrow(pack_block, _BLOCK_SCHEMA)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def rewrite(self, transform: Callable[[Block], Arrays]) -> None:
        """Replace every block's arrays. ``transform`` must be picklable and usually runs lazily, in the next pass."""
        broadcast_transform = self._spark.sparkContext.broadcast(transform)
        self._changes.append(broadcast_transform)
        updated_rdd = self._versions[-1].map(
            lambda block: block._replace(arrays=broadcast_transform.value(block))
        )
        if len(self._changes) < REWRITES_PER_STORE:
            self._keep(updated_rdd)
        else:
            self._store(
                self._spark.createDataFrame(
                    updated_rdd.mapPartitionsWithIndex(_serialize_blocks), _BLOCK_SCHEMA
                )
            )

    def add_up(
        self,
        summarize: Callable[[Iterator[Block]], Sums],
        summary_bytes: Mapping[int, int],
    ) -> dict[Key, np.ndarray]:
        """Run one pass: apply ``summarize`` to each partition's blocks and sum the resulting arrays by key.

        ``summary_bytes`` maps each group to its maximum output size per block, which must not depend on the row count.
        """
        sums_rdd = self._versions[-1].mapPartitions(
            lambda blocks: _summarize_task(summarize, blocks)
        )
        fan_in = max(self._summands[group] for group in summary_bytes)
        result_bytes = sum(summary_bytes.values())
        transfer_bytes = sum(
            num_bytes * self._summands[group]
            for group, num_bytes in summary_bytes.items()
        )
        if fan_in > MOST_SUMMANDS:
            num_salts = math.isqrt(fan_in)
            salted_rdd = sums_rdd.mapPartitionsWithIndex(
                lambda task, sums: (
                    ((key, task % num_salts), array) for key, array in sums
                )
            )
            sums_rdd = salted_rdd.reduceByKey(add, self._tasks).map(
                lambda pair: (pair[0][0], pair[1])
            )
        if (
            fan_in > MOST_SUMMANDS
            or transfer_bytes > UNSHUFFLED_BYTES
            or result_bytes > _MAX_BUFFER_BYTES
        ):
            sums_rdd = sums_rdd.reduceByKey(
                add, min(math.ceil(transfer_bytes / _MAX_BUFFER_BYTES), self._tasks)
            )
        totals = dict(_combine_partial_sums(sums_rdd.collect(), math.inf))
        while len(self._versions) > 1:
            self._versions.pop(0).unpersist()
        return totals

    def _store(self, blocks: DataFrame) -> None:
        stored_df = self._table.replace(blocks).repartitionById(self._tasks, "task")
        self._release()
        self._keep(
            stored_df.rdd.map(
                lambda row: Block(
                    row["group"], row["lane"], pickle.loads(row["arrays"])
                )
            )
        )

    def _keep(self, blocks: RDD) -> None:
        self._versions.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _release(self) -> None:
        while self._versions:
            self._versions.pop().unpersist()
        while self._changes:
            self._changes.pop().destroy()


def count_blocks(rows: int) -> int:
    """Return the number of blocks needed for a group with the given row count."""
    return -(-rows // BLOCK_ROWS)


def _pack_block(pack: Packer, group: int, batches: Iterator[pa.RecordBatch]) -> Arrays:
    """Build a block's arrays, sorted by ``draw``. Pack one batch at a time, since unpacked rows are much larger."""
    draws, chunks = zip(
        *[(batch["draw"].to_numpy().copy(), pack(group, batch)) for batch in batches]
    )
    order = np.argsort(np.concatenate(draws), kind="stable")
    return {
        name: np.concatenate([chunk[name] for chunk in chunks], axis=-1).take(
            order, axis=-1
        )
        for name in chunks[0]
    }


def _serialize_blocks(task: int, blocks: Iterator[Block]) -> Iterator[tuple]:
    return ((task, group, lane, pickle.dumps(arrays)) for group, lane, arrays in blocks)


def _summarize_task(
    summarize: Callable[[Iterator[Block]], Sums], blocks: Iterator[Block]
) -> Sums:
    _exclude_modules_from_gc()
    _raise_mmap_threshold()
    return _combine_partial_sums(summarize(blocks), _MAX_BUFFER_BYTES)


@cache
def _exclude_modules_from_gc() -> None:
    """Exclude loaded modules from the worker's per-task GC, since scanning them takes longer than a short task."""
    gc.collect()
    gc.freeze()


@cache
def _raise_mmap_threshold() -> None:
    """Allocate and free a large array so that glibc reuses memory for smaller ones instead of mapping new pages."""
    np.empty(16 * 2**20, np.uint8)


def _combine_partial_sums(sums: Sums, max_bytes: float) -> Sums:
    """Sum arrays by key, flushing the buffer whenever it exceeds ``max_bytes``."""
    totals, buffered_bytes = {}, 0
    for key, array in sums:
        buffered_bytes += 0 if key in totals else array.nbytes
        totals[key] = totals[key] + array if key in totals else array
        if buffered_bytes > max_bytes:
            yield from totals.items()
            totals, buffered_bytes = {}, 0
    yield from totals.items()
