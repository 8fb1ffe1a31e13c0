"""Atomic writes to numbered load directories.

Every write goes to a new ``load=<n>`` directory and becomes visible only once its commit marker exists,
so readers never see partial output from a failed job. Overwrites never delete data: the marker only
records what the load supersedes. Concurrent writers to the same path are not supported.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from escapecast.sources.files import list_dir, read_json, write_json

logger = logging.getLogger(__name__)

LOAD_COLUMN = "load"
COMMIT_MARKER = "_complete.json"
REPLACE_ALL = "everything"


@dataclass(frozen=True)
class Load:
    """Metadata for a committed write.

    ``replaces`` is ``REPLACE_ALL`` or the partition values that the load overwrites. ``tag`` is a
    writer-supplied identifier that lets a retry detect already committed work. If ``merges_from`` is
    set, the load compacts and supersedes all earlier loads from that number onward.
    """

    number: int
    folder: str
    replaces: str | list[str | int]
    tag: str | None
    merges_from: int | None = None


@contextmanager
def new_load(
    spark: SparkSession,
    path: str,
    replaces: str | Sequence[str | int] = (),
    tag: str | None = None,
    merges_from: int | None = None,
) -> Iterator[str]:
    """Yield a new load directory under ``path``, and commit it if the block exits without an error."""
    load_dir = _get_load_dir(path, max(_list_load_numbers(spark, path), default=0) + 1)
    yield load_dir
    write_json(
        spark,
        f"{load_dir}/{COMMIT_MARKER}",
        {"replaces": replaces, "tag": tag, "merges_from": merges_from},
    )
    logger.info("Published %s", load_dir)


def latest_load(spark: SparkSession, path: str) -> Load | None:
    """Return the latest committed load, or ``None`` if there is none."""
    return next(_iter_committed_loads(spark, path), None)


def list_active_loads(spark: SparkSession, path: str) -> list[Load]:
    """List committed loads from the last full overwrite onward, oldest first, except those superseded by compaction."""
    loads = []
    for load in _iter_committed_loads(spark, path):
        loads.append(load)
        if load.replaces == REPLACE_ALL:
            break
    return loads[::-1]


def _iter_committed_loads(spark: SparkSession, path: str) -> Iterator[Load]:
    compacted_from = math.inf
    for load_number in sorted(_list_load_numbers(spark, path), reverse=True):
        load_dir = _get_load_dir(path, load_number)
        if (
            load_number < compacted_from
            and (marker := read_json(spark, f"{load_dir}/{COMMIT_MARKER}")) is not None
        ):
            load = Load(load_number, load_dir, **marker)
            compacted_from = load.merges_from or compacted_from
            yield load


def _get_load_dir(path: str, load_number: int) -> str:
    return f"{path}/{LOAD_COLUMN}={load_number}"


def _list_load_numbers(spark: SparkSession, path: str) -> list[int]:
    prefix = f"{LOAD_COLUMN}="
    return [
        int(name.removeprefix(prefix))
        for name in list_dir(spark, path)
        if name.startswith(prefix)
    ]
