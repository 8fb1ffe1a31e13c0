"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are stored there as Parquet tables, so they survive executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from escapecast.sources.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_RUN_DIR_NAME = f"escapecast-{uuid.uuid4().hex}"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, setting it as the checkpoint directory for iterative algorithms if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="escapecast-")
            )
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return f"{ensure_shared_dir(spark)}/{_RUN_DIR_NAME}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames returned by jobs may be unreadable afterwards."""
    fs, path = get_fs_and_path(spark, f"{ensure_shared_dir(spark)}/{_RUN_DIR_NAME}")
    fs.delete(path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path for trial runs that omit it."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column and partition pruning downstream, and gives
    the optimizer accurate size statistics for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingTable:
    """A scratch table that an iterative job repeatedly replaces. Only the latest version is retained."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may depend on the previous version, and then delete that version."""
        spark = df.sparkSession
        previous_dir = self._own_folder
        self._own_folder = new_scratch_path(spark, "table")
        df.write.parquet(self._own_folder)
        if previous_dir:
            fs, path = get_fs_and_path(spark, previous_dir)
            fs.delete(path, True)
        return spark.read.schema(df.schema).parquet(self._own_folder)
