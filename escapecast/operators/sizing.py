"""Size checks that let an operator choose a plan without running a job."""

import math

from pyspark.sql import DataFrame, SparkSession

from escapecast.workspace import materialize

# Compressed input of this size is a few seconds of work for a single task.
SMALL_INPUT_BYTES = 16 * 2**20
# A Parquet row group cannot be split across tasks, and is usually at most this size.
_SPLIT_BYTES = 128 * 2**20


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all sources of ``df``. Sources of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is small enough to ignore key skew."""
    return input_bytes(df) <= SMALL_INPUT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table, unless it already fits the broadcast threshold.

    The optimizer estimates an aggregate to be about as large as its input. Materializing gives it accurate
    size statistics, so a join can broadcast it if it is small enough and avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(
    df: DataFrame, key: str, bytes_per_task: int = 2**19
) -> DataFrame:
    """Repartition an input with few splits by ``key`` before expensive per-row work, such as tokenizing.

    A large input already has a split for every core and is returned unchanged.
    """
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(math.ceil(size_bytes / bytes_per_task), num_cores)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * _SPLIT_BYTES
        else df
    )
