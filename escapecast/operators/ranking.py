"""Ranks and running totals within groups of any size.

A plain window sends a whole group to one task. Here the rows are range-partitioned, so a large
group spans many tasks. Each partition is aggregated, and a row's result is its partition-local result
plus the group's totals from preceding partitions. Input that is known to be small uses a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escapecast.operators.joins import null_safe_join, row_salt_hash
from escapecast.operators.sizing import is_small, materialize_for_size_stats
from escapecast.workspace import materialize

# Up to this k, Spark itself limits every group to its top k in each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_TOP_K_SALTS = 256


def row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must be unique within a group."""
    if is_small(df):
        return df.withColumn(
            rank_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("long"),
        )
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    # Within one partition these ids are consecutive, so no second shuffle is needed.
    partitioned = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_start")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        *by, "_slice", (preceding_rows - F.col("_start") + 1).alias("_offset")
    )
    with_offsets = null_safe_join(
        partitioned, materialize_for_size_stats(offsets), [*by, "_slice"]
    )
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_offset")).alias(rank_col)
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` (inclusive cumulative sum) and ``total_<column>`` within each group.

    ``order_by`` must be unique within a group, so aggregate ties first.
    """
    if is_small(df):
        return windowed_totals(df, by, order_by, sum_cols)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(c).alias(c) for c in sum_cols]
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_totals.select(
        *by,
        "_slice",
        *[
            (F.sum(c).over(group_window.orderBy("_slice")) - F.col(c)).alias(
                f"_before_{c}"
            )
            for c in sum_cols
        ],
        *[F.sum(c).over(group_window).alias(f"total_{c}") for c in sum_cols],
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(partitioned, offsets, [*by, "_slice"]).select(
        *df.columns,
        *[
            (F.col(f"_before_{c}") + F.sum(c).over(running_window)).alias(
                f"running_{c}"
            )
            for c in sum_cols
        ],
        *[f"total_{c}" for c in sum_cols],
    )


def windowed_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups that are known to fit in one task."""
    group_window = Window.partitionBy(*by)
    return df.select(
        "*",
        *[
            F.sum(c).over(group_window.orderBy(*order_by)).alias(f"running_{c}")
            for c in sum_cols
        ],
        *[F.sum(c).over(group_window).alias(f"total_{c}") for c in sum_cols],
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``k`` rows with their 1-based rank. ``k`` rows must fit easily in one task."""
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > _WINDOW_GROUP_LIMIT_THRESHOLD:
        salted = df.withColumn("_salt", F.pmod(row_salt_hash(df), F.lit(_TOP_K_SALTS)))
        df = _windowed_top_k(salted, [*by, "_salt"], order_by, k, rank_col).drop(
            "_salt", rank_col
        )
    return _windowed_top_k(df, by, order_by, k, rank_col)


def cap_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``max_rows`` rows with their 1-based rank. Scales to any ``max_rows``."""
    return row_numbers(df, by, order_by, rank_col).filter(F.col(rank_col) <= max_rows)


def _windowed_top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
