"""Pearson correlation for all column pairs, with pairwise deletion of missing values."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escapecast.operators.relational import local_table, union_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Correlations below this precision are rounding noise: they are reported as 0 and do not affect rankings.
DECIMALS = 9

# Each scan processes two blocks of this many columns, which bounds task memory regardless of table width.
BLOCK_COLUMNS = 512

_MOMENTS = ("rows", "mean_a", "mean_b", "squares_a", "squares_b", "products")
# Recompute a pair individually if centering leaves less than this fraction of a raw sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, pair_count, r`` for each column pair, in the order of ``columns``.

    ``r`` is null if either column is constant over the rows where both are finite. Each task reduces its partition to
    per-pair central moments using masked matrix products, and Spark merges the results. Centering avoids catastrophic
    cancellation on large values.
    """
    width = len(columns)
    schema = "pair long, " + ", ".join(f"{name} double" for name in _MOMENTS)
    partial_dfs = []
    for block_a, block_b in combinations_with_replacement(
        batched(range(width), BLOCK_COLUMNS), 2
    ):
        numeric_df = df.selectExpr(
            *[f"double(`{columns[i]}`) AS `{i}`" for i in sorted({*block_a, *block_b})]
        )
        partial_dfs.append(
            numeric_df.mapInArrow(
                partial(_summarize_task, block_a, block_b, width), schema
            )
        )

    r = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    clamped_r = F.when(F.abs(r) < 10.0**-DECIMALS, 0.0).when(
        ~F.isnan(r), F.signum(r) * F.least(F.abs(r), F.lit(1.0))
    )
    index_a = F.expr(f"pair div {width}")
    index_b = F.col("pair") % width
    names = F.lit(list(columns))
    pairs_df = (
        df.sparkSession.range(width * width, numPartitions=len(partial_dfs))
        .toDF("pair")
        .filter(index_a < index_b)
    )
    return pairs_df.join(
        _merge_moments(union_tables(*partial_dfs)), "pair", "left"
    ).select(
        names[index_a].alias("column_a"),
        names[index_b].alias("column_b"),
        F.coalesce("rows", F.lit(0)).alias("pair_count"),
        F.when(F.col("varies_a") & F.col("varies_b"), clamped_r).alias("r"),
    )


def correlated_groups(
    matrix_df: DataFrame, columns: Sequence[str], size: int = 3
) -> DataFrame:
    """Group columns greedily in order: each ungrouped column leads a group of its ``size`` most correlated columns.

    Members are ranked by descending signed correlation, with ties broken by column order. Only the
    matrix is collected to the driver; its size depends on the column count, not the row count.
    """
    neighbors = defaultdict(list)
    for column_a, column_b, r in (
        matrix_df.select("column_a", "column_b", "r").dropna().collect()
    ):
        neighbors[column_a].append((column_b, r))
        neighbors[column_b].append((column_a, r))
    grouped, rows = set(), []
    for leader in columns:
        if leader not in grouped:
            ranked = sorted(
                neighbors[leader],
                key=lambda item: (-round(item[1], DECIMALS), columns.index(item[0])),
            )
            for rank, (member, r) in enumerate(ranked[:size], start=1):
                grouped.add(member)
                rows.append((leader, member, rank, r))
    return local_table(
        matrix_df.sparkSession,
        "leader string, member string, member_rank int, r double",
        rows,
    )


def _summarize_task(
    firsts: Sequence[int],
    seconds: Sequence[int],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate moments over a partition's batches using the Chan-Golub-LeVeque update."""
    pair_mask = np.less.outer(firsts, seconds)
    counts, mean_a, mean_b, *_ = moments = np.zeros((len(_MOMENTS), *pair_mask.shape))
    for batch in batches:
        blocks = (
            np.array([batch[str(i)].to_numpy(False) for i in indices])
            for indices in (firsts, seconds)
        )
        update = _batch_moments(*blocks, pair_mask)
        weight = update[0] / np.maximum(counts + update[0], 1)
        delta_a = update[1] - mean_a
        delta_b = update[2] - mean_b
        moments[3:] += update[3:] + counts * weight * [delta_a, delta_b, delta_a] * [
            delta_a,
            delta_b,
            delta_b,
        ]
        moments[:3] += [update[0], weight * delta_a, weight * delta_b]
    has_data = pair_mask & (counts > 0)
    pair_ids = np.add.outer(np.multiply(firsts, width), seconds)
    yield pa.record_batch(
        {"pair": pair_ids[has_data], **dict(zip(_MOMENTS, moments[:, has_data]))}
    )


def _batch_moments(a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` for each row of ``a`` with each row of ``b``, using 0/1 masks to exclude missing values."""
    (mask_a, median_a, dev_a), (mask_b, median_b, dev_b) = map(
        _center_on_median, (a, b)
    )
    counts = mask_a @ mask_b.T
    sum_a = dev_a @ mask_b.T
    sum_b = mask_a @ dev_b.T
    raw = np.array(
        [np.square(dev_a) @ mask_b.T, mask_a @ np.square(dev_b).T, dev_a @ dev_b.T]
    )
    offset_a = sum_a / np.maximum(counts, 1)
    offset_b = sum_b / np.maximum(counts, 1)
    centered = raw - [sum_a * offset_a, sum_b * offset_b, sum_a * offset_b]
    moments = np.array([counts, median_a + offset_a, median_b.T + offset_b, *centered])
    for i, j in np.argwhere(
        wanted
        & (counts > 0)
        & ~(centered[:2] >= _CANCELLATION_THRESHOLD * raw[:2]).all(axis=0)
    ):
        paired = np.array([a[i], b[j]]).compress(mask_a[i] * mask_b[j], axis=1)
        means = paired[:, :1] + (paired - paired[:, :1]).mean(axis=1, keepdims=True)
        scatter = (paired - means) @ (paired - means).T
        moments[1:, i, j] = *means.ravel(), *scatter.diagonal(), scatter[0, 1]
    return np.where(counts > 0, moments, 0)


def _center_on_median(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's finite-value mask, upper median, and deviations from that median (0 where not finite)."""
    finite = np.isfinite(values)
    sorted_values = np.sort(np.where(finite, values, np.nan))
    medians = np.nan_to_num(
        np.take_along_axis(
            sorted_values, finite.sum(axis=1, keepdims=True) // 2, axis=1
        )
    )
    return finite.astype(float), medians, np.where(finite, values - medians, 0)


def _merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments, one row per partition and pair, by recentering them on the pooled means."""
    pair_window = Window.partitionBy("pair")
    count = F.col("rows")
    means = {side: F.col(f"mean_{side}") for side in "ab"}
    deltas = {
        side: mean
        - F.sum(count * mean).over(pair_window) / F.sum(count).over(pair_window)
        for side, mean in means.items()
    }
    delta_a, delta_b = map(F.col, deltas)
    deltas_df = partials_df.withColumns(deltas)
    return deltas_df.groupBy("pair").agg(
        F.sum(count).cast("long").alias("rows"),
        F.sum(F.col("squares_a") + count * delta_a * delta_a).alias("squares_a"),
        F.sum(F.col("squares_b") + count * delta_b * delta_b).alias("squares_b"),
        F.sum(F.col("products") + count * delta_a * delta_b).alias("products"),
        *[
            F.expr(
                f"max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side}) AS varies_{side}"
            )
            for side in "ab"
        ],
    )
