"""Deterministic splits and samples that do not depend on row order or file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escapecast.defaults import SEED
from escapecast.functions.dates import day_start, month_start
from escapecast.functions.hashing import seeded_hash, seeded_uniform
from escapecast.operators.joins import with_group_values
from escapecast.operators.ranking import row_numbers
from escapecast.workspace import materialize

# The hash space is split into 2^16 equal ranges, and only one range per group is ever sorted.
_RANGE_BITS = 16


def label_counts(df: DataFrame) -> tuple[int, int]:
    """Return the counts of positive (``label`` 1) and negative (``label`` 0) rows."""
    return tuple(
        df.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    )


def split_by_time(column: str, test_month: str) -> Column:
    """Assign ``holdout`` from the start of ``test_month`` (yyyyMM) onward, ``train`` before it, else null."""
    cutoff = day_start(month_start(test_month))
    return F.when(F.col(column) >= cutoff, "holdout").when(
        F.col(column) < cutoff, "train"
    )


def split_random(key: str, test_fraction: float = 0.33, seed: int = SEED) -> Column:
    """Assign ``test`` with probability ``test_fraction``, otherwise ``train``."""
    return F.when(seeded_uniform(seed, "split", key) < test_fraction, "test").otherwise(
        "train"
    )


def stratified_folds(
    df: DataFrame, key: str, folds: int, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each label's rows round-robin to folds 1..``folds``, in seeded random order."""
    numbered = row_numbers(
        df, [*by, "label"], [seeded_hash(seed, "fold", key), key], "fold"
    )
    return numbered.withColumn("fold", ((F.col("fold") - 1) % folds + 1).cast("int"))


def undersample(
    df: DataFrame, by: Sequence[str], key: str, ratio: int = 3, seed: int = SEED
) -> DataFrame:
    """Flag all positives and exactly ``ratio`` times as many random negatives in each group as ``kept``.

    A group with too few negatives keeps them all; ``kept_negatives`` holds the number sampled.
    Negatives are sampled in seeded hash order. A histogram of the hashes locates the range containing
    the last sampled negative, so rows only need to be compared with that threshold.
    """
    is_negative = F.col("label") == 0
    sort_key = F.struct(
        seeded_hash(seed, "undersample", *by, key).alias("hash"),
        F.col(key).alias("key"),
    )
    hash_range = F.shiftright(sort_key["hash"], 64 - _RANGE_BITS)
    thresholds = _get_sampling_thresholds(
        df.select(*by, "label", sort_key.alias("draw"), hash_range.alias("range")),
        by,
        ratio,
    )
    threshold = F.struct(
        F.col("_last_hash").alias("hash"), F.col("_last_key").alias("key")
    )
    is_sampled = ~is_negative | (
        F.col("_last_hash").isNotNull() & (sort_key <= threshold)
    )
    return with_group_values(df, thresholds, by).select(
        *df.columns,
        is_sampled.alias("kept"),
        F.coalesce("kept_negatives", F.lit(0)).alias("kept_negatives")
    )


def _get_sampling_thresholds(
    draws: DataFrame, by: Sequence[str], ratio: int
) -> DataFrame:
    """Return the hash and key of each group's last sampled negative. Groups that sample none are omitted."""
    is_negative = F.col("label") == 0
    histogram = draws.groupBy(*by, "range").agg(
        F.count_if(is_negative).alias("negatives"),
        F.count_if(~is_negative).alias("positives"),
    )
    group_window = Window.partitionBy(*by)
    sample_size = F.least(
        ratio * F.sum("positives").over(group_window),
        F.sum("negatives").over(group_window),
    )
    preceding_negatives = F.sum("negatives").over(
        group_window.orderBy("range")
    ) - F.col("negatives")
    range_quotas = histogram.withColumns(
        {
            "kept_negatives": sample_size,
            "still_needed": sample_size - preceding_negatives,
        }
    )
    boundary_ranges = materialize(
        range_quotas.filter(F.col("still_needed").between(1, F.col("negatives")))
    )
    return (
        draws.filter(is_negative)
        .join(boundary_ranges, [*by, "range"])
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*by, "range").orderBy("draw")),
        )
        .filter(F.col("place") == F.col("still_needed"))
        .select(
            *by,
            F.col("draw.hash").alias("_last_hash"),
            F.col("draw.key").alias("_last_key"),
            "kept_negatives"
        )
    )
