"""Equi-joins that handle skewed join keys.

A side within Spark's broadcast threshold is broadcast, so skew does not matter. Otherwise, hot keys
are detected from a sample of the key columns. Their rows are distributed across several salts, and
the matching rows on the other side are replicated to each salt. Sampling only affects
partitioning: the result equals that of a plain join.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from escapecast.operators.sizing import (
    fits_broadcast,
    is_small,
    shuffle_partitions,
    materialize_for_size_stats,
)
from escapecast.workspace import materialize

logger = logging.getLogger(__name__)

ROWS_PER_SALT = 50_000
SAMPLE_SHARE = 0.01
# Any further key holds under 0.5% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 200


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` of any size that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to compute,
    pass its source table as ``sample_from`` to sample that for hot keys instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if is_small(rows) or fits_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    hot_keys = _detect_hot_keys(
        rows if sample_from is None else sample_from, _hash_keys(rows, keys)
    )
    return _salted_join(rows, lookup, keys, how, hot_keys, {})


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join in which either side may be skewed.

    If given, ``sample_from`` is sampled for hot keys instead of ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    if (
        (is_small(left) and is_small(right))
        or fits_broadcast(right)
        or (how == "inner" and fits_broadcast(left))
    ):
        return left.join(right, list(keys), how)
    for key in keys:
        right = right.filter(F.col(key).isNotNull())
    key_hash = _hash_keys(left, keys)
    left_hot_keys = _detect_hot_keys(
        left if sample_from is None else sample_from, key_hash
    )
    right_hot_keys = _detect_hot_keys(right, key_hash)
    # A key that is hot on both sides is distributed on its larger side and replicated on the other.
    left_hot_keys = {
        key: num_salts
        for key, num_salts in left_hot_keys.items()
        if num_salts >= right_hot_keys.get(key, 0)
    }
    right_hot_keys = {
        key: num_salts
        for key, num_salts in right_hot_keys.items()
        if key not in left_hot_keys
    }
    return _salted_join(left, right, keys, how, left_hot_keys, right_hot_keys)


def shuffle_hash_join(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide ``rows`` to a narrow table with a few numeric values per key. Assumes no key skew.

    Each task hashes its partition of ``build_side``, so the wide rows are streamed without sorting or buffering.
    """
    skip_hint = is_small(rows) or fits_broadcast(build_side)
    return rows.join(
        build_side if skip_hint else build_side.hint("shuffle_hash"), list(keys)
    )


def restrict_to_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, which may be of any size and contain duplicates."""
    distinct_keys = keys_df.select(*keys).distinct()
    if not is_small(rows):
        distinct_keys = materialize_for_size_stats(distinct_keys)
    return lookup_join(rows, distinct_keys, keys, "left_semi").select(*rows.columns)


def with_group_values(
    rows: DataFrame, values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``values``, which must have at most one row per group. Unmatched rows get nulls.

    Without grouping columns, ``values`` has at most one row, which is added as literal columns.
    """
    if by:
        return lookup_join(rows, materialize(values), by, "left")
    first_row = values.first() or [None] * len(values.columns)
    return rows.withColumns(
        {
            f.name: F.lit(value).cast(f.dataType)
            for f, value in zip(values.schema, first_row)
        }
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def row_salt_hash(df: DataFrame) -> Column:
    """Return a hash that spreads a hot key's rows, even exact duplicates, and is stable across task retries."""
    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting integers to bigint so that hashes match across integer widths."""
    key_types = {key: df.schema[key].dataType for key in keys}
    cast_types = {
        key: "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for key, dtype in key_types.items()
    }
    return F.xxhash64(
        *[F.col(key).try_cast(dtype) for key, dtype in cast_types.items()]
    )


def _detect_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts that it needs."""
    if is_small(df):
        return {}
    sampled_per_salt = ROWS_PER_SALT * SAMPLE_SHARE
    counts = (
        df.select(key_hash.alias("key"))
        .sample(SAMPLE_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") > sampled_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    max_salts = 4 * shuffle_partitions(df.sparkSession)
    return {
        key: min(math.ceil(count / sampled_per_salt), max_salts)
        for key, count in hot_keys.collect()
    }


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: Mapping[int, int],
    right_hot_keys: Mapping[int, int],
) -> DataFrame:
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys), how)
    logger.info(
        "Salting %d hot values of %s",
        len(left_hot_keys) + len(right_hot_keys),
        ", ".join(keys),
    )
    key_hash = _hash_keys(left, keys)
    left = _with_salt(left, key_hash, dealt=left_hot_keys, copied=right_hot_keys)
    right = _with_salt(right, key_hash, dealt=right_hot_keys, copied=left_hot_keys)
    joined = left.join(right.withColumn("_matched", F.lit(True)), [*keys, "_salt"], how)
    if how == "left" and right_hot_keys:
        # A replicated left row is known to match under some salt, so drop its unmatched replicas.
        joined = joined.filter(
            F.col("_matched").isNotNull() | ~key_hash.isin(*right_hot_keys)
        )
    return joined.drop("_salt", "_matched")


def _with_salt(
    df: DataFrame, key_hash: Column, dealt: Mapping[int, int], copied: Mapping[int, int]
) -> DataFrame:
    salt_counts = {**dealt, **copied}
    num_salts = F.create_map(
        *[F.lit(item).cast("long") for entry in salt_counts.items() for item in entry]
    )[key_hash]
    zero = F.lit(0).cast("long")
    row_salts = (
        F.when(
            key_hash.isin(list(dealt)), F.array(F.pmod(row_salt_hash(df), num_salts))
        )
        .when(key_hash.isin(list(copied)), F.sequence(zero, num_salts - 1))
        .otherwise(F.array(zero))
    )
    return df.withColumn("_salt", row_salts).withColumn("_salt", F.explode("_salt"))
