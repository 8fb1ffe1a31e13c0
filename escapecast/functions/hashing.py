"""Seeded pseudo-random values that depend only on a row's key.

``rand(seed)`` depends on partitioning, so a task retry or a different file layout can change
its output. Hashing the key is deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BUCKETS = 1000
_MANTISSA_BITS = 53


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the keys. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic value uniformly distributed over [0, 1)."""
    bits = F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def category_bucket(
    feature_name: Column, category: Column, num_buckets: int = HASH_BUCKETS
) -> Column:
    """Hash a category into one of ``num_buckets`` buckets per feature. No vocabulary is required."""
    return F.pmod(F.xxhash64(feature_name, category), F.lit(num_buckets)).cast("int")
