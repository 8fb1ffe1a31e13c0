"""Stable, balanced sharding using Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has a preference order over the slots of a prime-sized lookup table, derived only from its name. Shards
claim their next free slot in round-robin order, so slots are evenly distributed, and adding or removing a shard
reassigns few slots beyond its own. Assigning a row takes one hash and one lookup in the broadcast table.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.llm.corpus import wrap_rows, unwrap_rows
from escapecast.operators.relational import local_table

SLOTS = 65_537
# Limits the broadcast size, while still keeping 10,000 shards within 1% of their target share.
MOST_SLOTS = 1_048_573


def make_shard_names(num_shards: int) -> list[str]:
    """Return shard names that remain stable when more shards are added."""
    return [f"shard-{index:05}" for index in range(num_shards)]


def build_lookup_table(
    shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS
) -> list[str]:
    """Return the shard assigned to each slot. Pass a mapping to weight shards by slots claimed per round."""
    weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    schedule = [name for name in sorted(weights) for _ in range(weights[name])]
    if not 2 <= slots <= MOST_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MOST_SLOTS}")
    if not 0 < len(schedule) <= slots:
        raise ValueError(
            "there must be at least one shard, and a slot for every claim of a turn"
        )
    preferences = {name: _iter_preferred_slots(name, slots) for name in weights}
    lookup_table = [None] * slots
    for name in islice(cycle(schedule), slots):
        lookup_table[
            next(slot for slot in preferences[name] if lookup_table[slot] is None)
        ] = name
    return lookup_table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str] | Mapping[str, int],
    key_col: str = "doc_id",
    slots: int = SLOTS,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on the key cast to a string, so equal keys share a slot, as do all null keys.
    No other column is read, and empty input produces empty output.
    """
    lookup_df = local_table(
        df.sparkSession,
        "slot int, shard string",
        enumerate(build_lookup_table(shards, slots)),
    )
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(slots)).cast("int")
    sharded_df = wrap_rows(df, slot=slot).join(F.broadcast(lookup_df), "slot")
    return unwrap_rows(sharded_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new ``output_dir`` as Parquet, partitioned as ``shard=<name>/``, and read them back.

    A large shard, such as one with a hot key, is written by multiple tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _iter_preferred_slots(name: str, slots: int) -> Iterator[int]:
    """Yield a shard's slots in preference order. The slot count is prime, so any step size visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return (position % slots for position in count(offset, step))
