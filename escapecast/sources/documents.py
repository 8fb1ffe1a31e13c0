"""Bulk loads into a collection of JSON documents that has required fields and a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.sources.store import StoredTable
from escapecast.workspace import materialize

INSERTED = "inserted"
INCOMPLETE = "incomplete"
DUPLICATE_KEY = "duplicate_key"


def append_documents(
    records: DataFrame,
    collection: StoredTable,
    rejects: StoredTable,
    unique_key: str,
    required: Sequence[str],
    record_id: str = "record_id",
) -> None:
    """Append the acceptable records, and write each of the others to ``rejects`` with its ``status``.

    A record is ``incomplete`` if a required field is null. Of the complete records with one key
    that is not stored yet, the lowest ``record_id`` is inserted; the rest are ``duplicate_key``.
    Records that an earlier attempt already filed are skipped, so a retry files each record once.
    """
    is_complete = F.lit(True)
    for name in required:
        is_complete &= F.col(name).isNotNull()
    filed = collection.read().select(record_id).union(rejects.read().select(record_id))
    fresh = records.join(filed, record_id, "left_anti")
    offered = (
        fresh.filter(is_complete)
        .groupBy(unique_key)
        .agg(F.min(record_id).alias(record_id))
    )
    winners = collection.missing(offered, [unique_key]).select(record_id)
    # The losers are usually few, so knowing their number lets the wide records skip the shuffle.
    losers = materialize(
        fresh.filter(is_complete)
        .select(record_id)
        .join(winners, record_id, "left_anti")
    )
    status = (
        F.when(~is_complete, INCOMPLETE)
        .when(F.col("_lost"), DUPLICATE_KEY)
        .otherwise(INSERTED)
    )
    sorted_out = fresh.join(
        losers.withColumn("_lost", F.lit(True)), record_id, "left"
    ).withColumn("status", status)
    rejects.append(sorted_out.filter(F.col("status") != INSERTED))
    collection.append(sorted_out.filter(F.col("status") == INSERTED))
