"""A stored table with one current row per key, where the cost of an upsert scales with the batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escapecast.operators.relational import first_per_key
from escapecast.sources.loads import LOAD_COLUMN
from escapecast.sources.store import MOST_LOADS, StoredTable


class UpsertTable(StoredTable):
    """Merge-on-read table that appends changes, reads the latest row per key and periodically compacts loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        split_by: Sequence[str] = (),
        most_loads: int = MOST_LOADS,
    ) -> None:
        super().__init__(spark, path, schema, split_by)
        self.keys = tuple(keys)
        self.most_loads = most_loads

    def upsert(self, changes_df: DataFrame, tag: str | None = None) -> None:
        """Idempotently insert or overwrite rows. ``changes_df`` must have at most one row per key."""
        self.append(changes_df, tag)
        self.compact(self.most_loads)

    def _current(self, loaded_df: DataFrame) -> DataFrame:
        return first_per_key(loaded_df, self.keys, [-F.col(LOAD_COLUMN)]).drop(
            LOAD_COLUMN
        )
