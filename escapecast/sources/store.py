"""File-based job output tables, partitioned by business unit, product family, project or cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from escapecast.functions.naming import folder_name
from escapecast.operators.joins import null_safe_join, row_salt_hash
from escapecast.operators.relational import empty_table, first_per_key
from escapecast.operators.sizing import is_small
from escapecast.sources.formats import PARQUET, FileFormat
from escapecast.sources.loads import (
    REPLACE_ALL,
    LOAD_COLUMN,
    Load,
    list_active_loads,
    latest_load,
    new_load,
)

# Frequently written tables are compacted above this many loads, since each load adds a file to every read.
MOST_LOADS = 32


class StoredTable:
    """A table laid out as ``<path>/load=<n>/by_<column>=<value>/``. Every write is atomic.

    The ``split_by`` columns are also stored in the data files, so each file is self-contained and
    values are not limited by directory naming rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.split_by = tuple(split_by)
        self.file_format = file_format
        self._folders = [f"by_{column}" for column in self.split_by]

    def latest_load(self) -> Load | None:
        """Return the latest committed load, even if it is empty, or ``None`` if there is none."""
        return latest_load(self.spark, self.path)

    def read(self, parts: Sequence[object] | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written.

        ``parts`` lists values of the first ``split_by`` column; only those partitions are read.
        """
        return self._current(self.read_with_loads(parts))

    def read_with_loads(self, parts: Sequence[object] | None = None) -> DataFrame:
        """Like ``read``, but include a ``load`` column with the number of the load that wrote each row."""
        fields = [*self.schema.fields, StructField(LOAD_COLUMN, LongType())]
        loads = list_active_loads(self.spark, self.path)
        if not loads:
            return empty_table(self.spark, StructType(fields))
        read_schema = StructType(
            fields + [StructField(name, StringType()) for name in self._folders]
        )
        reader = self.file_format.reader(self.spark, read_schema).option(
            "basePath", self.path
        )
        df = reader.load([load.folder for load in loads])
        last_overwrites = {
            partition: load.number for load in loads[1:] for partition in load.replaces
        }
        for partition, load_number in last_overwrites.items():
            df = df.filter(
                ~self._in_parts([partition]) | (F.col(LOAD_COLUMN) >= load_number)
            )
        if parts is not None:
            df = df.filter(self._in_parts(parts))
        return df.select(*self.schema.names, LOAD_COLUMN)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows without modifying existing ones. The ``tag`` is recorded with the load."""
        self._write(df, replaces=(), tag=tag)

    def append_unique(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> None:
        """Deduplicate on ``keys``, keeping the first row by ``order_by``, and append the rows with new keys."""
        self.append(self.missing(first_per_key(df, keys, order_by), keys))

    def missing(
        self, df: DataFrame, keys: Sequence[str], parts: Sequence[object] | None = None
    ) -> DataFrame:
        """Return the rows whose key is not yet stored; ``parts`` limits the lookup to those partitions."""
        existing_keys = self.read(parts).select(*keys)
        if any(self.schema[key].nullable for key in keys):
            return null_safe_join(df, existing_keys, keys, "left_anti")
        # A plain equi-join can reuse the partitioning of a DataFrame that was just grouped by these keys.
        return df.join(existing_keys, list(keys), "left_anti")

    def replace(
        self,
        df: DataFrame,
        parts: Sequence[str | int] | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``parts``, even those with no rows in ``df``.

        Rows for other partitions are ignored. With ``order_by``, each directory is sorted when its files
        are read in file name order.
        """
        if parts is not None:
            df = df.filter(F.col(self.split_by[0]).isin(list(parts)))
        self._write(df, REPLACE_ALL if parts is None else list(parts), order_by)

    def compact(self, max_loads: int = 1) -> None:
        """Merge the most recent loads into one if the table has more than ``max_loads``, to keep reads cheap.

        An older load is included only once the newer ones cover as many writes as it does. Each row is therefore
        rewritten a logarithmic number of times, and a few new rows do not trigger a rewrite of the full history.
        """
        loads = list_active_loads(self.spark, self.path)
        if len(loads) <= max_loads:
            return
        bounds, num_retained = [0, *[load.number for load in loads]], max_loads - 1
        while (
            num_retained
            and bounds[num_retained] - bounds[num_retained - 1]
            <= bounds[-1] - bounds[num_retained]
        ):
            num_retained -= 1
        if not num_retained or any(load.replaces for load in loads[num_retained:]):
            self._write(self.read(), REPLACE_ALL, tag=loads[-1].tag)
        else:
            recent_df = self._current(
                self.read_with_loads().filter(F.col(LOAD_COLUMN) > bounds[num_retained])
            )
            self._write(
                recent_df, (), tag=loads[-1].tag, merges_from=bounds[num_retained] + 1
            )

    def _current(self, df: DataFrame) -> DataFrame:
        return df.drop(LOAD_COLUMN)

    def _write(
        self,
        df: DataFrame,
        replaces: str | Sequence[str | int],
        order_by: Sequence[str] = (),
        tag: str | None = None,
        merges_from: int | None = None,
    ) -> None:
        output_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            *[
                folder_name(F.col(column)).alias(alias)
                for column, alias in zip(self.split_by, self._folders)
            ],
        )
        with new_load(self.spark, self.path, replaces, tag, merges_from) as load_dir:
            repartitioned = repartition_for_write(output_df, self._folders, order_by)
            self.file_format.writer(repartitioned).partitionBy(*self._folders).save(
                load_dir
            )

    def _in_parts(self, parts: Sequence[object]) -> Column:
        return F.col(self._folders[0]).isin(
            [folder_name(F.lit(partition)) for partition in parts]
        )


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that small output partitions get one file each and large ones are written by many tasks."""
    if order_by:
        salted = df.withColumn("_scatter", row_salt_hash(df)).repartitionByRange(
            *partition_cols, *order_by, "_scatter"
        )
        return salted.drop("_scatter").sortWithinPartitions(*partition_cols, *order_by)
    if not partition_cols:
        return df
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return df.hint("rebalance", *partition_cols)


def overwrite_table(df: DataFrame, path: str, *split_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path, df.schema, split_by)
    table.replace(df)
    return table.read()
