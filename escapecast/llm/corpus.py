"""Helpers for reading corpus tables, and column expressions shared by the operators."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.operators.sizing import input_bytes
from escapecast.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_BYTES_PER_TASK = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table with all columns present in its files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input of at most two splits across the available cores. Larger inputs are never shuffled."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    num_partitions = min(
        math.ceil(size_bytes / _MIN_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= 2 * split_bytes
        else df
    )


def select_as(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, aliased to their keyword names."""
    return df.select(*[column.alias(name) for name, column in columns.items()])


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct so that the added ``columns`` cannot clash with input column names."""
    return select_as(df, row=F.struct("*"), **columns)


def unwrap_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by ``wrap_rows``, adding or replacing the given columns."""
    row = reduce(
        lambda acc, field: acc.withField(*field), columns.items(), F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas or pushed-down filters use it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
