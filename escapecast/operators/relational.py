"""General-purpose DataFrame operators shared by the jobs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select each configured column once, stripping the qualifier from names like ``details.sr_number``."""
    return df.select(
        *dict.fromkeys(name.rpartition(".")[2].strip() for name in columns)
    )


def where_equal(df: DataFrame, **wanted: object) -> DataFrame:
    """Apply optional equality filters, skipping those whose value is ``None``."""
    for column, value in wanted.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by`` (ascending, nulls first), with optional per-key ``aggregates``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"),
        *aggregates,
    )
    output_cols = [name if name in keys else f"_first.{name}" for name in df.columns]
    return first_rows.select(*output_cols, *first_rows.columns[len(keys) + 1 :])


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), count_col: str = "count"
) -> DataFrame:
    """Count the occurrences of each non-null value per group."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias(count_col))
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_named_values(
    values: dict[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator column that unpivots ``values`` into one ``(name_col, value_col)`` row per entry."""
    stack_args = [arg for key, column in values.items() for arg in (F.lit(key), column)]
    return F.stack(F.lit(len(values)), *stack_args).alias(name_col, value_col)


def lookup_by_key(
    key: Column, mapping: Mapping[int, object], value_type: str
) -> Column:
    """Look up an integer key in a small mapping, such as per-cluster settings, returning null if it is absent.

    The mapping is embedded in the plan as a single literal.
    """
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")[
        key.cast("string")
    ]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
    )


def local_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a log entry. Uses Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    if not records:
        return empty_table(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
