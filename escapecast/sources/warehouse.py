"""Ad hoc SQL queries over named tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def scan_catalog(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run parameterized SQL over catalog tables and views. Each ``:name`` is bound as a value, never as SQL."""
    return spark.sql(statement, args=dict(parameters or {}))
