"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from escapecast.functions.records import ISO_TIMESTAMP_OPTIONS


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        """Return a reader with an explicit schema, avoiding a schema inference pass."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output path already exists."""
        return df.write.format(self.name).options(**self.write_options)


# Escape quotes by doubling them, per RFC 4180. An explicit line separator preserves carriage returns in values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json", read_options={"mode": "FAILFAST"}, write_options=ISO_TIMESTAMP_OPTIONS
)
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Use a sentinel that never occurs in the data to distinguish quoted empty strings from nulls.
        "nullValue": "\uffff",
    },
    # Cap the file size because a multi-line CSV file is not splittable and is read by a single task.
    write_options={
        **_CSV_DIALECT,
        **ISO_TIMESTAMP_OPTIONS,
        "maxRecordsPerFile": "1000000",
    },
)


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    line_sep: str = "\n",
) -> DataFrame:
    """Recursively read all CSV files under ``paths`` into one DataFrame.

    Values may span lines, and empty values are read as null. A header or value that does not match
    ``schema`` fails the job instead of misaligning columns or dropping data.
    """
    reader = CSV.reader(spark, schema).options(
        recursiveFileLookup="true", lineSep=line_sep, nullValue=""
    )
    return reader.load(paths if isinstance(paths, str) else list(paths))


def scan_documents(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    predicate: Column | None = None,
    fields: Sequence[str] = ("*",),
) -> DataFrame:
    """Recursively read all JSON Lines collections under ``paths`` into one DataFrame.

    Fields are matched by name, and missing fields are null. Only the fields referenced by
    ``predicate`` and ``fields`` are parsed.
    """
    reader = JSON.reader(spark, schema).options(recursiveFileLookup="true")
    documents = reader.load(paths if isinstance(paths, str) else list(paths))
    return (documents if predicate is None else documents.filter(predicate)).select(
        *fields
    )
