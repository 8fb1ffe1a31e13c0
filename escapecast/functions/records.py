"""Convert rows to and from JSON documents with ISO dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's default format only has millisecond precision.
ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json_document(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), ISO_TIMESTAMP_OPTIONS)


def from_json_document(document: Column, schema: StructType | str) -> Column:
    """Parse a JSON object into a struct. Fields are matched by name, and missing fields are null."""
    return F.from_json(document, schema)


def row_digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest for exact, null-safe row comparison."""
    return F.unhex(F.sha2(to_json_document(*columns), 256))
