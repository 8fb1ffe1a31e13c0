"""Naming conventions for storing business unit and project data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_NAME_LENGTH = 16
_MAX_FOLDER_NAME_LENGTH = 120


def short_name(bu_name: Column) -> Column:
    """Return a business unit's display code: uppercase, no spaces, at most 16 characters. Codes may collide."""
    return F.substring(F.upper(F.translate(bu_name, " ", "")), 1, SHORT_NAME_LENGTH)


def target_name(bu_name: Column) -> Column:
    """Uppercase a business unit name and replace spaces with underscores."""
    return F.upper(F.translate(bu_name, " ", "_"))


def collection_name(project: Column) -> Column:
    """Replace dots in a project name with underscores. The resulting names may collide."""
    return F.translate(project, ".", "_")


def folder_name(value: Column) -> Column:
    """Encode a value with arbitrary characters as a short, unique ASCII folder name."""
    text = value.cast("string")
    escaped = F.replace(
        F.translate(F.url_encode(text), "%", "~"), F.lit("*"), F.lit("~2A")
    )
    return (
        F.when(text == "", "~empty")
        .when(
            F.length(escaped) > _MAX_FOLDER_NAME_LENGTH,
            F.concat(F.lit("~long-"), F.sha2(text, 256)),
        )
        .otherwise(F.coalesce(escaped, F.lit("~null")))
    )
