"""Parse the tracker's delimited text exports, reassembling multiline records."""

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escapecast.operators.ranking import row_numbers

# Lines are partitioned into blocks of this size so that a large export is distributed across tasks.
LINES_PER_BLOCK = 8192

_NUMBERED_FILE_PATTERN = r"(0|[1-9][0-9]*)\.txt"


@dataclass(frozen=True)
class DumpLayout:
    """Export file format: the field separator, the id prefix that starts a record, and the field names."""

    separator: str = "##FS##"
    id_prefix: str = "DFT"
    fields: tuple[str, ...] = (
        "identifier",
        "project",
        "component",
        "severity",
        "state",
        "submitted",
        "tickets",
        "release_note",
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text exports as ``export_id, line_no, line_text``. Large files are read in parallel splits.

    A numeric file name, such as ``1307.txt``, is used as the export id; duplicates raise ``ValueError``.
    Other files use a hash of the full path, so identical names in different directories do not collide.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    name_counts = Counter(file.rpartition("/")[2] for file in raw_df.inputFiles())
    if duplicates := [
        name
        for name, n in name_counts.items()
        if n > 1 and re.fullmatch(_NUMBERED_FILE_PATTERN, name)
    ]:
        raise ValueError(
            f"several files claim the same export id: {', '.join(sorted(duplicates))}"
        )
    file_number = F.regexp_extract(
        "_metadata.file_name", rf"\A{_NUMBERED_FILE_PATTERN}\z", 1
    ).try_cast("long")
    lines_df = raw_df.select(
        F.coalesce(file_number, F.xxhash64("_metadata.file_path")).alias("export_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_df = row_numbers(
        lines_df, ["export_id"], ["split_start", "read_order"], "line_no"
    )
    return numbered_df.select("export_id", "line_no", "line_text")


def scan_delimited_dump(
    lines_df: DataFrame, layout: DumpLayout = DumpLayout()
) -> DataFrame:
    """Parse export lines into one row per record, with a string column for each field.

    Commas are first replaced with spaces and quotes are removed. A record is ``valid`` if it starts
    with the id prefix and its field count matches the layout. Missing and empty fields are null.
    """
    cleaned_df = lines_df.withColumn("line_text", F.translate("line_text", ",'\"", " "))
    records_df = _merge_continuation_lines(cleaned_df, layout.id_prefix)
    escaped_separator = "".join(f"\\x{{{ord(char):x}}}" for char in layout.separator)
    split_df = records_df.withColumn("pieces", F.split("text", escaped_separator, -1))
    field_count = F.size("pieces")
    return split_df.select(
        "export_id",
        "line_no",
        field_count.alias("field_count"),
        (
            F.col("text").startswith(layout.id_prefix)
            & (field_count == len(layout.fields))
        ).alias("valid"),
        *[
            F.nullif(F.get("pieces", index), F.lit("")).alias(name)
            for index, name in enumerate(layout.fields)
        ],
    )


def _merge_continuation_lines(lines_df: DataFrame, id_prefix: str) -> DataFrame:
    """Append each continuation line to the preceding line, separated by a space.

    The record start is forward-filled within each block, falling back to the last start in earlier blocks.
    Lines before the first start have a null start and form the export's first record. Each record is one
    row and must fit in a task's memory, as must an entire export if no line starts with the prefix.
    """
    blocks_df = lines_df.withColumns(
        {
            "block": F.expr(f"line_no div {LINES_PER_BLOCK}"),
            "start": F.when(F.col("line_text").startswith(id_prefix), F.col("line_no")),
        }
    )
    prior_blocks_window = (
        Window.partitionBy("export_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts_df = (
        blocks_df.groupBy("export_id", "block")
        .agg(F.max("start").alias("last_start"))
        .select(
            "export_id",
            "block",
            F.max("last_start").over(prior_blocks_window).alias("carried_start"),
        )
    )
    block_window = Window.partitionBy("export_id", "block").orderBy("line_no")
    record_start = F.coalesce(F.max("start").over(block_window), "carried_start")
    filled_df = blocks_df.join(prior_starts_df, ["export_id", "block"]).withColumn(
        "start", record_start
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return filled_df.groupBy("export_id", "start").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines["line_text"], " ").alias("text"),
    )
