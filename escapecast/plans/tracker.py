"""Parse raw tracker text exports into typed, labelled defect records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.functions.dates import parse_date
from escapecast.functions.numbers import parse_decimal, parse_integer
from escapecast.operators.relational import first_per_key
from escapecast.plans.audit import first_conversions
from escapecast.plans.defects import get_first_records, sanitize_descriptions
from escapecast.sources.exports import export_rows
from escapecast.sources.store import overwrite_table
from escapecast.sources.tables import read_table, read_tables
from escapecast.sources.tracker import (
    DumpLayout,
    read_export_lines,
    scan_delimited_dump,
)
from escapecast.workspace import materialize, resolve_output_dir

RECORD_KEY = ("export_id", "line_no")


def cast_fields(records: DataFrame) -> DataFrame:
    """Cast the severity, ticket count and submission date of repaired records, and count parse failures.

    Blank numeric fields default to 0. Unparseable values become null; no rows are dropped.
    """
    field_casts = {
        "severity": ("severity_code", parse_integer(F.col("severity"), blank=0)),
        "tickets": ("tickets_count", parse_decimal(F.col("tickets"), blank=0.0)),
        "submitted": ("submitted_on", parse_date(F.trim("submitted"))),
    }
    parse_error_flags = [
        F.when((F.trim(source_col) != "") & F.col(target_col).isNull(), 1).otherwise(0)
        for source_col, (target_col, _) in field_casts.items()
    ]
    typed_cols = dict(field_casts.values())
    return records.withColumns(typed_cols).select(
        *RECORD_KEY,
        "identifier",
        *typed_cols,
        sum(parse_error_flags).alias("bad_fields"),
    )


def label_records(
    records: DataFrame, defects: DataFrame, audit: DataFrame
) -> DataFrame:
    """Deduplicate exported defects, then add their stored descriptions and labels derived from the audit log."""
    defect_cols = ["identifier", "project", "component", "state"]
    deduplicated = first_per_key(
        records.select(*defect_cols, *RECORD_KEY), ["identifier"], RECORD_KEY
    )
    texts = get_first_records(defects, "headline", "description")
    return (
        deduplicated.join(texts, "identifier", "left")
        .join(first_conversions(audit), "identifier", "left")
        .withColumns(sanitize_descriptions())
        .select(
            *defect_cols,
            "headline",
            "description",
            F.col("converted_at").isNotNull().cast("int").alias("label"),
            F.col("converted_at").cast("date").alias("conversion_date"),
        )
    )


def ingest_tracker_dump(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: str | None = None,
    separator: str = DumpLayout.separator,
    id_prefix: str = DumpLayout.id_prefix,
    fields: Sequence[str] = DumpLayout.fields,
) -> DataFrame:
    """Repair the tracker exports, write valid records as CSV and quarantine invalid ones.

    Reads from the ``text_files`` path if given, otherwise from the ``tracker_dump`` table.
    Returns both valid and invalid records.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lines = (
        read_export_lines(spark, text_files)
        if text_files
        else read_table(spark, data_dir, "tracker_dump")
    )
    records = _repair_and_quarantine(
        lines, DumpLayout(separator, id_prefix, tuple(fields)), output_root
    )
    export_rows(
        records.filter("valid").select(*RECORD_KEY, *fields),
        f"{output_root}/tracker_records",
    )
    return records


def type_tracker_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text fields of valid tracker records to numbers and dates without failing on malformed values."""
    return cast_fields(
        scan_delimited_dump(read_table(spark, data_dir, "tracker_dump")).filter("valid")
    )


def assemble_labelled_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labelled training records from the raw exports and write them partitioned by project."""
    output_root = resolve_output_dir(spark, output_dir)
    lines, defects, audit = read_tables(
        spark, data_dir, "tracker_dump", "defects", "defect_audit"
    )
    labelled = label_records(
        _repair_and_quarantine(lines, DumpLayout(), output_root).filter("valid"),
        defects,
        audit,
    )
    return overwrite_table(labelled, f"{output_root}/labelled_defects", "project")


def _repair_and_quarantine(
    lines: DataFrame, layout: DumpLayout, output_dir: str
) -> DataFrame:
    """Repair and materialize the exports for reuse, write invalid records to quarantine and return all records."""
    records = materialize(scan_delimited_dump(lines, layout))
    export_rows(
        records.filter(~F.col("valid")).drop("valid"),
        f"{output_dir}/invalid_tracker_records",
    )
    return records
