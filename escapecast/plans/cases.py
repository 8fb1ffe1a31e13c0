"""Extracts of support cases, their incidents and their notes.

A service request (SR) has rows in ``case_details`` and versions in ``incidents``. Notes join to it
on case number or incident id. Cases that receive automated alerts account for a large share of all
notes, so every join to the notes must handle key skew. Date ranges include the full start and end
days, and a bound of ``None`` leaves that side open.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import HISTORY_END, HISTORY_START, REFRESH_START
from escapecast.functions.dates import in_date_range
from escapecast.functions.text import strip_nul
from escapecast.operators.joins import lookup_join, restrict_to_keys, skew_safe_join
from escapecast.operators.relational import project_columns, where_equal
from escapecast.sources.exports import export_rows
from escapecast.sources.formats import scan_csv
from escapecast.sources.tables import SCHEMAS, read_table, read_tables
from escapecast.workspace import materialize, resolve_output_dir

CASE_COLUMNS = (
    "details.product_family",
    "details.sr_number",
    "details.case_number",
    "details.hardware_family",
    "details.rma_count",
    "details.created_at",
    "details.problem_summary",
)
NOTE_TEXT = ("note_type", "notes", "notes_detail")
FAMILY = "product_family"


def in_family(family: str | None, column: str = FAMILY) -> Column:
    """Build a predicate matching ``family``, or any non-null family if it is ``None``."""
    return F.col(column).isNotNull() if family is None else F.col(column) == family


def with_returns(details: DataFrame) -> DataFrame:
    """Filter to case rows with at least one product return."""
    return details.filter(F.col("rma_count") > 0)


def cases_with_returns(
    details: DataFrame,
    family: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter case rows with returns by product family and creation date range."""
    return with_returns(details).filter(
        in_family(family) & in_date_range("created_at", start, end)
    )


def changed_cases_with_returns(
    details: DataFrame,
    incidents: DataFrame,
    family: str | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Filter to a family's case rows with returns whose incident has a version updated in a date range."""
    updated_incidents = incidents.filter(in_date_range("updated_at", start, end))
    service_requests = updated_incidents.select(
        F.col("incident_number").alias("sr_number")
    )
    return restrict_to_keys(
        cases_with_returns(details, family), service_requests, ["sr_number"]
    )


def family_cases(details: DataFrame, family: str | None = None) -> DataFrame:
    """Select the distinct (family, case number) pairs for cases with returns."""
    valid_cases = cases_with_returns(details, family).filter(
        F.col("case_number").isNotNull()
    )
    return valid_cases.select(FAMILY, "case_number").distinct()


def clean_notes(notes: DataFrame) -> DataFrame:
    """Strip NUL characters from the note text columns."""
    return notes.withColumns({name: strip_nul(F.col(name)) for name in NOTE_TEXT})


def notes_for_cases(
    notes: DataFrame,
    cases: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Join ``cases``, which can be any size, to their cleaned notes updated in a date range."""
    note_texts = clean_notes(
        notes.filter(in_date_range("updated_at", start, end))
    ).select("case_number", *NOTE_TEXT)
    return skew_safe_join(note_texts, cases, ["case_number"]).select(
        *cases.columns, *NOTE_TEXT
    )


def case_note_bundle(cases: DataFrame, notes: DataFrame) -> DataFrame:
    """Left join distinct cases to their cleaned notes; a case without notes keeps one row."""
    distinct_cases = cases.select(FAMILY, "sr_number", "case_number").distinct()
    note_texts = clean_notes(notes).select("case_number", *NOTE_TEXT)
    bundle = skew_safe_join(distinct_cases, note_texts, ["case_number"], "left")
    return bundle.select(*distinct_cases.columns, *NOTE_TEXT)


def cases_join_notes(details: DataFrame, notes: DataFrame) -> DataFrame:
    """Return distinct (case, note text) pairs. Both sides are deduplicated first to limit join fan-out."""
    cases = details.select(
        "sr_number", "case_number", FAMILY, "created_at", "problem_summary"
    ).distinct()
    note_texts = (
        restrict_to_keys(notes, details, ["case_number"])
        .select("case_number", *NOTE_TEXT)
        .distinct()
    )
    return skew_safe_join(note_texts, cases, ["case_number"], sample_from=notes).select(
        *cases.columns, *NOTE_TEXT
    )


def incidents_left_notes(
    incidents: DataFrame,
    notes: DataFrame,
    incident_keys: DataFrame,
    only_listed: bool = False,
) -> DataFrame:
    """Left join case notes to the incidents whose ``incident_id`` is in ``incident_keys``.

    Other incident rows are kept with null note columns, or dropped if ``only_listed`` is true.
    """
    columns = ["incident_id", "incident_number", "case_number", "incident_status"]
    flags = (
        incident_keys.select("incident_id").distinct().withColumn("listed", F.lit(True))
    )
    flagged = lookup_join(
        incidents.select(*columns),
        flags,
        ["incident_id"],
        "inner" if only_listed else "left",
    )
    with_join_key = flagged.withColumn(
        "note_case", F.when(F.col("listed"), F.col("case_number"))
    )
    note_texts = notes.select(F.col("case_number").alias("note_case"), *NOTE_TEXT)
    joined = skew_safe_join(with_join_key, note_texts, ["note_case"], "left")
    return joined.select(
        *columns, F.col("listed").isNotNull().alias("listed"), *NOTE_TEXT
    )


def incident_case_numbers(incidents: DataFrame, incident_keys: DataFrame) -> DataFrame:
    """Map each ``incident_id`` in ``incident_keys`` to its distinct case numbers across all versions."""
    return restrict_to_keys(
        incidents.select("incident_id", "case_number"), incident_keys, ["incident_id"]
    ).distinct()


def notes_for_incidents(notes: DataFrame, incident_cases: DataFrame) -> DataFrame:
    """Join notes to the given incidents on incident id, taking the case number from the incident."""
    incident_notes = notes.select(
        F.col("source_object_id").alias("incident_id"), *NOTE_TEXT, "updated_at"
    )
    joined = skew_safe_join(incident_notes, incident_cases, ["incident_id"])
    return joined.select(*incident_cases.columns, *NOTE_TEXT, "updated_at")


def family_case_history(
    details: DataFrame,
    incidents: DataFrame,
    notes: DataFrame,
    family: str | None = None,
) -> DataFrame:
    """Join a hardware family's case rows to their incident versions and incident notes.

    Notes are joined last so that their text is shuffled at most once.
    """
    cases = details.filter(in_family(family, "hardware_family"))
    versions = incidents.select(
        "incident_id", F.col("incident_number").alias("sr_number")
    )
    note_texts = notes.select(
        F.col("source_object_id").alias("incident_id"), "notes", "notes_detail"
    )
    history = skew_safe_join(
        skew_safe_join(cases, versions, ["sr_number"]), note_texts, ["incident_id"]
    )
    return history.select(
        "hardware_family",
        *[name for name in details.columns if name != "hardware_family"],
        F.col("sr_number").alias("incident_number"),
        "notes",
        "notes_detail",
    )


def extract_cases_with_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    start: date | None = HISTORY_START,
    end: date | None = HISTORY_END,
    columns: Sequence[str] = CASE_COLUMNS,
) -> DataFrame:
    """Export cases with returns created in a date range, partitioned by product family."""
    cases = cases_with_returns(
        read_table(spark, data_dir, "case_details"), family, start, end
    )
    return _export_cases(
        cases,
        columns,
        f"{resolve_output_dir(spark, output_dir)}/cases_with_returns",
        family,
    )


def refresh_cases_with_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    start: date | None = REFRESH_START,
    end: date | None = HISTORY_END,
    columns: Sequence[str] = CASE_COLUMNS,
) -> DataFrame:
    """Export cases with returns whose incident was updated in a date range, partitioned by product family."""
    details, incidents = read_tables(spark, data_dir, "case_details", "incidents")
    cases = changed_cases_with_returns(details, incidents, family, start, end)
    return _export_cases(
        cases, columns, f"{resolve_output_dir(spark, output_dir)}/changed_cases", family
    )


def refresh_case_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    start: date | None = REFRESH_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Export notes updated in a date range for cases with returns, partitioned by product family."""
    details, notes = read_tables(spark, data_dir, "case_details", "case_notes")
    updated_notes = materialize(
        notes_for_cases(notes, family_cases(details, family), start, end)
    )
    export_rows(
        updated_notes,
        f"{resolve_output_dir(spark, output_dir)}/changed_notes",
        FAMILY,
        family,
    )
    return updated_notes


def export_case_note_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    start: date | None = HISTORY_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Export cases with returns created in a date range and all their notes, partitioned by product family."""
    details, notes = read_tables(spark, data_dir, "case_details", "case_notes")
    cases = cases_with_returns(details, family, start, end)
    return _export_bundle(
        cases,
        notes,
        f"{resolve_output_dir(spark, output_dir)}/case_note_bundle",
        family,
    )


def refresh_case_note_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    start: date | None = REFRESH_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Export the case and note bundle for cases with returns whose incident was updated in a date range."""
    details, incidents, notes = read_tables(
        spark, data_dir, "case_details", "incidents", "case_notes"
    )
    cases = changed_cases_with_returns(details, incidents, family, start, end)
    return _export_bundle(
        cases,
        notes,
        f"{resolve_output_dir(spark, output_dir)}/changed_case_note_bundle",
        family,
    )


def extract_family_case_history(
    spark: SparkSession,
    data_dir: str,
    family: str | None = None,
    start: date | None = HISTORY_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Extract cases and notes by hardware family for incidents created in a date range."""
    details, incidents, notes = read_tables(
        spark, data_dir, "case_details", "incidents", "case_notes"
    )
    return family_case_history(
        details,
        incidents.filter(in_date_range("created_at", start, end)),
        notes,
        family,
    )


def refresh_family_case_history(
    spark: SparkSession,
    data_dir: str,
    family: str | None = None,
    start: date | None = REFRESH_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Re-extract all cases and notes by hardware family for incidents updated in a date range."""
    details, incidents, notes = read_tables(
        spark, data_dir, "case_details", "incidents", "case_notes"
    )
    return family_case_history(
        details,
        incidents.filter(in_date_range("updated_at", start, end)),
        notes,
        family,
    )


def cases_with_notes(
    spark: SparkSession,
    data_dir: str,
    family: str | None = None,
    start: date | None = HISTORY_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Join cases created in a date range to their notes, dropping duplicates."""
    details, notes = read_tables(spark, data_dir, "case_details", "case_notes")
    cases_in_range = details.filter(in_date_range("created_at", start, end))
    return cases_join_notes(where_equal(cases_in_range, product_family=family), notes)


def incidents_with_listed_notes(
    spark: SparkSession, data_dir: str, only_listed: bool = False
) -> DataFrame:
    """List incidents, joining case notes for those whose service request led to a product return."""
    incidents, details, notes = read_tables(
        spark, data_dir, "incidents", "case_details", "case_notes"
    )
    rma_keys = with_returns(details).select(F.col("sr_number").alias("incident_number"))
    incident_keys = restrict_to_keys(
        incidents.select("incident_id", "incident_number"),
        rma_keys,
        ["incident_number"],
    )
    return incidents_left_notes(incidents, notes, incident_keys, only_listed)


def notes_by_incident(
    spark: SparkSession, data_dir: str, status: str = "escalated"
) -> DataFrame:
    """Fetch notes by incident id for incidents that have ever had the given status."""
    incidents, notes = read_tables(spark, data_dir, "incidents", "case_notes")
    matching_incidents = where_equal(incidents, incident_status=status)
    return notes_for_incidents(
        notes, incident_case_numbers(incidents, matching_incidents)
    )


def incident_case_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each incident id referenced by a note to its case numbers, so notes can be grouped by case."""
    incidents, notes = read_tables(spark, data_dir, "incidents", "case_notes")
    return incident_case_numbers(
        incidents, notes.select(F.col("source_object_id").alias("incident_id"))
    )


def read_note_chunks(spark: SparkSession, chunk_dir: str) -> DataFrame:
    """Read all case note CSV chunks in a directory as one DataFrame. Empty chunks do not affect the result."""
    return scan_csv(spark, chunk_dir, SCHEMAS["case_notes"])


def _export_bundle(
    cases: DataFrame, notes: DataFrame, folder: str, family: str | None
) -> DataFrame:
    """Export the case extract to ``cases/`` and its join with notes, sorted by case number, to ``notes/``."""
    extract = _export_cases(cases, CASE_COLUMNS, f"{folder}/cases", family)
    # Materialize so the join is not computed three times: for sort sampling, the sort itself and the caller.
    bundle = materialize(case_note_bundle(extract, notes))
    export_rows(bundle, f"{folder}/notes", FAMILY, family, order_by=["case_number"])
    return bundle


def _export_cases(
    cases: DataFrame, columns: Sequence[str], path: str, family: str | None
) -> DataFrame:
    """Export distinct rows of the configured columns, with the product family partition column first."""
    extract = materialize(project_columns(cases, [FAMILY, *columns]).distinct())
    export_rows(extract, path, FAMILY, family)
    return extract
