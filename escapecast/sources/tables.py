"""Schemas and readers for the input tables, each stored in a data directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from escapecast.domain import CATEGORICAL_FEATURES, INDICATOR_FEATURES

SCHEMAS = {
    "defects": f"""
        record_id bigint, identifier string, defect_id bigint,
        {", ".join(f"{name} string" for name in CATEGORICAL_FEATURES)},
        severity_code int, age double, sr_count int,
        {", ".join(f"{name} int" for name in INDICATOR_FEATURES)},
        lifecycle_state_code string, cfd_indic int, ifd_cfd_indic int,
        submitted_at timestamp_ntz, converted_at timestamp_ntz, tickets_count double,
        priority_code string, version_text string, found_during string, assigner string,
        duplicate_of string, headline string, description string, attribute string""",
    "defect_snapshots": """
        defect_id bigint, week_end_date date, engineer string, manager string,
        severity_code int, ifd_indic int, cfd_indic int, loaded_on date""",
    "query_members": "query_id bigint, defect_id bigint, week_end_date date, disposed_indic int, loaded_on date",
    "defect_audit": """
        identifier string, modified_at timestamp_ntz, field_name string, old_value string, new_value string""",
    "tracker_dump": "export_id bigint, line_no bigint, line_text string",
    "project_clusters": "cluster_code bigint, project string",
    "query_catalog": """
        entry_id bigint, entry_kind string, view_id bigint, query_id bigint, view_ref string, query_ref string,
        bu_name string, view_enabled string, bu_enabled string, query_enabled string, scoring_enabled string,
        view_name string, query_name string, query_definition string, cutoff string""",
    "case_details": """
        sr_number bigint, case_number bigint, product_family string, hardware_family string, rma_count int,
        created_at timestamp_ntz, problem_summary string, defect_identifier string, item_name string""",
    "incidents": """
        incident_id bigint, incident_number bigint, case_number bigint, incident_status string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "case_notes": """
        case_number bigint, source_object_id bigint, note_type string, notes string, notes_detail string,
        updated_at timestamp_ntz""",
    "analysis_cases": """
        analysis_number string, case_type string, parent_number string, sr_number string,
        service_order_number string, product_family string, closure_code string, root_cause_code string,
        case_status string, originated_at timestamp_ntz, review_summary string,
        affected_items array<struct<
            item_number: string, failure_mode: string, failure_code: string,
            manufacturer: string, part_number: string>>""",
    "return_orders": """
        header_id bigint, order_number string, sr_number string,
        order_lines array<struct<item_name: string, line_category: string>>""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def get_column_schema(name: str, columns: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns of a table."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return ", ".join(
        f"{column} {schema[column].dataType.simpleString()}" for column in columns
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. A missing table raises an error instead of being treated as empty."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
