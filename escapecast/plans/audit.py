"""Conversion and component reports derived from the defect tracker's audit log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import HISTORY_END, HISTORY_START
from escapecast.functions.dates import in_date_range
from escapecast.operators.joins import lookup_join, restrict_to_keys
from escapecast.operators.relational import where_equal
from escapecast.plans.defects import get_first_records, filter_tracked_defects
from escapecast.sources.tables import read_tables

# A defect converts when its "Found" field becomes "customer-use".
CONVERSION = {"field_name": "Found", "new_value": "customer-use"}
COMPONENT_FIELD = "Component"


def conversions(audit: DataFrame) -> DataFrame:
    """Return conversion audit rows with a non-null timestamp, including duplicates. Supports streaming input."""
    return where_equal(audit, **CONVERSION).filter(F.col("modified_at").isNotNull())


def first_conversions(audit: DataFrame) -> DataFrame:
    """Return the earliest conversion timestamp per identifier as ``converted_at``."""
    return (
        conversions(audit)
        .groupBy("identifier")
        .agg(F.min("modified_at").alias("converted_at"))
    )


def conversion_events(
    audit: DataFrame,
    defect_keys: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return conversions in a date range for the identifiers in ``defect_keys``, which can be any size."""
    events = conversions(audit).filter(in_date_range("modified_at", start, end))
    conversion_date = F.col("modified_at").cast("date").alias("conversion_date")
    dated_events = events.select(
        "identifier", conversion_date, "old_value", "new_value", "field_name"
    )
    return restrict_to_keys(dated_events, defect_keys, ["identifier"])


def field_history(
    audit: DataFrame, defect_keys: DataFrame, field: str = COMPONENT_FIELD
) -> DataFrame:
    """Return a field's change history for the identifiers in ``defect_keys``, which can be any size."""
    changes = where_equal(audit, field_name=field)
    columns = ["identifier", "modified_at", "old_value", "new_value", "field_name"]
    return restrict_to_keys(changes.select(*columns), defect_keys, ["identifier"])


def extract_conversion_events(
    spark: SparkSession,
    data_dir: str,
    start: date | None = HISTORY_START,
    end: date | None = HISTORY_END,
) -> DataFrame:
    """Extract the events that reclassified stored defects as found in customer use."""
    return conversion_events(
        *read_tables(spark, data_dir, "defect_audit", "defects"), start, end
    )


def extract_component_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the component change history of defects tracked by saved queries."""
    audit, defects, members = read_tables(
        spark, data_dir, "defect_audit", "defects", "query_members"
    )
    return field_history(
        audit,
        filter_tracked_defects(defects.select("defect_id", "identifier"), members),
    )


def reconcile_conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored training labels with the audit log for defects marked as converted in either source."""
    defects, audit = read_tables(spark, data_dir, "defects", "defect_audit")
    labels = get_first_records(defects, "ifd_cfd_indic", "converted_at").select(
        "identifier",
        "record_id",
        F.col("ifd_cfd_indic").alias("label"),
        F.col("converted_at").cast("date").alias("label_date"),
    )
    audit_dates = first_conversions(audit).select(
        "identifier", F.col("converted_at").cast("date").alias("audit_date")
    )
    is_positive = F.col("label").eqNullSafe(1)
    finding = (
        F.when(F.col("record_id").isNull(), "unknown_defect")
        .when(~is_positive, "label_missing")
        .when(F.col("audit_date").isNull(), "audit_missing")
        .when(F.col("label_date").isNull(), "date_missing")
        .when(F.col("label_date") != F.col("audit_date"), "date_differs")
        .otherwise("agrees")
    )
    converted = labels.join(audit_dates, "identifier", "full").filter(
        is_positive | F.col("audit_date").isNotNull()
    )
    return converted.select(
        "identifier", "label", "label_date", "audit_date", finding.alias("finding")
    )


def component_at_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defect's component as of its first conversion.

    Uses the new value of the last change up to conversion, or else the old value of the first change after it.
    Both are computed as aggregates to avoid sorting a very long defect history in a single task.
    """
    defects, audit = read_tables(spark, data_dir, "defects", "defect_audit")
    converted = first_conversions(audit)
    changes = where_equal(audit, field_name=COMPONENT_FIELD).filter(
        F.col("modified_at").isNotNull()
    )
    distinct_changes = lookup_join(
        changes.drop("field_name"), converted, ["identifier"]
    ).distinct()
    change = F.struct("modified_at", "old_value", "new_value")
    is_prior = F.col("modified_at") <= F.col("converted_at")
    nearest_changes = distinct_changes.groupBy("identifier").agg(
        F.count_if(is_prior).alias("earlier_moves"),
        F.max(F.when(is_prior, change)).alias("before"),
        F.min(F.when(~is_prior, change)).alias("after"),
    )
    component = (
        F.when(F.col("before").isNotNull(), F.col("before.new_value"))
        .when(F.col("after").isNotNull(), F.col("after.old_value"))
        .otherwise(F.col("component"))
    )
    matched_defects = converted.join(
        get_first_records(defects, "component"), "identifier"
    )
    return matched_defects.join(nearest_changes, "identifier", "left").select(
        "identifier",
        "converted_at",
        component.alias("component"),
        F.col("component").alias("current_component"),
        F.coalesce("earlier_moves", F.lit(0)).alias("earlier_moves"),
    )
