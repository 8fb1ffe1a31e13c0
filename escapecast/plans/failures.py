"""Failure analysis reports for returned hardware.

Hardware is returned under a return order and examined in a failure-analysis (FA) case. Root-cause (RC)
cases opened from the FA case identify the faulty parts. Cases are joined before their item arrays are
exploded, which avoids shuffling the exploded rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import HISTORY_START
from escapecast.functions.dates import day_start
from escapecast.operators.joins import lookup_join, restrict_to_keys, skew_safe_join
from escapecast.operators.ranking import top_k
from escapecast.operators.relational import where_equal
from escapecast.plans.cases import FAMILY, in_family, with_returns
from escapecast.sources.exports import export_rows
from escapecast.sources.tables import read_table, read_tables
from escapecast.workspace import materialize, resolve_output_dir

# The closure code of an FA case that isolated the fault, and the category of a returned order line.
FAULT_ISOLATED = "Fault Isolated"
RETURN_LINE_CATEGORY = "RETURN"


def get_failure_cases(analyses: DataFrame) -> DataFrame:
    """Return the FA cases, with the case number renamed to ``fa_number`` and the items to ``fa_items``."""
    cases = where_equal(analyses, case_type="FA")
    return cases.withColumnsRenamed(
        {"analysis_number": "fa_number", "affected_items": "fa_items"}
    )


def get_isolated_faults(analyses: DataFrame) -> DataFrame:
    """Return the FA cases that were closed with the fault isolated."""
    return where_equal(get_failure_cases(analyses), closure_code=FAULT_ISOLATED)


def get_root_cause_cases(analyses: DataFrame) -> DataFrame:
    """Return the RC cases, keyed by the ``fa_number`` of their parent FA case."""
    return where_equal(analyses, case_type="RC").select(
        F.col("parent_number").alias("fa_number"),
        F.col("analysis_number").alias("rc_number"),
        F.col("closure_code").alias("rc_closure_code"),
        F.col("case_status").alias("rc_status"),
        F.col("affected_items").alias("rc_items"),
    )


def failure_details(analyses: DataFrame, service_requests: DataFrame) -> DataFrame:
    """Return the given service requests' isolated faults by item, with any matching root-cause details."""
    fault_columns = [
        "sr_number",
        FAMILY,
        "fa_number",
        "root_cause_code",
        "review_summary",
        "originated_at",
    ]
    sr_keys = service_requests.select(F.col("sr_number").cast("string"))
    faults = restrict_to_keys(
        get_isolated_faults(analyses).select(*fault_columns, "fa_items"),
        sr_keys,
        ["sr_number"],
    )
    cases = skew_safe_join(
        faults, get_root_cause_cases(analyses), ["fa_number"], "left"
    )
    items = cases.withColumn("item", F.explode("fa_items"))
    matching_parts = F.filter(
        "rc_items", lambda part: part["item_number"] == F.col("item.item_number")
    )
    return items.withColumn("part", F.explode_outer(matching_parts)).select(
        *fault_columns,
        "item.item_number",
        "item.failure_mode",
        "item.failure_code",
        "rc_number",
        "rc_closure_code",
        "rc_status",
        "part.manufacturer",
        "part.part_number",
    )


def join_returns_to_root_causes(
    orders: DataFrame, analyses: DataFrame, family: str | None, since: date
) -> DataFrame:
    """Return every combination of return line, FA item and RC item linked to the same order."""
    faults = get_isolated_faults(analyses).filter(
        in_family(family) & (F.col("originated_at") > day_start(since))
    )
    fault_columns = ["fa_number", FAMILY, "root_cause_code", "originated_at"]
    faults = faults.select(
        F.col("service_order_number").alias("order_number"), *fault_columns, "fa_items"
    )
    returns = orders.select(
        "header_id", "order_number", "sr_number", _filter_return_lines().alias("lines")
    )
    root_causes = lookup_join(
        get_root_cause_cases(analyses).drop("rc_status"), faults, ["fa_number"]
    )
    return (
        skew_safe_join(root_causes, returns, ["order_number"])
        .withColumn("line", F.explode("lines"))
        .withColumn("item", F.explode("fa_items"))
        .withColumn("part", F.explode("rc_items"))
        .select(
            "header_id",
            "order_number",
            "sr_number",
            "line.item_name",
            *fault_columns,
            "item.failure_mode",
            "item.failure_code",
            "rc_number",
            "rc_closure_code",
            "part.manufacturer",
            "part.part_number",
        )
    )


def count_faults_by_part(analyses: DataFrame) -> DataFrame:
    """Count the distinct isolated faults that RC cases attribute to each part, per product family."""
    fault_items = (
        get_isolated_faults(analyses)
        .filter(in_family(None))
        .select(
            "fa_number",
            FAMILY,
            F.explode(F.array_distinct("fa_items.item_number")).alias("item_number"),
        )
    )
    parts = get_root_cause_cases(analyses).select("fa_number", F.inline("rc_items"))
    valid_parts = parts.select(
        "fa_number", "item_number", "manufacturer", "part_number"
    ).dropna()
    part_faults = lookup_join(valid_parts, fault_items, ["fa_number", "item_number"])
    per_part = part_faults.groupBy(FAMILY, "manufacturer", "part_number")
    return per_part.agg(F.count_distinct("fa_number").alias("fa_count"))


def extract_failure_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Export failure analysis findings for service requests with returns, by product family."""
    details, analyses = read_tables(spark, data_dir, "case_details", "analysis_cases")
    findings = materialize(
        where_equal(
            failure_details(analyses, with_returns(details)), product_family=family
        )
    )
    export_rows(
        findings,
        f"{resolve_output_dir(spark, output_dir)}/failure_details",
        FAMILY,
        family,
    )
    return findings


def extract_return_root_causes(
    spark: SparkSession,
    data_dir: str,
    family: str | None = None,
    since: date = HISTORY_START,
) -> DataFrame:
    """Join returned order lines to RC cases and manufacturers, for FA cases opened after the start of ``since``."""
    return join_returns_to_root_causes(
        *read_tables(spark, data_dir, "return_orders", "analysis_cases"), family, since
    )


def top_failing_parts(
    spark: SparkSession, data_dir: str, parts_per_family: int = 3
) -> DataFrame:
    """Return the top manufacturer parts in each product family, ranked by isolated fault count."""
    counts = count_faults_by_part(read_table(spark, data_dir, "analysis_cases"))
    order_by = [F.desc("fa_count"), "manufacturer", "part_number"]
    ranked = top_k(counts, [FAMILY], order_by, parts_per_family, "part_rank")
    return ranked.select(FAMILY, "part_rank", "manufacturer", "part_number", "fa_count")


def returned_case_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the notes, return lines and analysis cases of each service request with a return.

    Each source is aggregated to one row per join key first, so join fan-out cannot inflate the counts.
    """
    details, notes, orders, analyses = read_tables(
        spark, data_dir, "case_details", "case_notes", "return_orders", "analysis_cases"
    )
    sr_key = F.col("sr_number").cast("string").alias("sr_text")
    line_counts = orders.groupBy(sr_key).agg(
        F.sum(F.array_size(_filter_return_lines())).alias("returned_lines")
    )
    summary = (
        _aggregate_notes(with_returns(details), notes)
        .select("*", sr_key)
        .join(line_counts, "sr_text", "left")
        .join(
            _aggregate_failure_analyses(analyses).withColumnRenamed(
                "sr_number", "sr_text"
            ),
            "sr_text",
            "left",
        )
    )
    return summary.drop("sr_text").fillna(0)


def _aggregate_notes(details: DataFrame, notes: DataFrame) -> DataFrame:
    note_stats = notes.groupBy("case_number").agg(
        F.count("*").alias("notes"), F.max("updated_at").alias("latest")
    )
    cases = lookup_join(
        details.select("sr_number", "case_number").distinct(),
        note_stats,
        ["case_number"],
        "left",
    )
    return cases.groupBy("sr_number").agg(
        F.sum("notes").alias("note_count"), F.max("latest").alias("last_note_at")
    )


def _aggregate_failure_analyses(analyses: DataFrame) -> DataFrame:
    rc_counts = get_root_cause_cases(analyses).groupBy("fa_number").count()
    cases = get_failure_cases(analyses).join(rc_counts, "fa_number", "left")
    return cases.groupBy("sr_number").agg(
        F.count("*").alias("fa_count"),
        F.count_if(F.col("closure_code") == FAULT_ISOLATED).alias("isolated_count"),
        F.sum("count").alias("rc_count"),
    )


def _filter_return_lines() -> Column:
    return F.filter(
        "order_lines", lambda line: line["line_category"] == RETURN_LINE_CATEGORY
    )
