"""Storage, deduplication and basic feature extraction for defect records.

A defect may have multiple records. Its first record is the one with the lowest ``record_id``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import HISTORY_END, HISTORY_START
from escapecast.functions.dates import date_parts, days_taken, last_week_bounds
from escapecast.functions.naming import collection_name
from escapecast.functions.text import remove_non_ascii, clean_delimiters
from escapecast.operators.chains import resolve_chain_roots
from escapecast.operators.joins import lookup_join, restrict_to_keys
from escapecast.operators.relational import first_per_key
from escapecast.plans.population import cluster_projects
from escapecast.sources.documents import INSERTED, append_documents
from escapecast.sources.formats import JSON, scan_documents
from escapecast.sources.store import StoredTable
from escapecast.sources.tables import SCHEMAS, read_table, read_tables
from escapecast.sources.warehouse import register_tables, scan_catalog
from escapecast.workspace import materialize, resolve_output_dir

DOCUMENT_FIELDS = (
    "record_id",
    "identifier",
    "project",
    "version_text",
    "severity_code",
    "tickets_count",
    "submitted_at",
    "headline",
    "description",
)

# Support load per defect between the dates :start and :end, inclusive.
SUPPORT_LOAD_STATEMENT = """
WITH requests AS (
    SELECT defect_identifier AS identifier, sr_number,
           max(rma_count) > 0 AS returned, min(created_at) AS created_at
    FROM case_details
    WHERE created_at >= CAST(:start AS TIMESTAMP_NTZ) AND created_at < CAST(date_add(:end, 1) AS TIMESTAMP_NTZ)
    GROUP BY defect_identifier, sr_number
),
support_load AS (
    SELECT identifier, count(*) AS service_requests, count_if(returned) AS with_returns,
           min(created_at) AS first_case_at
    FROM requests GROUP BY identifier
),
projects AS (SELECT identifier, min_by(project, record_id) AS project FROM defects GROUP BY identifier)
SELECT identifier, project, service_requests, with_returns, first_case_at
FROM support_load JOIN projects USING (identifier)
"""


def get_first_records(
    defects: DataFrame, *columns: str, key: str = "identifier"
) -> DataFrame:
    """Return each defect's first record, selecting only ``key``, ``record_id`` and the given columns."""
    return first_per_key(
        defects.select(key, "record_id", *columns), [key], ["record_id"]
    )


def filter_tracked_defects(defects: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to records of defects that appear in at least one saved query."""
    return restrict_to_keys(defects, members, ["defect_id"])


def sanitize_descriptions() -> dict[str, Column]:
    """Return headline and description expressions without non-ASCII characters, commas or escaped newlines."""
    return {
        name: remove_non_ascii(clean_delimiters(F.col(name)))
        for name in ("headline", "description")
    }


def project_store(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of defect records partitioned by project."""
    return StoredTable(
        spark,
        f"{output_dir}/defects_by_project",
        SCHEMAS["defects"],
        split_by=["project"],
    )


def resolve_duplicate_families(defects: DataFrame) -> DataFrame:
    """Resolve each defect's duplicate links to the original (``root``) and add the duplicate family's size.

    Links to unknown defects are ignored. Defects whose links lead to a cycle get nulls.
    """
    nodes = materialize(
        get_first_records(defects, "duplicate_of", "ifd_cfd_indic").drop("record_id")
    )
    raw_edges = nodes.select(
        F.col("identifier").alias("node"), F.col("duplicate_of").alias("target")
    ).dropna()
    edges = materialize(
        restrict_to_keys(
            raw_edges, nodes.select(F.col("identifier").alias("target")), ["target"]
        )
    )
    node_roots = edges.join(
        resolve_chain_roots(edges), "node", "left"
    ).withColumnRenamed("node", "identifier")
    is_root = F.col("target").isNull()
    resolved = materialize(
        nodes.join(node_roots, "identifier", "left").select(
            "identifier",
            F.when(is_root, F.col("identifier")).otherwise(F.col("root")).alias("root"),
            F.when(is_root, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
            "ifd_cfd_indic",
        )
    )
    family_stats = resolved.groupBy("root").agg(
        F.count("*").alias("family_size"),
        F.count_if(F.col("ifd_cfd_indic") == 1).alias("family_converted"),
    )
    enriched = lookup_join(
        resolved.drop("ifd_cfd_indic"), family_stats, ["root"], "left"
    )
    return enriched.select(
        "identifier", "root", "hops", "family_size", "family_converted"
    )


def first_record_per_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate defects by keeping the first record, and add each defect's record count."""
    columns = [
        "identifier",
        "record_id",
        "project",
        "engineer",
        "lifecycle_state_code",
        "submitted_at",
        "headline",
    ]
    records = read_table(spark, data_dir, "defects").select(*columns)
    return first_per_key(
        records, ["identifier"], ["record_id"], F.count("*").alias("stored_records")
    )


def resolve_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate links to the original defect so that conversions are counted across each family."""
    return resolve_duplicate_families(read_table(spark, data_dir, "defects"))


def extract_defect_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline and description of each tracked defect as sanitized ASCII text."""
    defects, members = read_tables(spark, data_dir, "defects", "query_members")
    descriptions = defects.select(
        "record_id", "identifier", "headline", "description", "defect_id"
    )
    return (
        filter_tracked_defects(descriptions, members)
        .drop("defect_id")
        .withColumns(sanitize_descriptions())
    )


def defect_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's calendar features, last completed reporting week and days to conversion."""
    submitted_date = F.col("submitted_at").cast("date")
    sunday, saturday = last_week_bounds(submitted_date)
    features = {
        **date_parts(submitted_date, "submitted"),
        "month_tag": F.date_format(submitted_date, "yyyyMM"),
        "last_saturday": saturday,
        "week_sunday": sunday,
        "week_tag": F.date_format(saturday, "yyMMdd"),
        "days_taken": days_taken(),
    }
    return (
        read_table(spark, data_dir, "defects")
        .withColumns(features)
        .select("record_id", *features)
    )


def store_defects_by_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cluster_id: int = 2,
) -> DataFrame:
    """Write all records partitioned by project, then read back only the given cluster's partitions."""
    defects, clusters = read_tables(spark, data_dir, "defects", "project_clusters")
    store = project_store(spark, resolve_output_dir(spark, output_dir))
    store.replace(defects)
    cluster = (
        cluster_projects(clusters).filter(F.col("cluster_id") == cluster_id).first()
    )
    return store.read(cluster["projects"] if cluster else []).select(
        "record_id",
        "identifier",
        "project",
        collection_name(F.col("project")).alias("collection_name"),
        "lifecycle_state_code",
        "submitted_at",
        "headline",
    )


def read_defect_documents(
    spark: SparkSession, collections_dir: str, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Read defects from JSON collections, keeping those that are customer-visible but not yet customer-found."""
    predicate = (F.col("cfd_indic") == 0) & (F.col("is_customer_visible") == "Y")
    return scan_documents(spark, collections_dir, SCHEMAS["defects"], predicate, fields)


def bulk_append_with_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append records to a JSON collection with one document per defect, and return each record's insert status."""
    output_path = resolve_output_dir(spark, output_dir)
    schema = SCHEMAS["defects"]
    collection = StoredTable(
        spark, f"{output_path}/defect_documents", schema, file_format=JSON
    )
    rejects = StoredTable(
        spark,
        f"{output_path}/rejected_documents",
        f"{schema}, status string",
        file_format=JSON,
    )
    defects = read_table(spark, data_dir, "defects")
    append_documents(
        defects,
        collection,
        rejects,
        unique_key="identifier",
        required=["project", "submitted_at"],
    )
    results = (
        collection.read()
        .withColumn("status", F.lit(INSERTED))
        .unionByName(rejects.read())
    )
    return results.select(
        "record_id", "identifier", "project", "submitted_at", "status"
    )


def query_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = SUPPORT_LOAD_STATEMENT,
    tables: Sequence[str] = ("case_details", "defects"),
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Run SQL with ``:start`` and ``:end`` parameters. The default query returns support load per defect."""
    register_tables({name: read_table(spark, data_dir, name) for name in tables})
    return scan_catalog(spark, statement, {"start": start, "end": end})
