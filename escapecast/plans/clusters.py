"""Create project clusters for saved queries that are not scored because no existing cluster covers them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import TEST_MONTH
from escapecast.operators.ranking import row_numbers
from escapecast.plans.population import get_cluster_members, get_model_records
from escapecast.plans.views import (
    covering_clusters,
    filter_candidates,
    project_mix,
    query_records,
    required_projects,
)
from escapecast.sources.exports import export_rows
from escapecast.sources.formats import PARQUET
from escapecast.sources.tables import read_tables, get_table_path
from escapecast.workspace import materialize, resolve_output_dir


def propose_project_clusters(required: DataFrame) -> DataFrame:
    """Return the queries' distinct maximal ``projects`` sets, with a row number ``place`` ordered by name."""
    project_sets = required.groupBy("query_id").agg(
        F.sort_array(F.collect_list("project")).alias("projects")
    )
    project_sets = materialize(project_sets.select("projects").distinct())
    # A superset must contain the subset's first project, so use that as the join key to limit comparisons.
    supersets = project_sets.select(
        F.col("projects").alias("larger"), F.explode("projects").alias("project")
    )
    is_strict_subset = (F.size(F.array_except("projects", "larger")) == 0) & (
        F.size("larger") > F.size("projects")
    )
    maximal = project_sets.join(
        supersets,
        (F.col("projects")[0] == F.col("project")) & is_strict_subset,
        "left_anti",
    )
    named_sets = maximal.withColumn("cluster_projects", F.array_join("projects", ","))
    return row_numbers(named_sets, [], ["cluster_projects", "projects"], "place")


def create_clusters_for_unrouted_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Assign each uncovered query to a new cluster and report whether that cluster is trainable.

    Existing clusters keep their ids. The extended table is written to the output directory, never the
    data directory, along with ``rerouted_queries``, which lists covered queries whose cluster would change.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if output_path == data_dir.rstrip("/"):
        raise ValueError(
            "the extended cluster table needs a folder other than the data folder"
        )
    members, defects, clusters = read_tables(
        spark, data_dir, "query_members", "defects", "project_clusters"
    )
    project_distribution = project_mix(
        query_records(members, filter_candidates(defects), "project")
    )
    required = materialize(required_projects(project_distribution))
    routes = materialize(covering_clusters(required, get_cluster_members(clusters)))

    max_id, max_code = clusters.agg(
        F.count_distinct("cluster_code"), F.max("cluster_code")
    ).first()
    proposed_clusters = propose_project_clusters(
        required.join(routes, "query_id", "left_anti")
    )
    new_clusters = proposed_clusters.withColumn(
        "cluster_id", (F.col("place") + max_id).cast("int")
    )
    new_members = materialize(
        new_clusters.withColumn("project", F.explode("projects")).drop("projects")
    )
    extended_clusters = clusters.union(
        new_members.select(F.col("place") + (max_code or 0), "project")
    )
    export_rows(
        extended_clusters,
        get_table_path(output_path, "project_clusters"),
        file_format=PARQUET,
    )

    new_routes = materialize(covering_clusters(required, new_members))
    rerouted = routes.withColumnRenamed("cluster_id", "previous_cluster_id").join(
        new_routes, "query_id"
    )
    export_rows(rerouted, f"{output_path}/rerouted_queries")
    sizes = _training_sizes(get_model_records(defects, test_month), new_members)
    return (
        new_routes.join(routes, "query_id", "left_anti")
        .join(sizes, "cluster_id")
        .select("query_id", *sizes.columns)
    )


def _training_sizes(records: DataFrame, members: DataFrame) -> DataFrame:
    is_train = F.col("split") == "train"
    filters = {
        "train_positives": is_train & (F.col("label") == 1),
        "train_negatives": is_train & (F.col("label") == 0),
        "holdout_records": ~is_train,
    }
    project_counts = records.groupBy("project").agg(
        *[F.count_if(cond).alias(name) for name, cond in filters.items()]
    )
    by_cluster = members.join(project_counts, "project", "left").groupBy(
        "cluster_id", "cluster_projects"
    )
    sizes = by_cluster.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in filters]
    )
    return sizes.withColumn(
        "trainable", F.least("train_positives", "train_negatives") > 0
    )
