"""Select the defect records used to train and test the models.

A *cluster* is a group of projects that share a set of models. A project may belong to several clusters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import SEED, TEST_MONTH
from escapecast.domain import DISPOSED_STATES
from escapecast.operators.ranking import cap_per_group, row_numbers, top_k
from escapecast.operators.relational import local_table
from escapecast.operators.sampling import split_by_time, split_random, undersample
from escapecast.operators.sizing import fits_broadcast
from escapecast.sources.tables import read_table, read_tables


def get_cluster_members(clusters: DataFrame) -> DataFrame:
    """Return distinct ``(cluster_id, project)`` pairs, where the ID is the 1-based rank of the cluster code.

    Nearly every model job joins this configuration, often more than once, so it is collected once
    and numbered on the driver when it is small enough to broadcast.
    """
    if not fits_broadcast(clusters):
        ranks = row_numbers(
            clusters.select("cluster_code").distinct(),
            [],
            ["cluster_code"],
            "cluster_id",
        )
        return (
            clusters.distinct()
            .join(ranks, "cluster_code")
            .select(F.col("cluster_id").cast("int"), "project")
        )
    pairs = sorted(set(clusters.select("cluster_code", "project").collect()))
    id_by_code = {
        code: rank
        for rank, code in enumerate(sorted({code for code, _ in pairs}), start=1)
    }
    members = [(id_by_code[code], project) for code, project in pairs]
    return local_table(clusters.sparkSession, "cluster_id int, project string", members)


def cluster_projects(clusters: DataFrame) -> DataFrame:
    """Return one row per ``cluster_id`` with a sorted array of its ``projects``."""
    members = get_cluster_members(clusters)
    return members.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("project")).alias("projects")
    )


def filter_labelled(defects: DataFrame) -> DataFrame:
    """Keep records with a known conversion outcome and add ``label`` (1 if converted, otherwise 0)."""
    return defects.filter(F.col("ifd_cfd_indic").isin(0, 1)).withColumn(
        "label", F.col("ifd_cfd_indic")
    )


def filter_disposed(
    defects: DataFrame, states: tuple[str, ...] = DISPOSED_STATES
) -> DataFrame:
    """Keep records in a disposed lifecycle state, meaning that work on them has ended."""
    return defects.filter(F.col("lifecycle_state_code").isin(*states))


def with_time_split(records: DataFrame, test_month: str = TEST_MONTH) -> DataFrame:
    """Drop undated records and add ``split``: ``holdout`` from ``test_month`` onwards, otherwise ``train``."""
    dated = records.filter(F.col("submitted_at").isNotNull())
    return dated.withColumn("split", split_by_time("submitted_at", test_month))


def get_model_records(defects: DataFrame, test_month: str = TEST_MONTH) -> DataFrame:
    """Return disposed, labelled records that have a submission date, adding ``label`` and ``split``."""
    return with_time_split(filter_labelled(filter_disposed(defects)), test_month)


def join_clusters(
    records: DataFrame, clusters: DataFrame, cluster_ids: Sequence[int] | None = None
) -> DataFrame:
    """Join on project to add ``cluster_id``, one row per record and cluster, optionally limited to ``cluster_ids``."""
    members = get_cluster_members(clusters)
    if cluster_ids is not None:
        members = members.filter(F.col("cluster_id").isin(list(cluster_ids)))
    if fits_broadcast(members):
        # A literal project filter is pushed down to the scan, which can then skip other projects' files.
        records = records.filter(
            F.col("project").isin(sorted({row["project"] for row in members.collect()}))
        )
    return records.join(members, "project")


def filter_train(records: DataFrame) -> DataFrame:
    """Return the records in the training split."""
    return records.filter(F.col("split") == "train")


def balance_training_set(
    records: DataFrame, by: tuple[str, ...] = ("cluster_id",), ratio: int | None = 3
) -> DataFrame:
    """Undersample each group's training split to ``ratio`` negatives per positive; ``None`` disables sampling."""
    if ratio is None:
        return filter_train(records)
    return (
        undersample(filter_train(records), by, "record_id", ratio)
        .filter("kept")
        .select(*records.columns)
    )


def filter_holdout(records: DataFrame) -> DataFrame:
    """Return the records held out for model evaluation."""
    return records.filter(F.col("split") == "holdout")


def read_population(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    cluster_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read each cluster's model records with all columns, optionally limited to ``cluster_ids``."""
    defects, clusters = read_tables(spark, data_dir, "defects", "project_clusters")
    return join_clusters(get_model_records(defects, test_month), clusters, cluster_ids)


def training_population(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """List each cluster's disposed, labelled records, split by time into training and holdout sets."""
    population = read_population(spark, data_dir, test_month)
    return population.select(
        "cluster_id", "record_id", "identifier", "project", "label", "split"
    )


def cap_training_records(
    spark: SparkSession,
    data_dir: str,
    projects_per_cluster: int = 4,
    records_per_project: int = 300_000,
) -> DataFrame:
    """Limit training input for a quick run to the first projects per cluster and the first records per project."""
    defects, clusters = read_tables(spark, data_dir, "defects", "project_clusters")
    projects = top_k(
        get_cluster_members(clusters),
        ["cluster_id"],
        ["project"],
        projects_per_cluster,
        "project_rank",
    )
    records = defects.select("project", "record_id").join(
        projects, "project", "left_semi"
    )
    capped = cap_per_group(
        records, ["project"], ["record_id"], records_per_project, "record_rank"
    )
    return capped.join(projects, "project").select(
        "cluster_id",
        "record_id",
        "project",
        "project_rank",
        F.col("record_rank").cast("int"),
    )


def random_holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.33, seed: int = SEED
) -> DataFrame:
    """Split the labelled records into reproducible random training and test sets."""
    records = filter_labelled(read_table(spark, data_dir, "defects"))
    return records.select(
        "record_id", "label", split_random("record_id", test_share, seed).alias("split")
    )


def undersample_negatives(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    ratio: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Balance each cluster's training set: keep all positives and ``ratio`` random negatives per positive."""
    train = filter_train(read_population(spark, data_dir, test_month)).select(
        "cluster_id", "record_id", "label"
    )
    return undersample(train, ["cluster_id"], "record_id", ratio, seed)
