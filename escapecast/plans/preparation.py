"""Fit, save and apply per-cluster Spark ML pipelines for imputation and categorical encoding.

Pipelines are stored in ``preparation/cluster_id=<n>`` under the output directory; the latest version is used.
"""

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.concurrency import run_per_key
from escapecast.defaults import TEST_MONTH
from escapecast.domain import FeatureSet
from escapecast.operators.encoding import assemble_features
from escapecast.operators.relational import empty_table
from escapecast.operators.stages import (
    CategoryEncoder,
    MissingValueImputer,
    subset_pipeline,
    merge_pipelines,
)
from escapecast.plans.population import join_clusters, read_population, filter_train
from escapecast.plans.views import filter_candidates
from escapecast.sources.loads import REPLACE_ALL, latest_load, new_load
from escapecast.sources.tables import read_tables
from escapecast.workspace import resolve_output_dir

_PREPARED_SCHEMA = (
    "cluster_id int, record_id bigint, features array<double>, filled int, unseen int"
)


def build_preprocessing_pipeline(features: FeatureSet = FeatureSet()) -> Pipeline:
    """Build a pipeline that imputes then encodes per cluster, counting ``filled`` and ``unseen`` values per record."""
    common_params = {
        "categoricalCols": features.categorical,
        "groupCols": ["cluster_id"],
    }
    imputer = MissingValueImputer(
        numericCols=features.numeric, countCol="filled", **common_params
    )
    return Pipeline(
        stages=[imputer, CategoryEncoder(countCol="unseen", **common_params)]
    )


def fit_and_save_pipelines(
    train: DataFrame, output_dir: str, features: FeatureSet = FeatureSet()
) -> list[int]:
    """Fit all cluster pipelines at once, replace their saved versions and return the cluster IDs."""
    spark = train.sparkSession
    cluster_ids = sorted(
        cluster_id for (cluster_id,) in train.select("cluster_id").distinct().collect()
    )
    pipeline_model = (
        build_preprocessing_pipeline(features).fit(
            train.select("cluster_id", *features.names)
        )
        if cluster_ids
        else None
    )

    def save_pipeline(cluster_id: int) -> None:
        with new_load(
            spark, _get_pipeline_dir(output_dir, cluster_id), REPLACE_ALL
        ) as load_dir:
            subset_pipeline(pipeline_model, F.col("cluster_id") == cluster_id).save(
                load_dir
            )

    run_per_key(spark, cluster_ids, save_pipeline)
    return cluster_ids


def load_preprocessing_pipeline(
    spark: SparkSession, output_dir: str, cluster_ids: Iterable[int]
) -> PipelineModel:
    """Load the latest saved pipelines for the given clusters and merge them into one model."""

    def load_pipeline(cluster_id: int) -> PipelineModel:
        latest = latest_load(spark, _get_pipeline_dir(output_dir, cluster_id))
        if latest is None:
            raise FileNotFoundError(
                f"{output_dir} has no preparation for cluster {cluster_id}"
            )
        return PipelineModel.load(latest.folder)

    return merge_pipelines(
        list(run_per_key(spark, cluster_ids, load_pipeline).values())
    )


def apply_saved_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Fit and save each cluster's pipeline, then reload it and transform defects not yet found by customers.

    Both stages are fitted on training records only. Each output row contains ``features`` and the counts of imputed
    values (``filled``) and categories absent from training (``unseen``).
    """
    output_root = resolve_output_dir(spark, output_dir)
    features = FeatureSet()
    cluster_ids = fit_and_save_pipelines(
        filter_train(read_population(spark, data_dir, test_month)),
        output_root,
        features,
    )
    if not cluster_ids:
        return empty_table(spark, _PREPARED_SCHEMA)
    defects, clusters = read_tables(spark, data_dir, "defects", "project_clusters")
    records = join_clusters(filter_candidates(defects), clusters, cluster_ids)
    key_cols = ["cluster_id", "record_id"]
    prepared = load_preprocessing_pipeline(spark, output_root, cluster_ids).transform(
        records.select(*key_cols, *features.names)
    )
    feature_array = assemble_features(features.categorical, features.numeric)
    return prepared.select(
        *key_cols, feature_array.alias("features"), "filled", "unseen"
    )


def _get_pipeline_dir(output_dir: str, cluster_id: int) -> str:
    return f"{output_dir}/preparation/cluster_id={cluster_id}"
