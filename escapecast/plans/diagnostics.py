"""Tabular model diagnostics: per-cluster tree count selection, feature importance and feature interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import TEST_MONTH
from escapecast.domain import FEATURES, FeatureSet
from escapecast.models.learning_curves import learning_curves, mark_chosen_tree_count
from escapecast.models.shapley import feature_effects
from escapecast.models.tabular import fit_tabular_classifiers
from escapecast.models.trees import Forest, TreeSettings
from escapecast.plans.population import (
    balance_training_set,
    filter_holdout,
    read_population,
)
from escapecast.plans.scoring import load_scoring_bundles
from escapecast.plans.training import get_trainable_cluster_ids
from escapecast.workspace import materialize

_MEASURES = ("records", "mean_effect", "separation", "rank")


def choose_tree_counts(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    most_trees: int = 150,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate every tree count up to ``most_trees`` and flag the selected count for each cluster.

    ``best`` marks the lowest loss, and ``chosen`` marks the smallest count within one standard error of it. If the
    best count equals ``most_trees``, more trees may reduce the loss further. The holdout set is not used.
    """
    train = _prepare_training_records(read_population(spark, data_dir, test_month))
    return mark_chosen_tree_count(
        learning_curves(train, FeatureSet(), TreeSettings(trees=most_trees), folds)
    )


def rank_feature_effects(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Rank each cluster's features by the magnitude of their Shapley values for the tabular model on the holdout set.

    ``separation`` measures how much more a feature raises the scores of converted defects than of other defects.
    A value near or below 0 means the learned effect does not generalize to newer defects. If ``training_dir`` is not
    given, the models are fitted first.
    """
    effects = _compute_holdout_effects(
        spark, data_dir, training_dir, test_month, together=1
    )
    return effects.select(
        "cluster_id", F.col("features")[0].alias("feature_name"), *_MEASURES
    )


def rank_feature_interactions(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Rank each cluster's feature pairs by their interaction effect on holdout scores, excluding main effects.

    Pairs that never share a tree path have no interaction and are omitted. Otherwise behaves like
    ``rank_feature_effects``.
    """
    effects = _compute_holdout_effects(
        spark, data_dir, training_dir, test_month, together=2
    )
    pair = F.col("features")
    return effects.select(
        "cluster_id",
        pair[0].alias("feature_name"),
        pair[1].alias("partner_name"),
        *_MEASURES,
    )


def _compute_holdout_effects(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None,
    test_month: str,
    together: int,
) -> DataFrame:
    population = read_population(spark, data_dir, test_month)
    forests = (
        _load_saved_forests(spark, training_dir)
        if training_dir
        else _fit_cluster_forests(_prepare_training_records(population))
    )
    return feature_effects(filter_holdout(population), forests, together)


def _prepare_training_records(population: DataFrame) -> DataFrame:
    return materialize(
        balance_training_set(population).select(
            "cluster_id", "record_id", "label", *FEATURES
        )
    )


def _fit_cluster_forests(train: DataFrame) -> dict[int, Forest]:
    return fit_tabular_classifiers(
        train, "cluster_id", get_trainable_cluster_ids(train), TreeSettings()
    )


def _load_saved_forests(spark: SparkSession, training_dir: str) -> dict[int, Forest]:
    bundles = load_scoring_bundles(spark, training_dir)
    if not bundles:
        raise FileNotFoundError(f"no models were saved in {training_dir}")
    return {
        cluster_id: bundle.conversion.tabular for cluster_id, bundle in bundles.items()
    }
