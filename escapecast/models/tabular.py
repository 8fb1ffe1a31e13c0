"""Predict conversion probability from a defect's attributes using boosted trees."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.domain import FeatureSet
from escapecast.functions.numbers import percent
from escapecast.models.applying import with_predictions
from escapecast.models.binning import binned_inputs
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.shapley import explain_by_shapley_values
from escapecast.models.trees import EXPLANATION_TYPE, Forest, TreeSettings

EXPLANATION = ("tabular_score", "margin", "base", "contributions", "top_feature")


class Ensemble(NamedTuple):
    """A fitted forest and the settings needed to continue training it."""

    forest: Forest
    settings: TreeSettings


def fit_tabular_classifiers(
    train_df: DataFrame,
    group_col: str,
    keys: Iterable[int],
    settings: TreeSettings,
    features: FeatureSet = FeatureSet(),
) -> dict[int, Forest]:
    """Fit a classifier for each of the ``keys`` in the integer column ``group_col``, using shared passes."""
    forests = fit_forests(
        train_df, [ForestPlan(key, features, settings) for key in keys], group_col
    )
    return {plan.group: forest for plan, forest in forests.items()}


def fit_tabular_classifier(
    train_df: DataFrame,
    features: FeatureSet = FeatureSet(),
    settings: TreeSettings = TreeSettings(),
) -> Forest:
    """Fit a single classifier on all records. Requires ``record_id``, ``label`` and the feature columns."""
    return fit_tabular_classifiers(
        train_df.withColumn("_group", F.lit(0)), "_group", [0], settings, features
    )[0]


def extend_ensembles(
    recent_df: DataFrame, ensembles: Mapping[int, Ensemble], num_new_trees: int
) -> dict[int, Ensemble]:
    """Continue boosting each cluster's ensemble with ``num_new_trees`` trees fitted on ``recent_df`` in shared passes.

    The original training data is not needed. Clusters whose recent records lack either class are left unchanged.
    """
    if num_new_trees < 1:
        raise ValueError("at least one tree must be added")
    label_stats_df = recent_df.groupBy("cluster_id").agg(
        (F.min("label") < F.max("label")).alias("has_both")
    )
    trainable_clusters = {
        row["cluster_id"] for row in label_stats_df.filter("has_both").collect()
    }
    initial_forests = {
        ForestPlan(
            key,
            forest.features,
            replace(settings, trees=len(forest.trees) + num_new_trees),
        ): forest
        for key, (forest, settings) in ensembles.items()
        if key in trainable_clusters
    }
    extended_forests = fit_forests(recent_df, initial_forests, begun=initial_forests)
    return {
        **ensembles,
        **{
            plan.group: Ensemble(forest, plan.settings)
            for plan, forest in extended_forests.items()
        },
    }


def score_attributes(
    df: DataFrame,
    forests: Mapping[int, Forest] | Forest,
    output_col: str = "probability",
    key: Column | str = "cluster_id",
) -> DataFrame:
    """Add the conversion probability, using either a single forest or the forest for each row's ``key``."""
    if isinstance(forests, Forest):
        forests, key = {0: forests}, F.lit(0)
    return with_predictions(
        df,
        output_col,
        forests,
        Forest.probabilities,
        attribute_inputs(forests.values()),
        key=key,
    )


def explain_attributes(
    df: DataFrame,
    forests: Mapping[int, Forest],
    key: Column | str = "cluster_id",
    shapley: bool = False,
) -> DataFrame:
    """Add the ``EXPLANATION`` columns: a 0-100 score and its log odds as a base value plus per-feature contributions.

    Contributions come from the splits on each row's decision paths, or are exact Shapley values if ``shapley`` is set.
    """
    inputs = attribute_inputs(forests.values())
    explain = explain_by_shapley_values if shapley else Forest.explain
    explained_df = with_predictions(
        df, "_explained", forests, explain, inputs, EXPLANATION_TYPE, key
    )
    explanation_cols = {name: F.col("_explained")[name] for name in EXPLANATION[1:]}
    score = percent(F.col("_explained.probability"))
    return explained_df.withColumns({"tabular_score": score, **explanation_cols}).drop(
        "_explained"
    )


def attribute_inputs(forests: Iterable[Forest]) -> list[Column]:
    """Return the input columns for the features used by at least one of the forests."""
    return binned_inputs(bins for forest in forests for bins in forest.used_bins)
