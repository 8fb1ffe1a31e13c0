"""Combine the tabular and text scores into one conversion probability by stacking (Wolpert, 1992)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.concurrency import run_concurrently
from escapecast.domain import TEXT_FIELDS, FeatureSet
from escapecast.functions.text import SEQUENCE_LENGTH
from escapecast.models.applying import with_predictions
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.cross_fitting import (
    Copy,
    get_trainable_variants,
    out_of_fold_variant_id,
    get_out_of_fold_models,
    get_full_data_models,
    with_folds,
)
from escapecast.models.tabular import attribute_inputs
from escapecast.models.trees import Forest, TreeSettings
from escapecast.models.wording import (
    DEFAULT_TEXT_MODEL,
    TEXT_MODELS,
    AnyTextModel,
    tokenize_for_model,
    with_text_model_inputs,
)
from escapecast.operators.oversampling import balance_classes
from escapecast.operators.sizing import is_small, ensure_parallelism
from escapecast.workspace import materialize

BASE_SCORES = ("tabular_score", "text_score")
SCORES = (*BASE_SCORES, "stacked_score")
SCORE_FIELDS = ", ".join(f"{name}: double" for name in SCORES)
# With only two inputs, large leaves prevent the trees from overfitting the synthetic samples.
STACKER_LEAF_SHARE = 0.05


@dataclass(frozen=True)
class StackingPlan:
    """Tree settings for the tabular model and stacker, the text model type, and its token limit (``None``: all)."""

    trees: TreeSettings = TreeSettings()
    text_model: str = DEFAULT_TEXT_MODEL
    last_tokens: int | None = SEQUENCE_LENGTH

    def __post_init__(self) -> None:
        if self.text_model not in TEXT_MODELS:
            raise ValueError(f"the text model must be one of {', '.join(TEXT_MODELS)}")


class BaseModels(NamedTuple):
    """One forest per feature set and a shared text model."""

    forests: list[Forest]
    text: AnyTextModel


@dataclass(frozen=True, eq=False)
class StackedModel:
    """The two base models and the meta-model that combines their scores."""

    tabular: Forest
    text: AnyTextModel
    stacker: Forest

    def scores(self, inputs: pa.StructArray) -> dict[str, np.ndarray]:
        """Return each row's ``SCORES``, in the range 0 to 1."""
        base_scores = [
            model.probabilities(inputs) for model in (self.tabular, self.text)
        ]
        input_names = [bins.input_name for bins in self.stacker.bins]
        stacked_scores = self.stacker.probabilities(
            pa.StructArray.from_arrays(base_scores, input_names)
        )
        return dict(zip(SCORES, (*base_scores, stacked_scores)))


def stage_records(
    train_df: DataFrame,
    feature_sets: Sequence[FeatureSet],
    *passthrough_cols: str,
    text_model: str = DEFAULT_TEXT_MODEL,
) -> DataFrame:
    """Materialize the training records with a ``fold`` column and ``tokens`` in the format ``text_model`` expects."""
    columns = dict.fromkeys(
        [
            "cluster_id",
            "record_id",
            "label",
            *FeatureSet.union(feature_sets).names,
            *passthrough_cols,
        ]
    )
    folds_df = with_folds(
        train_df.select(*columns | dict.fromkeys(TEXT_FIELDS)), ["cluster_id"]
    )
    # Large inputs have already been repartitioned by the join that assigns folds.
    partitioned_df = (
        ensure_parallelism(folds_df, "record_id") if is_small(train_df) else folds_df
    )
    return materialize(
        partitioned_df.select(
            *columns, "fold", tokenize_for_model(text_model).alias("tokens")
        )
    )


def fit_base_models(
    staged_df: DataFrame, feature_sets: Sequence[FeatureSet], plan: StackingPlan
) -> dict[Copy, BaseModels]:
    """Fit every variant of the base models for the clusters that contain both classes."""
    variants = get_trainable_variants(staged_df)
    if not variants:
        return {}
    plans_by_variant = {
        variant: [
            ForestPlan(variant.cluster_id, features, plan.trees, variant.left_out)
            for features in feature_sets
        ]
        for variant in variants
    }
    forests, text_models = run_concurrently(
        staged_df.sparkSession,
        partial(
            fit_forests,
            staged_df,
            [p for plans in plans_by_variant.values() for p in plans],
        ),
        partial(TEXT_MODELS[plan.text_model], staged_df, variants, plan.last_tokens),
    )
    return {
        variant: BaseModels([forests[p] for p in plans], text_models[variant])
        for variant, plans in plans_by_variant.items()
    }


def fit_stackers(
    staged_df: DataFrame,
    base_models: Mapping[Copy, BaseModels],
    tree_settings: TreeSettings,
) -> dict[int, list[StackedModel]]:
    """Fit a stacker per cluster and feature set on the out-of-fold tabular and text scores.

    The classes are first balanced by borderline oversampling.
    """
    if not base_models:
        return {}
    full_data_models = get_full_data_models(base_models)
    oof_models = get_out_of_fold_models(base_models)
    num_feature_sets = len(next(iter(full_data_models.values())).forests)
    input_df, inputs = with_text_model_inputs(
        staged_df,
        {key: models.text for key, models in oof_models.items()},
        out_of_fold_variant_id(),
        F.col("tokens"),
    )
    inputs += attribute_inputs(
        forest for models in oof_models.values() for forest in models.forests
    )
    scored_df = with_predictions(
        input_df,
        "points",
        oof_models,
        _base_scores,
        inputs,
        "array<array<double>>",
        out_of_fold_variant_id(),
    )
    exploded_df = scored_df.select(
        "cluster_id",
        "record_id",
        "label",
        F.posexplode("points").alias("place", "point"),
    )
    points_df = exploded_df.selectExpr(
        f"cluster_id * {num_feature_sets} + place AS stacker",
        "record_id AS id",
        "point",
        "label",
    )
    balanced_df = balance_classes(
        materialize(points_df), tree_settings.seed, group="stacker"
    )
    examples_df = balanced_df.withColumns(
        {name: F.col("point")[i] for i, name in enumerate(BASE_SCORES)}
    )

    stacker_args = FeatureSet((), BASE_SCORES), replace(
        tree_settings, smallest_leaf_share=STACKER_LEAF_SHARE
    )
    plans_by_cluster = {
        key: [
            ForestPlan(key * num_feature_sets + i, *stacker_args)
            for i in range(num_feature_sets)
        ]
        for key in full_data_models
    }
    stackers = fit_forests(
        examples_df,
        [plan for plans in plans_by_cluster.values() for plan in plans],
        "stacker",
        "id",
    )
    return {
        key: [
            StackedModel(forest, models.text, stackers[plan])
            for forest, plan in zip(models.forests, plans_by_cluster[key])
        ]
        for key, models in full_data_models.items()
    }


def fit_stacked_classifiers(
    train_df: DataFrame,
    features: FeatureSet = FeatureSet(),
    plan: StackingPlan = StackingPlan(),
) -> dict[int, StackedModel]:
    """Fit a stacked model for each cluster with both classes. Its base models train on all of the cluster's records."""
    staged_df = stage_records(train_df, [features], text_model=plan.text_model)
    stacked_models = fit_stackers(
        staged_df, fit_base_models(staged_df, [features], plan), plan.trees
    )
    return {cluster_id: model for cluster_id, (model,) in stacked_models.items()}


def score_stacked(df: DataFrame, models: Mapping[int, StackedModel]) -> DataFrame:
    """Add the ``SCORES`` columns, scoring each record with its cluster's model."""

    def predict(model: StackedModel, batch: pa.StructArray) -> pa.Array:
        return pa.record_batch(model.scores(batch)).to_struct_array()

    input_df, inputs = with_text_model_inputs(
        df, {key: model.text for key, model in models.items()}, F.col("cluster_id")
    )
    inputs += attribute_inputs(model.tabular for model in models.values())
    scored_df = with_predictions(
        input_df, "_scores", models, predict, inputs, f"struct<{SCORE_FIELDS}>"
    )
    return scored_df.select(*df.columns, "_scores.*")


def _base_scores(models: BaseModels, inputs: pa.StructArray) -> pa.Array:
    """Return a (tabular score, text score) pair for each row and feature set."""
    text_scores = models.text.probabilities(inputs)
    scores = np.stack(
        [
            np.stack([forest.probabilities(inputs), text_scores], axis=1)
            for forest in models.forests
        ],
        axis=1,
    )
    pairs = pa.ListArray.from_arrays(
        np.arange(0, scores.size + 1, 2, np.int32), scores.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(pairs) + 1, len(models.forests), np.int32), pairs
    )
