"""Cross-fitting: out-of-fold scoring of a model's training rows.

In-sample scores are optimistically biased, and a stacker trained on them would favor whichever base
model overfits most. The rows are therefore split into folds, and each fold is scored by a variant
of the model that was fitted without it. All variants of all clusters are fitted in the same passes.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.operators.joins import shuffle_hash_join
from escapecast.operators.relational import lookup_by_key
from escapecast.operators.sampling import stratified_folds

FOLDS = (1, 2)
# Marks the full-data variant, which holds out no fold.
NO_FOLD = 0

Model = TypeVar("Model")


class Copy(NamedTuple):
    """Identifies a cluster's model trained without the ``left_out`` fold."""

    cluster_id: int
    left_out: int = NO_FOLD

    @property
    def number(self) -> int:
        """The variant's unique ID."""
        return self.cluster_id * (len(FOLDS) + 1) + self.left_out


def with_folds(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a ``fold`` column, stratified by label so that any label with at least two records appears in both folds."""
    join_keys = [*group_cols, "record_id"]
    folds = stratified_folds(
        records.select(*join_keys, "label"), "record_id", len(FOLDS), by=group_cols
    )
    return shuffle_hash_join(records, folds.drop("label"), join_keys)


def get_trainable_variants(df: DataFrame, folded: bool = True) -> dict[Copy, int]:
    """Return the training row count of each variant whose training set contains both labels.

    If ``folded`` is false, only the full-data variant of each cluster is considered.
    """
    fold = F.col("fold") if folded else F.lit(FOLDS[0]).alias("fold")
    label_counts = defaultdict(Counter)
    for cluster_id, row_fold, label, count in (
        df.groupBy("cluster_id", fold, "label").count().collect()
    ):
        for left_out in {NO_FOLD, *(FOLDS if folded else ())} - {row_fold}:
            label_counts[Copy(cluster_id, left_out)][label] += count
    return {
        variant: counts.total()
        for variant, counts in sorted(label_counts.items())
        if len(counts) == 2
    }


def explode_by_variant(df: DataFrame, variants: Mapping[Copy, int]) -> DataFrame:
    """Explode each row into one row per variant that trains on it, with the variant ID in ``model``."""
    return df.withColumn("model", F.explode(training_variant_ids(variants)))


def training_variant_ids(variants: Mapping[Copy, int]) -> Column:
    """Return an array column with the IDs of the ``variants`` that train on each row."""
    ids_by_cluster = defaultdict(list)
    for variant in variants:
        ids_by_cluster[variant.cluster_id].append(variant.number)
    variant_ids = lookup_by_key(F.col("cluster_id"), ids_by_cluster, "array<int>")
    folded = any(variant.left_out != NO_FOLD for variant in variants)
    return (
        F.array_remove(variant_ids, out_of_fold_variant_id().cast("int"))
        if folded
        else variant_ids
    )


def out_of_fold_variant_id() -> Column:
    """Return the ID of the variant that holds out each row's fold."""
    return Copy(F.col("cluster_id"), F.col("fold")).number


def get_out_of_fold_models(models: Mapping[Copy, Model]) -> dict[int, Model]:
    """Return the models keyed by ``out_of_fold_variant_id``.

    A variant that holds out a label's only row cannot be trained, so it falls back to the full-data model.
    """
    variants = [
        Copy(cluster_id, fold)
        for cluster_id in get_full_data_models(models)
        for fold in FOLDS
    ]
    return {
        variant.number: models.get(variant, models[Copy(variant.cluster_id)])
        for variant in variants
    }


def get_full_data_models(models: Mapping[Copy, Model]) -> dict[int, Model]:
    """Return the models trained on all folds, keyed by cluster."""
    return {
        variant.cluster_id: model
        for variant, model in models.items()
        if variant.left_out == NO_FOLD
    }
