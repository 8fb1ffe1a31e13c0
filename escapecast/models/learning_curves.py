"""Learning curves for choosing each cluster's tree count: the loss on held-out folds after every tree.

Truncating an ensemble is equivalent to training it with fewer trees, so one fit per fold and one scan evaluate all
tree counts. All clusters and folds share the same passes over the data.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escapecast.defaults import SEED
from escapecast.domain import FeatureSet
from escapecast.models.applying import compute_partial_summaries
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.tabular import attribute_inputs
from escapecast.models.trees import Forest, TreeSettings, add_outputs
from escapecast.operators.sampling import stratified_folds
from escapecast.workspace import materialize

_LOSS_SCHEMA = "entrant int, trees int, records long, loss double"


def learning_curves(
    train_df: DataFrame,
    features: FeatureSet,
    settings: TreeSettings,
    folds: int,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean ``log_loss`` across folds and its ``standard_error`` per ``cluster_id`` and number of ``trees``.

    A fold is used only if the remaining folds contain both labels. Clusters with no usable fold are omitted.
    The standard error is null when only one fold is usable.
    """
    folds_df = assign_folds(train_df, features, folds, seed)
    fitted = fit_forests(
        folds_df,
        [
            ForestPlan(cid, features, settings, fold)
            for cid, fold in usable_folds(folds_df)
        ],
    )
    forests = {
        (plan.group, 0, plan.left_out): forest for plan, forest in fitted.items()
    }
    return compute_fold_curves(folds_df, forests, folds).drop("entrant")


def assign_folds(
    train_df: DataFrame, features: FeatureSet, folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each record a 1-based ``fold``, stratified by label within its cluster, and materialize the result."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    records = train_df.select("cluster_id", "record_id", "label", *features.names)
    return materialize(
        stratified_folds(records, "record_id", folds, seed, by=["cluster_id"])
    )


def compute_fold_curves(
    folds_df: DataFrame, forests: Mapping[tuple[int, int, int], Forest], folds: int
) -> DataFrame:
    """Compute learning curves in one scan for forests keyed by (``cluster_id``, 0-based ``entrant``, held-out fold)."""
    entrants = defaultdict(dict)
    for (cid, entrant, fold), forest in forests.items():
        entrants[cid * folds + fold - 1][entrant] = forest
    fold_key = F.col("cluster_id").cast("long") * folds + F.col("fold") - 1
    inputs = [F.col("label"), *attribute_inputs(forests.values())]
    partial_losses = compute_partial_summaries(
        folds_df, entrants, _compute_losses, inputs, _LOSS_SCHEMA, fold_key
    )
    per_fold = partial_losses.groupBy("key", "entrant", "trees").agg(
        (F.sum("loss") / F.sum("records")).alias("loss")
    )
    with_cluster_id = per_fold.withColumn(
        "cluster_id", F.floor(F.col("key") / folds).cast("int")
    )
    return with_cluster_id.groupBy("cluster_id", "entrant", "trees").agg(
        F.count("*").alias("folds"),
        F.avg("loss").alias("log_loss"),
        (F.stddev("loss") / F.sqrt(F.count("*"))).alias("standard_error"),
    )


def mark_chosen_tree_count(curves: DataFrame) -> DataFrame:
    """Flag each cluster's lowest-loss tree count as ``best`` and the smallest within one standard error as ``chosen``.

    Curves are flat near their minimum, so cross-validation cannot distinguish the smaller ensemble from the best.
    """
    window = Window.partitionBy("cluster_id")
    best_point = F.min(
        F.struct("log_loss", "trees", F.zeroifnull("standard_error").alias("error"))
    ).over(window)
    within_one_se = F.col("log_loss") <= F.col("lowest.log_loss") + F.col(
        "lowest.error"
    )
    return curves.withColumn("lowest", best_point).select(
        *curves.columns,
        (F.col("trees") == F.col("lowest.trees")).alias("best"),
        (
            F.col("trees") == F.min(F.when(within_one_se, F.col("trees"))).over(window)
        ).alias("chosen"),
    )


def usable_folds(folds_df: DataFrame) -> list[tuple[int, int]]:
    """Return the (cluster ID, fold) pairs for which the remaining folds contain both labels."""
    present = set(
        map(tuple, folds_df.select("cluster_id", "fold", "label").distinct().collect())
    )
    n_folds = Counter((cid, label) for cid, _, label in present)
    folds = sorted({(cid, fold) for cid, fold, _ in present})
    return [
        (cid, n)
        for cid, n in folds
        if all(n_folds[cid, label] > ((cid, n, label) in present) for label in (0, 1))
    ]


def _compute_losses(
    entrants: Mapping[int, Forest], inputs: pa.StructArray
) -> pa.RecordBatch:
    """Compute each forest's total log loss after every tree, binning the rows once for all forests."""
    used_bins = {bins for forest in entrants.values() for bins in forest.used_bins}
    columns = {bins: bins.of(inputs) for bins in used_bins}
    placeholder = np.zeros(len(inputs), np.uint8)
    signs = 1 - 2 * inputs.field("label").to_numpy()
    points = []
    losses = []
    for entrant, forest in entrants.items():
        binned = np.stack([columns.get(bins, placeholder) for bins in forest.bins])
        margins = np.zeros(len(inputs))
        for tree_count, tree in enumerate(forest.trees, start=1):
            margins = add_outputs(margins, [tree], binned)
            points.append((entrant, tree_count))
            losses.append(np.logaddexp(0, signs * margins).sum())
    (entrant_ids, tree_counts), record_counts = np.array(points, np.int32).T, pa.repeat(
        len(inputs), len(losses)
    )
    return pa.record_batch(
        {
            "entrant": entrant_ids,
            "trees": tree_counts,
            "records": record_counts,
            "loss": losses,
        }
    )
