"""Tree hyperparameter tuning by stratified cross-validation, with per-fold AUC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.defaults import SEED
from escapecast.domain import FeatureSet
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.cross_fitting import NO_FOLD
from escapecast.models.tabular import score_attributes
from escapecast.models.trees import Forest, TreeSettings
from escapecast.operators.evaluation import roc_summary
from escapecast.operators.sampling import stratified_folds
from escapecast.workspace import materialize


class FoldResult(NamedTuple):
    """A held-out fold's record counts and validation AUC. The AUC is None unless both classes are present."""

    fold: int
    records: int
    positives: int
    auc: float | None


@dataclass(frozen=True)
class Trial:
    """One candidate's per-fold results and its ``refit`` on the full training set (None if that set is empty)."""

    settings: TreeSettings
    folds: list[FoldResult]
    refit: Forest | None

    @property
    def mean_auc(self) -> float | None:
        aucs = [fold.auc for fold in self.folds if fold.auc is not None]
        return fmean(aucs) if aucs else None


def grid_search(
    train_df: DataFrame,
    features: FeatureSet,
    grid: Sequence[TreeSettings],
    folds: int = 5,
    seed: int = SEED,
) -> tuple[list[Trial], Trial]:
    """Cross-validate every candidate on the same folds. Return all trials and the first with the highest mean AUC.

    Folds are masks over one binned table. Every candidate is refitted in the same passes as the fold models, so the
    best one needs no extra passes over the data.
    """
    input_df = train_df.select(
        "record_id", "label", *features.names, F.lit(0).alias("_group")
    )
    folds_df = materialize(stratified_folds(input_df, "record_id", folds, seed))
    counts = folds_df.groupBy("fold").agg(F.count("*"), F.sum("label")).collect()
    fold_sizes = {fold: (records, positives) for fold, records, positives in counts}
    eval_folds = sorted(fold_sizes) if len(fold_sizes) > 1 else []
    plans = {
        (candidate, fold): ForestPlan(0, features, settings, fold)
        for candidate, settings in enumerate(grid)
        for fold in ([NO_FOLD, *eval_folds] if fold_sizes else [])
    }
    forests_by_plan = fit_forests(folds_df, plans.values(), "_group")
    forests = {key: forests_by_plan[plan] for key, plan in plans.items()}
    aucs = _fold_aucs(
        folds_df,
        len(grid),
        {key: forest for key, forest in forests.items() if key[1] in eval_folds},
    )

    def build_trial(candidate: int) -> Trial:
        results = [
            FoldResult(n, *fold_sizes.get(n, (0, 0)), aucs.get((candidate, n)))
            for n in range(1, folds + 1)
        ]
        return Trial(grid[candidate], results, forests.get((candidate, NO_FOLD)))

    trials = list(map(build_trial, range(len(grid))))
    return trials, max(trials, key=lambda trial: trial.mean_auc or 0.0)


def _fold_aucs(
    folds_df: DataFrame, num_candidates: int, forests: Mapping[tuple[int, int], Forest]
) -> dict[tuple[int, int], float | None]:
    """Compute the AUC of every (candidate, fold) pair from out-of-fold predictions in a single aggregation."""
    forests_by_id = {
        fold * num_candidates + candidate: forest
        for (candidate, fold), forest in forests.items()
    }
    exploded_df = folds_df.withColumn(
        "candidate", F.explode(F.lit(list(range(num_candidates))))
    )
    scored_df = score_attributes(
        exploded_df,
        forests_by_id,
        key=F.col("fold") * num_candidates + F.col("candidate"),
    )
    summary_df = roc_summary(scored_df, "probability", ["candidate", "fold"])
    return {(row["candidate"], row["fold"]): row["auc"] for row in summary_df.collect()}
