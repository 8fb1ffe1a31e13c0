"""Per-cluster tuning of tree hyperparameters by successive halving (Jamieson and Talwalkar, 2016).

All candidates are first cross-validated with a few trees. Each cluster's best are promoted to the next *rung*, where
they warm-start from their existing trees and grow several times as many, until one remains. No tree is trained twice,
bins are fitted once, and all clusters, candidates and folds of a rung share the same passes over the data.

Early rungs favour candidates that converge quickly, so all candidates should use the same learning rate.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.defaults import SEED
from escapecast.domain import FeatureSet
from escapecast.models.boosting import ForestPlan, fit_forests
from escapecast.models.cross_fitting import NO_FOLD
from escapecast.models.learning_curves import (
    assign_folds,
    compute_fold_curves,
    usable_folds,
)
from escapecast.models.trees import Forest, TreeSettings

# (cluster ID, candidate index, held-out fold)
_ForestKey = tuple[int, int, int]
_BASELINE = -1


class RungResult(NamedTuple):
    """A candidate's lowest mean ``log_loss`` on a rung, reached with the first ``best_trees`` of its ``trees``."""

    cluster_id: int
    rung: int
    rank: int
    candidate: int
    trees: int
    best_trees: int
    log_loss: float


@dataclass(frozen=True)
class HalvingResult:
    """Search results, where ``standings`` ranks the ``candidates`` on each rung.

    Rungs and ranks are 1-based; candidate indices are 0-based. If the search had a baseline, ``finalists`` and
    ``baselines`` hold each cluster's forests fitted on all records.
    """

    candidates: Sequence[TreeSettings]
    standings: list[RungResult]
    finalists: Mapping[int, Forest]
    baselines: Mapping[int, Forest]

    @property
    def winners(self) -> dict[int, TreeSettings]:
        """The settings of each cluster's final candidate, with its best tree count."""
        top_ranked = (row for row in self.standings if row.rank == 1)
        return {
            row.cluster_id: replace(
                self.candidates[row.candidate], trees=row.best_trees
            )
            for row in top_ranked
        }

    @property
    def refits(self) -> dict[int, Forest]:
        """The winners fitted on all records. Truncating a finalist is equivalent to refitting with fewer trees."""
        winners = self.winners
        return {
            cid: replace(model, trees=model.trees[: winners[cid].trees])
            for cid, model in self.finalists.items()
        }


def run_successive_halving(
    train_df: DataFrame,
    features: FeatureSet,
    candidates: Sequence[TreeSettings],
    folds: int = 3,
    one_in: int = 3,
    seed: int = SEED,
    baseline: TreeSettings | None = None,
) -> HalvingResult:
    """Select the best candidate for each ``cluster_id`` by successive halving.

    Each rung promotes the top 1 / ``one_in`` of its candidates, and the last rung trains the full number of trees.
    Ties go to the earlier candidate and the lower tree count. Clusters too small to cross-validate have no results.
    If ``baseline`` is given, it and the final candidate are also fitted on all records during the last rung's passes.
    """
    if not candidates or one_in < 2:
        raise ValueError(
            "there must be candidates, of which at most one in two goes on"
        )
    folds_df = assign_folds(train_df, features, folds, seed)
    active_keys = [
        (cid, cand, fold)
        for cid, fold in usable_folds(folds_df)
        for cand in range(len(candidates))
    ]
    rung_sizes, forests, results = (
        count_candidates_per_rung(len(candidates), one_in),
        {},
        [],
    )
    for rung, num_promoted in enumerate(
        [*rung_sizes[1:], 0] if active_keys else [], start=1
    ):
        settings = [
            replace(
                cfg, trees=math.ceil(cfg.trees / one_in ** (len(rung_sizes) - rung))
            )
            for cfg in candidates
        ]
        plans = {
            (cid, cand, fold): ForestPlan(cid, features, settings[cand], fold)
            for cid, cand, fold in active_keys
        }
        if baseline and not num_promoted:
            plans |= {
                (cid, cand, NO_FOLD): ForestPlan(cid, features, settings[cand])
                for cid, cand, _ in active_keys
            }
            plans |= {
                (cid, _BASELINE, NO_FOLD): ForestPlan(cid, features, baseline)
                for cid, _, _ in active_keys
            }
        forests = _extend_forests(folds_df, plans, forests)
        ranked = _rank_candidates(
            folds_df, {key: forests[key] for key in active_keys}, folds, rung, settings
        )
        promoted = {
            (row.cluster_id, row.candidate)
            for row in ranked
            if row.rank <= num_promoted
        }
        active_keys, results = [
            key for key in active_keys if key[:2] in promoted
        ], results + ranked
    finalists = {
        cid: forest
        for (cid, cand, fold), forest in forests.items()
        if fold == NO_FOLD and cand != _BASELINE
    }
    baselines = {
        cid: forest for (cid, cand, _), forest in forests.items() if cand == _BASELINE
    }
    return HalvingResult(candidates, results, finalists, baselines)


def count_candidates_per_rung(num_candidates: int, one_in: int) -> list[int]:
    """Return the number of candidates on each rung, down to one."""
    sizes = [num_candidates]
    while sizes[-1] > 1:
        sizes.append(math.ceil(sizes[-1] / one_in))
    return sizes


def _extend_forests(
    df: DataFrame,
    plans: Mapping[_ForestKey, ForestPlan],
    previous: Mapping[_ForestKey, Forest],
) -> dict[_ForestKey, Forest]:
    fitted = {plan: previous[key] for key, plan in plans.items() if key in previous}
    partial = {
        plan: forest
        for plan, forest in fitted.items()
        if len(forest.trees) < plan.settings.trees
    }
    fitted |= fit_forests(
        df,
        [plan for plan in plans.values() if plan in partial or plan not in fitted],
        begun=partial,
    )
    return {key: fitted[plan] for key, plan in plans.items()}


def _rank_candidates(
    df: DataFrame,
    forests: Mapping[_ForestKey, Forest],
    folds: int,
    rung: int,
    settings: Sequence[TreeSettings],
) -> list[RungResult]:
    """Rank each cluster's candidates by their lowest cross-validated log loss.

    Clusters retain different candidates, so these are reindexed per cluster and score only that cluster's records.
    """
    cluster_candidates: dict[int, list[int]] = {}
    for cid, cand in sorted({key[:2] for key in forests}):
        cluster_candidates.setdefault(cid, []).append(cand)
    indexed = {
        (cid, cluster_candidates[cid].index(cand), fold): forest
        for (cid, cand, fold), forest in forests.items()
    }
    curves = compute_fold_curves(df, indexed, folds).groupBy("cluster_id", "entrant")
    # Round off floating-point differences caused by summation order, so that identical ensembles tie.
    points = curves.agg(F.min(F.struct(F.round("log_loss", 10), "trees"))).collect()
    best = {
        (cid, cluster_candidates[cid][index]): tuple(point)
        for cid, index, point in points
    }
    return [
        RungResult(
            cid, rung, rank, cand, settings[cand].trees, best[cid, cand][1], loss
        )
        for cid, candidates in cluster_candidates.items()
        for rank, (loss, cand) in enumerate(
            sorted((best[cid, cand][0], cand) for cand in candidates), start=1
        )
    ]
