"""Distributed gradient boosting in which all clusters, folds, feature lists and settings share every pass.

Records are binned once. Each ensemble trains on a masked view of that table: a group, a held-out fold and a subset of
columns. In each pass, every block emits a gradient histogram for each ensemble's open nodes, Spark sums them, and the
totals determine the splits. Histogram size depends only on the nodes and bins, and no rows are collected to the driver.

If a group has a single block, its histograms are already the totals, so its task grows many tree levels in one pass.
If the features have few bin combinations, identical records are first aggregated into one weighted row. The trees are
exactly the same however the rows are aggregated or partitioned into blocks.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.concurrency import run_concurrently
from escapecast.defaults import SEED
from escapecast.domain import FeatureSet
from escapecast.functions.hashing import seeded_hash
from escapecast.models.applying import (
    MAX_BROADCAST_BYTES,
    batch_by_size,
    with_predictions,
)
from escapecast.models.binning import Bins, binned_inputs, learn_bins
from escapecast.models.cross_fitting import NO_FOLD
from escapecast.models.growth import SPLIT, Growth, TrainingRows
from escapecast.models.passes import (
    Arrays,
    Block,
    BlockTable,
    Packer,
    Sums,
    count_blocks,
)
from escapecast.models.trees import Forest, TreeSettings, add_outputs

logger = logging.getLogger(__name__)

FIRST_LEVELS_PER_PASS = 16
MOST_LEVELS_PER_PASS = 160
# Tasks re-evaluate any trees missing from the stored margins, so the margins are rewritten at this interval.
PASSES_PER_REWRITE = 8
# Memory budget for caching parent histograms, which halves the next ones through histogram subtraction.
# An ensemble that exceeds its share computes the histograms of both children.
KEPT_HISTOGRAM_BYTES = 128 * 2**20

# Results are keyed by ensemble and step. This sentinel step holds the number of records processed in the pass.
_RECORD_COUNT_KEY = -1


class ForestPlan(NamedTuple):
    """Specification of an ensemble to fit on the records of a ``group``, excluding the ``left_out`` fold."""

    group: int
    features: FeatureSet
    settings: TreeSettings
    left_out: int = NO_FOLD


@dataclass(frozen=True, eq=False)
class _FitState:
    """Ensemble state sent to tasks: its slice of the table, its index within the group (``seat``) and its progress.

    If the group has a single block, each pass grows ``levels`` tree levels. Otherwise ``levels`` is 0 and each block
    emits a histogram, which may be ``halved`` through histogram subtraction.
    """

    group: int
    left_out: int
    columns: list[int]
    seat: int
    growth: Growth
    levels: int
    halved: bool = False

    @property
    def result_bytes(self) -> int:
        """Upper bound on the bytes a block emits in the next pass."""
        split_bytes = (
            self.levels * 2 ** (self.growth.settings.depth - 1) * SPLIT.itemsize
        )
        return split_bytes or self.growth.histogram_bytes(self.halved)

    @property
    def moved_bytes(self) -> int:
        """Estimated bytes transferred to and from a task in the next pass."""
        trees = (*self.growth.recent, self.growth.tree)
        return self.result_bytes + sum(
            tree.nbytes for tree in trees if tree is not None
        )


def fit_forests(
    rows: DataFrame,
    plans: Iterable[ForestPlan],
    group: str = "cluster_id",
    key: str = "record_id",
    begun: Mapping[ForestPlan, Forest] | None = None,
) -> dict[ForestPlan, Forest]:
    """Fit all ``plans`` on rows with an integer ``group``, a ``key``, a 0/1 ``label``, the features and any ``fold``.

    The trees depend only on the data, not on row order or the Spark cluster. A group with no rows raises an error.
    Plans in ``begun`` are warm-started: they keep the existing trees and bins, whether fitted on these rows or on
    others, and grow only the remaining trees.
    """
    plans, begun = list(dict.fromkeys(plans)), begun or {}
    if not plans:
        return {}
    features = FeatureSet.union(plan.features for plan in plans)
    fold = (
        F.col("fold")
        if any(plan.left_out != NO_FOLD for plan in plans)
        else F.lit(NO_FOLD + 1)
    )
    counts_df = rows.groupBy(group, fold.alias("fold")).count()
    plans_per_group = Counter(plan.group for plan in plans)
    fold_sizes = defaultdict(Counter)
    warm_start_bins = _get_warm_start_bins(begun)
    needs_bins = any(
        name not in warm_start_bins[group_id]
        for group_id in plans_per_group
        for name in features.names
    )
    fit_bins = partial(learn_bins, rows, features, group) if needs_bins else dict
    fitted_bins, counts = run_concurrently(
        rows.sparkSession, fit_bins, counts_df.collect
    )
    for row_group, row_fold, num_records in counts:
        fold_sizes[row_group][row_fold] = num_records
    if set(plans_per_group) - set(fold_sizes):
        raise ValueError("there are no rows to learn from")
    bins = {
        group_id: {
            name: warm_start_bins[group_id].get(name) or fitted_bins[group_id][name]
            for name in features.names
        }
        for group_id in plans_per_group
    }

    examples = rows.select(
        F.col(group).alias("group"),
        seeded_hash(SEED, "boost", key).alias("draw"),
        fold.alias("fold"),
        "label",
        F.struct(*binned_inputs(bins[plans[0].group].values())).alias("inputs"),
    )
    counts = {group_id: fold_sizes[group_id].total() for group_id in plans_per_group}
    pack = _pack
    max_distinct = {
        group_id: 2
        * len(fold_sizes[group_id])
        * math.prod(_count_bins_per_feature(bins[group_id]))
        for group_id in plans_per_group
    }
    if _should_aggregate_rows(plans, counts, max_distinct):
        examples = _aggregate_binned_rows(examples, bins)
        counts = max_distinct
        pack = _pack_aggregated
    pack_pruned = partial(
        _pack_without_unused, _find_unused_arrays(plans), partial(pack, bins)
    )
    with BlockTable(
        examples, counts, pack_pruned, max(plans_per_group.values())
    ) as table:
        fits, index_counters = {}, defaultdict(count)
        for fit_id, plan in enumerate(plans):
            group_id, plan_features, settings, left_out = plan
            initial_trees = tuple(begun[plan].trees) if plan in begun else ()
            widths = np.array(
                [len(bins[group_id][name].cuts) + 1 for name in plan_features.names]
            )
            growth = Growth(
                settings,
                widths,
                fold_sizes[group_id].total() - fold_sizes[group_id][left_out],
                len(initial_trees),
                initial_trees,
            )
            columns = list(map(features.names.index, plan_features.names))
            levels = FIRST_LEVELS_PER_PASS if table.counts[group_id] == 1 else 0
            fits[fit_id] = _FitState(
                group_id,
                left_out,
                columns,
                next(index_counters[group_id]),
                growth,
                levels,
            )
        trees = _grow(table, fits)
    return {
        plan: Forest(
            tuple(bins[plan.group][name] for name in plan.features.names),
            np.array(trees[fit_id]),
        )
        for fit_id, plan in enumerate(plans)
    }


def _get_warm_start_bins(
    begun: Mapping[ForestPlan, Forest],
) -> defaultdict[int, dict[str, Bins]]:
    """Validate the warm-start ensembles and return their bins by group and feature."""
    bins_by_group = defaultdict(dict)
    for plan, forest in begun.items():
        if (forest.features, forest.depth) != (plan.features, plan.settings.depth):
            raise ValueError(
                "an ensemble can only go on with its own features and depth"
            )
        if len(forest.trees) >= plan.settings.trees:
            raise ValueError("a begun ensemble must have fewer trees than its plan")
        if any(
            bins_by_group[plan.group].setdefault(bins.feature, bins) != bins
            for bins in forest.bins
        ):
            raise ValueError("the begun ensembles of a group must share their bins")
    return bins_by_group


def _grow(table: BlockTable, fits: dict[int, _FitState]) -> dict[int, list[np.ndarray]]:
    trees = defaultdict(list)
    parent_histograms = {}
    num_passes = 0
    while fits:
        if num_passes % PASSES_PER_REWRITE == 0 and any(
            fit.growth.recent for fit in fits.values()
        ):
            table.rewrite(partial(_update_margins, dict(fits), table.lanes))
            for fit_id, fit in fits.items():
                trees[fit_id] += fit.growth.recent
                fits[fit_id] = replace(fit, growth=replace(fit.growth, recent=()))
        for fit_batch in batch_by_size(
            fits, lambda fit: fit.moved_bytes, MAX_BROADCAST_BYTES
        ):
            fits |= _run_boosting_pass(
                table, fit_batch, parent_histograms, KEPT_HISTOGRAM_BYTES // len(fits)
            )
        for fit_id in [fit_id for fit_id, fit in fits.items() if fit.growth.finished]:
            trees[fit_id] += fits.pop(fit_id).growth.recent
        num_passes += 1
    logger.info("Grew %d ensembles in %d passes", len(trees), num_passes)
    return trees


def _run_boosting_pass(
    table: BlockTable,
    fits: Mapping[int, _FitState],
    parent_histograms: dict[int, np.ndarray],
    max_cached_bytes: int,
) -> dict[int, _FitState]:
    """Run one pass and return the updated ensemble states.

    Consumes their entries in ``parent_histograms`` and caches new ones of up to ``max_cached_bytes`` each.
    """
    bytes_by_group, updated = Counter(), {}
    for fit in fits.values():
        bytes_by_group[fit.group] += fit.result_bytes
    totals = table.add_up(partial(_summarize, fits, table.lanes), bytes_by_group)
    for fit_id, fit in fits.items():
        growth = fit.growth
        if totals[fit_id, _RECORD_COUNT_KEY].item() != growth.records:
            raise RuntimeError("some blocks of the training table gave no histogram")
        if fit.levels:
            for step in range(fit.levels):
                growth = (
                    growth if growth.finished else growth.after(totals[fit_id, step])
                )
            updated[fit_id] = replace(fit, growth=growth, levels=MOST_LEVELS_PER_PASS)
        else:
            _, growth, split_histograms = growth.step(
                totals[fit_id, 0], parent_histograms.pop(fit_id, None)
            )
            if (
                split_histograms is not None
                and split_histograms.nbytes <= max_cached_bytes
            ):
                parent_histograms[fit_id] = split_histograms
            updated[fit_id] = replace(
                fit, growth=growth, halved=fit_id in parent_histograms
            )
    return updated


def _pack(
    bins: Mapping[int, Mapping[str, Bins]], group: int, rows: pa.RecordBatch
) -> Arrays:
    return {
        "binned": np.stack(
            [feature_bins.of(rows["inputs"]) for feature_bins in bins[group].values()]
        ),
        **_row_arrays(rows),
    }


def _should_aggregate_rows(
    plans: Iterable[ForestPlan],
    counts: Mapping[int, int],
    max_distinct: Mapping[int, int],
) -> bool:
    """Check whether aggregated rows fit in one block while the raw records do not.

    Row subsampling needs individual records, so it rules out aggregation.
    """
    fewer_blocks = (
        count_blocks(max(max_distinct.values()))
        == 1
        < count_blocks(max(counts.values()))
    )
    return fewer_blocks and all(plan.settings.row_share == 1 for plan in plans)


def _aggregate_binned_rows(
    examples: DataFrame, bins: Mapping[int, Mapping[str, Bins]]
) -> DataFrame:
    """Count rows as ``copies`` by group, fold, label and ``cell``, the flat index of a bin combination."""

    def compute_cell_ids(
        group_bins: Mapping[str, Bins], inputs: pa.StructArray
    ) -> np.ndarray:
        cell_ids = np.zeros(len(inputs), int)
        for feature_bins, width in zip(
            group_bins.values(), _count_bins_per_feature(group_bins)
        ):
            cell_ids = cell_ids * width + feature_bins.of(inputs.field("inputs"))
        return cell_ids

    binned_df = with_predictions(
        examples, "cell", bins, compute_cell_ids, [F.col("inputs")], "long", "group"
    )
    counts_df = binned_df.groupBy("group", "fold", "label", "cell").agg(
        F.count("*").alias("copies")
    )
    return counts_df.withColumn("draw", F.col("cell"))


def _pack_aggregated(
    bins: Mapping[int, Mapping[str, Bins]], group: int, rows: pa.RecordBatch
) -> Arrays:
    widths = np.array(_count_bins_per_feature(bins[group]))[:, None]
    binned = (
        rows["cell"].to_numpy() // (widths.prod() // widths.cumprod(axis=0)) % widths
    )
    return {
        "binned": binned.astype(np.uint8),
        "copies": rows["copies"].to_numpy().copy(),
        **_row_arrays(rows),
    }


def _row_arrays(rows: pa.RecordBatch) -> Arrays:
    return {
        "labels": rows["label"].to_numpy().astype(np.int8),
        "folds": rows["fold"].to_numpy().astype(np.int16),
        "draws": rows["draw"].to_numpy().copy(),
    }


def _find_unused_arrays(plans: list[ForestPlan]) -> set[str]:
    """Return the names of arrays that no plan reads. Every pass sends whole blocks to tasks, so these are pruned."""
    needed = {
        "draws": any(plan.settings.row_share < 1 for plan in plans),
        "folds": any(plan.left_out != NO_FOLD for plan in plans),
    }
    return {name for name, is_needed in needed.items() if not is_needed}


def _pack_without_unused(
    unread: set[str], pack: Packer, group: int, rows: pa.RecordBatch
) -> Arrays:
    return {
        name: array for name, array in pack(group, rows).items() if name not in unread
    }


def _count_bins_per_feature(bins: Mapping[str, Bins]) -> list[int]:
    return [len(feature_bins.cuts) + 1 for feature_bins in bins.values()]


def _iter_ensemble_rows(
    fits: Mapping[int, _FitState], lanes: int, block: Block
) -> Iterator[tuple[int, _FitState, TrainingRows]]:
    """Yield each ensemble assigned to this block replica, with its view of the training rows."""
    group, lane, arrays = block
    for fit_id, fit in fits.items():
        if (fit.group, fit.seat % lanes) == (group, lane):
            binned = arrays["binned"]
            labels = arrays["labels"]
            binned = (
                binned
                if fit.columns == list(range(len(binned)))
                else binned[fit.columns]
            )
            train_mask = (
                arrays["folds"] != fit.left_out
                if "folds" in arrays
                else np.ones(len(labels), bool)
            )
            margins = arrays.get(
                f"margins {fit_id}", np.broadcast_to(0.0, len(train_mask))
            )
            yield fit_id, fit, TrainingRows(
                binned,
                labels,
                arrays.get("draws"),
                margins,
                train_mask,
                arrays.get("copies"),
            )


def _summarize(
    fits: Mapping[int, _FitState], lanes: int, blocks: Iterator[Block]
) -> Sums:
    """Yield each block's record count and histogram per ensemble. A group's only block yields splits, not a histogram."""
    for block in blocks:
        for fit_id, fit, rows in _iter_ensemble_rows(fits, lanes, block):
            num_records = (
                np.count_nonzero(rows.kept)
                if rows.copies is None
                else rows.copies[rows.kept].sum()
            )
            yield (fit_id, _RECORD_COUNT_KEY), np.array([num_records])
            if fit.levels:
                levels = islice(fit.growth.splits_on(rows), fit.levels)
                yield from (
                    ((fit_id, step), splits) for step, splits in enumerate(levels)
                )
            else:
                yield (fit_id, 0), fit.growth.histogram(rows, fit.halved)


def _update_margins(fits: Mapping[int, _FitState], lanes: int, block: Block) -> Arrays:
    ensemble_rows = _iter_ensemble_rows(fits, lanes, block)
    margins = {
        f"margins {fit_id}": add_outputs(rows.margins, fit.growth.recent, rows.binned)
        for fit_id, fit, rows in ensemble_rows
    }
    return {
        name: array
        for name, array in block.arrays.items()
        if not name.startswith("margins")
    } | margins
