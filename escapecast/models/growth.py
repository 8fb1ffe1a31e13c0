"""Training state of one boosted ensemble: gradient histograms and split finding, one tree level at a time.

Splits and leaf outputs are derived from the gradient and Hessian of the logistic loss (Friedman, Hastie and
Tibshirani, 2000). Both are quantized to fixed point, so their sums are exact regardless of aggregation order.
Histogram subtraction is therefore exact too: only the smaller child of a split needs to be aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from escapecast.models.applying import sigmoid
from escapecast.models.bin_sums import sums_by_bin
from escapecast.models.trees import (
    NO_SPLIT,
    NODE,
    TreeSettings,
    add_outputs,
    depth_of,
    find_nodes_compact,
)

# Histogram channels: record count, positive count, gradient sum and Hessian sum.
_HISTOGRAM_CHANNELS = 4
SPLIT = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("whole", "i8", _HISTOGRAM_CHANNELS),
        ("left", "i8", _HISTOGRAM_CHANNELS),
    ]
)

_FIXED_POINT_SCALE = 2**20
_MIN_GAIN = 1e-6
# Below this row count, a count and a derivative sum can be packed into one double without losing precision.
_PAIRED_ROWS = 2**16


class TrainingRows(NamedTuple):
    """A block of rows. ``kept`` masks the rows to train on; ``copies`` optionally gives the record count per row."""

    binned: np.ndarray
    labels: np.ndarray
    draws: np.ndarray | None
    margins: np.ndarray
    kept: np.ndarray
    copies: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class Growth:
    """Training state between two tree levels.

    ``widths`` is the bin count per feature, ``records`` the training row count and ``grown`` the completed tree count.
    The stored margins do not yet include the ``recent`` trees. ``tree`` is the current tree, split down to ``level``.
    """

    settings: TreeSettings
    widths: np.ndarray
    records: int
    grown: int = 0
    recent: tuple[np.ndarray, ...] = ()
    tree: np.ndarray | None = None
    level: int = 0

    @property
    def finished(self) -> bool:
        """Whether all trees are grown."""
        return self.grown == self.settings.trees

    def best_splits(self, histogram: np.ndarray) -> np.ndarray:
        """Return the highest-gain ``SPLIT`` for each open node. Ties go to the first feature and the lowest cut."""
        settings = self.settings
        features = self._drawn_features()
        bin_to_feature = np.repeat(np.arange(len(features)), self.widths[features])
        cumulative = histogram.reshape(
            _HISTOGRAM_CHANNELS, -1, len(bin_to_feature)
        ).cumsum(axis=2)
        total = cumulative[:, :, self.widths[features[0]] - 1, None]
        left = cumulative - bin_to_feature * total
        right = total - left

        def score_node(sums: np.ndarray) -> np.ndarray:
            return np.square(sums[2] / _FIXED_POINT_SCALE) / (
                sums[3] / _FIXED_POINT_SCALE + settings.penalty
            )

        min_rows = max(
            settings.smallest_leaf,
            settings.smallest_leaf_share * settings.row_share * self.records,
            1,
        )
        allowed = np.minimum(left[0], right[0]) >= min_rows
        allowed &= (
            np.minimum(left[3], right[3])
            >= settings.smallest_curvature * _FIXED_POINT_SCALE
        )
        gains = (score_node(left) + score_node(right) - score_node(total)) * allowed
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        has_gain = gains[nodes, best] > _MIN_GAIN
        splits = np.zeros(len(gains), SPLIT)
        splits["feature"], splits["gain"] = (
            features[bin_to_feature[best]] * has_gain,
            gains[nodes, best] * has_gain,
        )
        splits["cut"] = np.where(
            has_gain,
            best - np.searchsorted(bin_to_feature, bin_to_feature[best]),
            NO_SPLIT,
        )
        splits["whole"], splits["left"] = total[:, :, 0].T, left[:, nodes, best].T
        return splits

    def after(self, splits: np.ndarray) -> "Growth":
        """Return the state after applying ``splits``. A tree is complete at maximum depth or when no node splits."""
        settings = self.settings
        nodes = self._open_nodes()
        is_split = splits["cut"] != NO_SPLIT
        tree = self._seedling() if self.tree is None else self.tree.copy()
        for name in ("feature", "cut", "gain"):
            tree[name][nodes] = splits[name]
        updated_nodes = np.concatenate(
            [nodes, 2 * nodes[is_split], 2 * nodes[is_split] + 1]
        )
        sums = np.concatenate(
            [
                splits["whole"],
                splits["left"][is_split],
                (splits["whole"] - splits["left"])[is_split],
            ]
        ).T
        tree["records"][updated_nodes], tree["positives"][updated_nodes] = sums[:2]
        tree["output"][updated_nodes] = (
            -settings.learning_rate
            * sums[2]
            / (sums[3] + settings.penalty * _FIXED_POINT_SCALE)
        )

        if is_split.any() and self.level + 1 < settings.depth:
            return replace(self, tree=tree, level=self.level + 1)
        return Growth(
            settings, self.widths, self.records, self.grown + 1, (*self.recent, tree)
        )

    def histogram(self, rows: TrainingRows, halved: bool) -> np.ndarray:
        """Aggregate rows by channel, open node and bin. If ``halved``, include only each split's smaller child."""
        nodes = self._counted_nodes(halved)
        features = self._drawn_features()
        row_mask, node_indices = rows.kept & self._drawn_rows(rows), np.zeros(
            len(rows.kept), np.uint8
        )
        if self.level:
            node_indices = _get_node_indices(
                nodes,
                find_nodes_compact(self.tree, rows.binned, self.level),
                self.level,
            )
            row_mask &= node_indices < len(nodes)
        row_indices = np.flatnonzero(row_mask)
        chunks = np.array_split(row_indices, len(row_indices) // (_PAIRED_ROWS - 1) + 1)
        outputs = [
            (tree["output"], find_nodes_compact(tree, rows.binned, depth_of(tree)))
            for tree in self.recent
        ]
        return sum(
            self._sums(
                rows, outputs, chunk, node_indices.take(chunk), len(nodes), features
            )
            for chunk in chunks
        )

    def histogram_bytes(self, halved: bool) -> int:
        """Return the size of the next histogram in bytes, which is independent of the row count."""
        return (
            8
            * _HISTOGRAM_CHANNELS
            * len(self._counted_nodes(halved))
            * int(self.widths[self._drawn_features()].sum())
        )

    def step(
        self, histogram: np.ndarray, parents: np.ndarray | None
    ) -> tuple[np.ndarray, "Growth", np.ndarray | None]:
        """Return the splits for a histogram of all rows, the next state, and that state's parent histograms.

        If ``parents`` from the previous step is given, ``histogram`` must cover only the smaller child of each split.
        The sibling histograms are derived by subtraction.
        """
        if parents is not None:
            smaller_side = self._counted_nodes(True) % 2
            children = np.repeat(parents - histogram, 2, axis=1)
            children[:, 2 * np.arange(len(smaller_side)) + smaller_side] = histogram
            histogram = children
        splits = self.best_splits(histogram)
        state = self.after(splits)
        return (
            splits,
            state,
            histogram[:, splits["cut"] != NO_SPLIT] if state.level else None,
        )

    def splits_on(self, rows: TrainingRows) -> Iterator[np.ndarray]:
        """Train locally, with ``rows`` as the entire training set, and yield the splits of each level."""
        state, parents = self, None
        while not state.finished:
            rows = rows._replace(
                margins=add_outputs(rows.margins, state.recent, rows.binned)
            )
            state = replace(state, recent=())
            splits, state, parents = state.step(
                state.histogram(rows, parents is not None), parents
            )
            yield splits

    def _sums(
        self,
        rows: TrainingRows,
        outputs: list[tuple[np.ndarray, np.ndarray]],
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        num_nodes: int,
        features: np.ndarray,
    ) -> np.ndarray:
        """Compute the histogram of the rows at ``row_indices``.

        Memory per row is independent of the feature count. Complex numbers accumulate two sums at once.
        ``outputs`` holds each recent tree's outputs and the leaf index of every row. Margins are computed only for
        the selected rows.
        """
        labels = rows.labels.take(row_indices)
        margins = rows.margins.take(row_indices)
        for values, leaves in outputs:
            margins += values.take(leaves.take(row_indices))
        probs = sigmoid(margins)
        gradients = np.rint((probs - labels) * _FIXED_POINT_SCALE)
        hessians = np.rint(probs * (1 - probs) * _FIXED_POINT_SCALE)
        columns = [rows.binned[feature] for feature in features]
        bin_counts = tuple(self.widths[features].tolist())

        def sum_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            pairs = np.empty(len(row_indices), complex)
            pairs.real, pairs.imag = first, second
            sums = sums_by_bin(
                columns, bin_counts, row_indices, node_indices, num_nodes, pairs
            )
            return np.array([sums.real, sums.imag], np.int64)

        if rows.copies is not None:
            counts = rows.copies[row_indices]
            return np.concatenate(
                [
                    sum_pair(counts, counts * labels),
                    sum_pair(counts * gradients, counts * hessians),
                ]
            )
        packed = sum_pair(
            gradients * _PAIRED_ROWS + 1, hessians * _PAIRED_ROWS + labels
        )
        return np.concatenate([packed & (_PAIRED_ROWS - 1), packed // _PAIRED_ROWS])

    def _counted_nodes(self, halved: bool) -> np.ndarray:
        nodes = self._open_nodes()
        return (
            nodes[::2] + self.tree["records"][nodes].reshape(-1, 2).argmin(axis=1)
            if halved
            else nodes
        )

    def _open_nodes(self) -> np.ndarray:
        nodes = np.arange(2**self.level, 2 ** (self.level + 1))
        return (
            nodes
            if self.tree is None
            else nodes[self.tree["cut"][nodes // 2] != NO_SPLIT]
        )

    def _seedling(self) -> np.ndarray:
        tree = np.zeros(2 ** (self.settings.depth + 1), NODE)
        tree["cut"] = NO_SPLIT
        return tree

    def _drawn_features(self) -> np.ndarray:
        n_sampled = max(int(round(self.settings.column_share * len(self.widths), 9)), 1)
        if n_sampled == len(self.widths):
            return np.arange(n_sampled)
        return np.sort(
            np.random.default_rng([self.settings.seed, self.grown]).permutation(
                len(self.widths)
            )[:n_sampled]
        )

    def _drawn_rows(self, rows: TrainingRows) -> np.ndarray:
        """Return the row subsampling mask. A random odd multiplier remixes the fixed row hashes for each tree."""
        if self.settings.row_share == 1:
            return np.ones(len(rows.kept), bool)
        multiplier = (
            np.random.default_rng([self.settings.seed, self.grown, 1]).integers(
                2**64, dtype=np.uint64
            )
            | 1
        )
        return rows.draws.view(np.uint64) * multiplier < np.uint64(
            self.settings.row_share * 2**64
        )


def _get_node_indices(
    target_nodes: np.ndarray, nodes: np.ndarray, level: int
) -> np.ndarray:
    """Return each node's index in a level's ``target_nodes``, or ``len(target_nodes)`` if it is absent."""
    if nodes.dtype == np.uint8:
        indices = np.full(len(nodes), len(target_nodes), np.uint8)
        for index, node in enumerate(target_nodes.tolist()):
            indices -= (nodes == node).view(np.uint8) * (len(target_nodes) - index)
        return indices
    lookup = np.full(2 ** (level + 1), len(target_nodes))
    lookup[target_nodes] = np.arange(len(target_nodes))
    return lookup[nodes]
