"""Array-backed gradient-boosted trees, with prediction and feature attribution.

Each tree is an array of nodes with the root at index 1 and the children of node ``n`` at ``2n`` and ``2n + 1``. A row
goes to the right child if its bin index for the node's ``feature`` is greater than the node's ``cut``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from escapecast.defaults import SEED
from escapecast.domain import FeatureSet
from escapecast.models.applying import sigmoid
from escapecast.models.binning import Bins

NODE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("records", "i8"),
        ("positives", "i8"),
        ("output", "f8"),
    ],
    align=True,
)
# Sentinel cut value that marks a leaf. No bin index exceeds it.
NO_SPLIT = 255
ROOT = 1
MAX_TREE_DEPTH = 12
EXPLANATION_TYPE = """struct<
    probability: double, margin: double, base: double, contributions: array<double>, top_feature: string>"""

# Up to this depth, and given enough rows, evaluating every split on all rows is faster than per-row node lookups.
_COMPARED_LEVELS, _FEWEST_COMPARED_ROWS = 5, 2048
# Number of (tree, row) pairs evaluated per batch, sized to fit in the CPU cache.
_COMPARED_PAIRS = 2**17


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a boosted-tree classifier. Rows and columns are resampled for each tree.

    A leaf requires at least ``smallest_leaf`` records, a ``smallest_leaf_share`` fraction of all records, and a Hessian
    sum of ``smallest_curvature``. ``penalty`` is the L2 regularization term added to that sum to shrink its output.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    smallest_leaf: int = 4
    smallest_leaf_share: float = 0.0
    smallest_curvature: float = 1.0
    penalty: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"there must be trees, and their depth must be from 1 to {MAX_TREE_DEPTH}"
            )
        if not (
            0 < self.row_share <= 1 and 0 < self.column_share <= 1 and self.penalty > 0
        ):
            raise ValueError(
                "the shares must be above 0 and at most 1, and the penalty above 0"
            )


class LeafRule(NamedTuple):
    """A leaf's decision rule, log-odds contribution and training record statistics."""

    tree: int
    leaf: int
    rule: str
    output: float
    records: int
    positive_rate: float | None


@dataclass(frozen=True, eq=False)
class Forest:
    """A boosted ensemble. ``trees`` holds one tree per row, and each node's feature is an index into ``bins``."""

    bins: tuple[Bins, ...]
    trees: np.ndarray

    @property
    def features(self) -> FeatureSet:
        """The candidate features available for splits."""
        categorical = tuple(bins.feature for bins in self.bins if bins.is_category)
        return FeatureSet(
            categorical,
            tuple(bins.feature for bins in self.bins if not bins.is_category),
        )

    @property
    def depth(self) -> int:
        """The maximum allowed tree depth."""
        return depth_of(self.trees[0])

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of the total gain, in feature order. All are 0 if no tree splits."""
        gains = np.bincount(
            self.trees["feature"].ravel(), self.trees["gain"].ravel(), len(self.bins)
        )
        return dict(
            zip(
                [bins.feature for bins in self.bins],
                (gains / (gains.sum() or 1)).tolist(),
            )
        )

    @property
    def selected_features(self) -> list[str]:
        """The features with positive importance. Refitting on only these would produce the same trees."""
        return [name for name, importance in self.importances.items() if importance > 0]

    @property
    def used_bins(self) -> list[Bins]:
        """The bins of the selected features, which are the only ones read during scoring."""
        selected = self.selected_features
        return [bins for bins in self.bins if bins.feature in selected]

    def probabilities(self, inputs: pa.StructArray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self.margins(self.binned(inputs)))

    def margins(self, binned: np.ndarray) -> np.ndarray:
        """Compute the log odds of binned rows. Shallow trees are traversed in batches and summed in tree order."""
        margins = np.zeros(binned.shape[1])
        if self.depth > _COMPARED_LEVELS:
            return add_outputs(margins, self.trees, binned)
        batch_size = _COMPARED_PAIRS // (len(margins) + 1) + 1
        for trees in np.split(
            self.trees, range(batch_size, len(self.trees), batch_size)
        ):
            for outputs, leaves in zip(trees["output"], _find_leaves(trees, binned)):
                margins += outputs.take(leaves)
        return margins

    def explain(self, inputs: pa.StructArray) -> pa.StructArray:
        """Decompose each row's log odds into a base value and per-feature contributions, as ``EXPLANATION_TYPE``.

        A node's value is the mean output of the training records that reached it. Each split on a row's path attributes
        the change in value to its feature. ``top_feature`` is the first feature with the largest positive contribution.
        """
        binned = self.binned(inputs)
        contributions = np.zeros((len(inputs), len(self.bins)))
        offsets = np.arange(0, contributions.size, len(self.bins))
        levels = self._path_credits()
        for index, tree in enumerate(self.trees):
            leaves = reached(tree, binned, self.depth)
            for features, deltas in levels:
                np.add.at(
                    contributions.ravel(),
                    offsets + features[index].take(leaves),
                    deltas[index].take(leaves),
                )
        return self.explanation(binned, contributions)

    def explanation(
        self, binned: np.ndarray, contributions: np.ndarray
    ) -> pa.StructArray:
        """Build ``EXPLANATION_TYPE`` structs from binned rows and their per-feature contributions."""
        margins = self.margins(binned)
        names = [bins.feature for bins in self.bins]
        fields = {
            "probability": sigmoid(margins),
            "margin": margins,
            "base": np.full(len(contributions), self._node_values()[:, ROOT].sum()),
            "contributions": pa.ListArray.from_arrays(
                np.arange(0, contributions.size + 1, len(names)), contributions.ravel()
            ),
            "top_feature": pa.array(names).take(
                pa.array(
                    contributions.argmax(axis=1), mask=contributions.max(axis=1) <= 0
                )
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def rules(self) -> Iterator[LeafRule]:
        """Yield the decision rule for every leaf. Trees and leaves are numbered from 1."""
        for tree_number, tree in enumerate(self.trees, start=1):
            for leaf_number, (node, conditions) in enumerate(
                self._paths(tree, ROOT, ()), start=1
            ):
                records, positives, output = (
                    node[name].item() for name in ("records", "positives", "output")
                )
                positive_rate = positives / records if records else None
                yield LeafRule(
                    tree_number,
                    leaf_number,
                    " AND ".join(conditions) or "TRUE",
                    output,
                    records,
                    positive_rate,
                )

    def binned(self, inputs: pa.StructArray) -> np.ndarray:
        """Return bin indices with shape (features, rows). Features that no tree uses are filled with zeros."""
        selected = self.selected_features
        zeros = np.zeros(len(inputs), np.uint8)
        return np.stack(
            [
                bins.of(inputs) if bins.feature in selected else zeros
                for bins in self.bins
            ]
        )

    def _node_values(self) -> np.ndarray:
        values = self.trees["output"].copy()
        records = self.trees["records"]
        for node in range(values.shape[1] // 2 - 1, 0, -1):
            is_split = self.trees["cut"][:, node] != NO_SPLIT
            children = slice(2 * node, 2 * node + 2)
            totals = (values[is_split, children] * records[is_split, children]).sum(
                axis=1
            )
            values[is_split, node] = totals / records[is_split, node]
        return values

    def _path_credits(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each level's split features and node value deltas, indexed by tree and terminal node."""
        values = self._node_values()
        end_nodes = np.arange(self.trees.shape[1])
        levels = []
        depths = np.frexp(end_nodes)[1] - 1
        for level in range(self.depth):
            parents, nodes = (
                end_nodes >> np.maximum(depths - depth, 0)
                for depth in (level, level + 1)
            )
            deltas = values.take(nodes, axis=1) - values.take(parents, axis=1)
            levels.append((self.trees["feature"].take(parents, axis=1), deltas))
        return levels

    def _paths(
        self, tree: np.ndarray, node: int, conditions: tuple[str, ...]
    ) -> Iterator[tuple[np.void, tuple]]:
        if tree["cut"][node] == NO_SPLIT:
            yield tree[node], conditions
            return
        bins = self.bins[tree["feature"][node]]
        for child, operator in ((2 * node, "<="), (2 * node + 1, ">")):
            condition = f"{bins.feature} {operator} {bins.cuts[tree['cut'][node]]!r}"
            yield from self._paths(tree, child, (*conditions, condition))


def depth_of(tree: np.ndarray) -> int:
    """Return the maximum number of splits that a root-to-leaf path can have."""
    return len(tree).bit_length() - 2


def descend(
    tree: np.ndarray, binned: np.ndarray, nodes: np.ndarray, levels: int = 1
) -> np.ndarray:
    """Return each row's node after descending ``levels`` levels, stopping at leaves. Rows are columns of ``binned``."""
    cuts = tree["cut"].copy()
    flat_bins = binned.ravel()
    rows = np.arange(len(nodes))
    offsets = tree["feature"].astype(int) * len(nodes)
    children = np.arange(len(tree)) * (1 + (cuts != NO_SPLIT))
    for _ in range(levels):
        nodes = children[nodes] + (flat_bins[offsets[nodes] + rows] > cuts[nodes])
    return nodes


def reached(tree: np.ndarray, binned: np.ndarray, levels: int) -> np.ndarray:
    """Return each row's node index after descending ``levels`` levels from the root."""
    return find_nodes_compact(tree, binned, levels).astype(int, copy=False)


def find_nodes_compact(tree: np.ndarray, binned: np.ndarray, levels: int) -> np.ndarray:
    """Like ``reached``, but usually return ``uint8`` indices for shallow traversals."""
    nodes = np.full(binned.shape[1], ROOT, np.uint8)
    top_levels = (
        min(levels, _COMPARED_LEVELS) if len(nodes) >= _FEWEST_COMPARED_ROWS else 0
    )
    top_nodes = tree[: 2**top_levels]
    for node, (feature, cut) in enumerate(
        zip(top_nodes["feature"].tolist(), top_nodes["cut"].tolist())
    ):
        if cut != NO_SPLIT:
            nodes += (nodes == node).view(np.uint8) * (
                (binned[feature] > cut).view(np.uint8) + node
            )
    return (
        descend(tree, binned, nodes.astype(int), levels - top_levels)
        if levels > top_levels
        else nodes
    )


def add_outputs(
    margins: np.ndarray, trees: Iterable[np.ndarray], binned: np.ndarray
) -> np.ndarray:
    """Return the log odds after adding each tree's leaf outputs to ``margins``, in tree order."""
    for tree in trees:
        margins = margins + tree["output"].take(reached(tree, binned, depth_of(tree)))
    return margins


def _find_leaves(trees: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return the leaf index of every (tree, row) pair for a batch of shallow trees."""
    nodes = np.full((len(trees), binned.shape[1]), ROOT, np.uint8)
    for node in range(ROOT, trees.shape[1] // 2):
        cuts = trees["cut"][:, node, None]
        steps = (binned[trees["feature"][:, node]] > cuts).view(np.uint8)
        steps += (cuts != NO_SPLIT) * np.uint8(node)
        steps *= (nodes == node).view(np.uint8)
        nodes += steps
    return nodes
