"""Task-local histograms: sum a per-row value by tree node and bin, for several features in one pass over the rows.

Features with few bin combinations are grouped into a *bundle*. Rows are summed into the bundle's small joint histogram,
which is then marginalized to get each feature's sums. A dozen binary features thus cost little more than one feature.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# A bundle's joint histogram should fit in the CPU cache.
_MAX_CELLS = 2**13


def sums_by_bin(
    feature_bins: Sequence[np.ndarray],
    widths: tuple[int, ...],
    row_indices: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    values: np.ndarray,
) -> np.ndarray:
    """Sum ``values`` by node and bin, concatenating the features along the bin axis.

    Each array in ``feature_bins`` holds one feature's bins for all rows. ``row_indices`` selects the rows and must be
    sorted; ``node_indices`` gives the node of each selected row.
    """
    # A histogram with more cells than rows would take longer to marginalize than to fill.
    sums = {}
    max_cells = min(_MAX_CELLS, 2 ** len(row_indices).bit_length() // 2)
    is_contiguous = (
        len(row_indices) and row_indices[-1] - row_indices[0] == len(row_indices) - 1
    )
    if is_contiguous:
        feature_bins = [
            bins[row_indices[0] : row_indices[-1] + 1] for bins in feature_bins
        ]
    for bundle in teams(widths, max_cells // num_nodes):
        size = widths[bundle[0]]
        joint_bins = feature_bins[bundle[0]]
        for feature in bundle[1:]:
            size *= widths[feature]
            joint_bins = joint_bins * np.min_scalar_type(size - 1).type(widths[feature])
            joint_bins += feature_bins[feature]
        cells = joint_bins if is_contiguous else joint_bins.take(row_indices)
        histogram = np.zeros((num_nodes, size), values.dtype)
        if num_nodes > 1:
            cells = cells + node_indices * np.min_scalar_type(histogram.size).type(size)
        np.add.at(histogram.ravel(), cells.astype(int), values)
        for feature in bundle[:-1]:
            histogram = histogram.reshape(num_nodes, widths[feature], -1)
            sums[feature], histogram = histogram.sum(axis=2), histogram.sum(axis=1)
        sums[bundle[-1]] = histogram
    return np.concatenate([sums[feature] for feature in range(len(widths))], axis=1)


@lru_cache(maxsize=1024)
def teams(widths: tuple[int, ...], most: int) -> tuple[tuple[int, ...], ...]:
    """Group feature indices into bundles of up to ``most`` bin combinations, each ordered by ascending bin count.

    A feature that exceeds the limit gets its own bundle.
    """
    bundles, sizes = [], []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for index, size in enumerate(sizes):
            if size * widths[feature] <= most:
                bundles[index], sizes[index] = (
                    feature,
                    *bundles[index],
                ), size * widths[feature]
                break
        else:
            bundles.append((feature,))
            sizes.append(widths[feature])
    return tuple(bundles)
