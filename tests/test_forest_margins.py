"""Test batched tree traversal against per-tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from escapecast.models import trees
from escapecast.models.applying import sigmoid
from escapecast.models.binning import Bins


@pytest.mark.parametrize(("depth", "count"), [(1, 0), (3, 1), (3, 5000), (5, 300)])
def test_batched_traversal_of_shallow_trees_matches_per_tree_probabilities(
    monkeypatch, depth, count
):
    rng = np.random.default_rng(depth)
    nodes = np.zeros((100, 2 ** (depth + 1)), trees.NODE)
    nodes["feature"], nodes["output"] = rng.integers(3, size=nodes.shape), rng.normal(
        size=nodes.shape
    )
    nodes["cut"] = rng.choice([0, 1, 2, trees.NO_SPLIT], nodes.shape)
    forest = trees.Forest(
        tuple(Bins(name, False, (-1.0, 0.0, 1.0)) for name in "xyz"), nodes
    )
    nodes["gain"] = nodes["cut"] != trees.NO_SPLIT
    inputs = pa.record_batch(
        {bins.input_name: rng.normal(size=count) for bins in forest.bins}
    ).to_struct_array()
    expected = sigmoid(trees.add_outputs(np.zeros(count), nodes, forest.binned(inputs)))
    monkeypatch.setattr(
        trees, "reached", lambda *_: pytest.fail("a tree was walked alone")
    )
    assert np.array_equal(forest.probabilities(inputs), expected)
