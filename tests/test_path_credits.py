"""Test that feature contributions looked up by leaf match those from traversing each decision path."""

import numpy as np
import pyarrow as pa

from escapecast.models import trees
from escapecast.models.binning import Bins


def test_explains_large_batch_without_per_row_path_traversal(monkeypatch):
    tree = np.zeros(8, trees.NODE)
    tree["cut"] = trees.NO_SPLIT
    tree["cut"][[1, 3]], tree["gain"][[1, 3]], tree["feature"][3] = 0, 1, 1
    tree["records"][[1, 2, 3, 6, 7]], tree["output"][[2, 6, 7]] = [4, 2, 2, 1, 1], [
        -2,
        1,
        7,
    ]
    forest = trees.Forest(
        (Bins("x", False, (0.5,)), Bins("y", False, (0.5,))), np.array([tree, tree])
    )
    inputs = pa.record_batch(
        {"double:x": [0.0, 1.0, 1.0] * 1000, "double:y": [1.0, 0.0, 1.0] * 1000}
    )
    monkeypatch.delattr(trees, "descend")
    explanations = forest.explain(inputs.to_struct_array())
    assert (
        explanations.field("contributions").to_pylist()
        == [[-6, 0], [6, -6], [6, 6]] * 1000
    )
