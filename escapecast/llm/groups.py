"""Build duplicate groups from edges between distinct records, without collecting a whole group in one task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.operators.joins import lookup_join
from escapecast.workspace import materialize

# Most edges form star graphs, which contract fastest in node id order. Long chains need a random order.
_PASSES_IN_NODE_ORDER = 3


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, adding a ``node`` id, the row count (``copies``) and the smallest id (``first_id``).

    All other columns must be determined by the digest. Partial aggregation removes duplicates before the shuffle.
    """
    passthrough_columns = [
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *passthrough_columns,
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``digest, node, component_id, is_first`` for each collapsed node that has duplicates or edges.

    ``component_id`` is the smallest id in the connected component. ``is_first`` marks one node per group with that id.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left")
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    members = materialize(
        with_roots.filter(F.isnotnull("root") | (F.col("copies") > 1)).select(
            "node", F.coalesce("root", "node").alias("root"), sort_key.alias("rank")
        )
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min("rank").alias("first"))
    )
    return lookup_join(members, representatives, ["root"]).select(
        "rank.digest",
        "node",
        F.col("first.first_id").alias("component_id"),
        (F.col("rank.digest") == F.col("first.digest")).alias("is_first"),
    )


def with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows of ``id, digest`` to their groups and add ``kept``. A row without a group is its own component."""
    joined = lookup_join(df, materialize(groups), ["digest"], "left")
    component_id = F.coalesce("component_id", "id")
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the ``node, other`` edges with a ``root`` that identifies its connected component.

    Each pass contracts nodes into their minimum neighbour and keeps only the edges between different contracted
    nodes, so the edge set shrinks quickly and a chain takes a logarithmic number of passes.
    """
    edges = edges.select("node", "other").filter(F.col("node") != F.col("other"))
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        mapping = materialize(
            _find_min_neighbours(
                edges, shuffled=len(root_mappings) >= _PASSES_IN_NODE_ORDER
            )
        )
        root_mappings.append(mapping)
        relabelled = _relabel_with_roots(
            _relabel_with_roots(edges, "node", mapping, edges), "other", mapping, edges
        )
        canonical_edges = relabelled.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        edges = materialize(
            canonical_edges.filter(F.col("node") != F.col("other")).distinct()
        )
    roots = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        roots = _relabel_with_roots(previous_mapping, "root", roots, previous_mapping)
    return roots


def find_local_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component within a task. Edges are pairs of indices into ``nodes``."""
    labels = np.arange(len(nodes))
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def _find_min_neighbours(edges: DataFrame, shuffled: bool) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.xxhash64(name) if shuffled else F.col(name)

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", sort_key("other")).alias("other")
    )
    root = F.when(sort_key("other") < sort_key("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return min_neighbours.select("node", root.alias("root"))


def _relabel_with_roots(
    df: DataFrame, column: str, roots: DataFrame, sample_from: DataFrame
) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("new_name"))
    joined = lookup_join(df, mapping, [column], "left", sample_from=sample_from)
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
