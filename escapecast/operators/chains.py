"""Resolve chains of links to their root nodes by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.operators.joins import lookup_join
from escapecast.operators.relational import union_tables
from escapecast.workspace import materialize


def resolve_chain_roots(links_df: DataFrame) -> DataFrame:
    """Find the root of each node's chain. ``links_df`` must have at most one ``node, target`` row per node.

    Returns ``node, root, hops``, excluding nodes that are in or lead into a cycle. Each iteration
    doubles the distance covered, so a chain of length n takes about log2(n) iterations, and resolved
    nodes are not rewritten. If an iteration resolves no nodes, only cycles remain.
    """
    pending_df = links_df.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        updated_df = materialize(
            _jump_pointers(pending_df, union_tables(pending_df, *resolved_dfs))
        )
        resolved_dfs.append(updated_df.filter("ended"))
        pending_df = updated_df.filter(~F.col("ended"))
        num_resolved, num_pending = updated_df.agg(
            F.count_if("ended"), F.count_if(~F.col("ended"))
        ).first()
        if not num_resolved or not num_pending:
            return union_tables(*resolved_dfs).select(
                "node", F.col("target").alias("root"), "hops"
            )


def _jump_pointers(pending_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Point each node at its target's target. A target with no outgoing pointer is a root."""
    next_df = pointers_df.select(
        F.col("node").alias("target"), F.struct("target", "hops", "ended").alias("next")
    )
    return lookup_join(pending_df, next_df, ["target"], "left").select(
        "node",
        F.coalesce("next.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
        F.coalesce("next.ended", F.lit(True)).alias("ended"),
    )
