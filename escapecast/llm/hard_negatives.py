"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Each positive needs the top-k negatives within its own score window, and an anchor's windows overlap. Their upper
bounds partition the score range into disjoint *slots*. Each task keeps only the top-k rows per slot, Spark merges the
partial results, and a window takes its negatives from its own slot and all lower ones. Each negative is therefore
scored and stored once, no matter how many windows contain it.

The search is exact. Anchors and rows are hash-partitioned by id into blocks of bounded size, and each pair of blocks
forms one small group, so frequent labels or vectors do not cause skew.

Vectors are quantized by rounding down to multiples of ``1 / scale``, and a score is the integer inner product. Ties go
to the smaller id. A row is excluded if its id, label or vector is null, a component is null or non-finite, or its
quantized norm reaches 2 ** 31, beyond which scores could overflow a long. Shorter vectors are zero-padded. Rows are
deduplicated by id, keeping the smallest label and vector. Extra columns are ignored; empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from escapecast.llm.corpus import select_as
from escapecast.operators.joins import with_group_values
from escapecast.operators.ranking import top_k
from escapecast.operators.relational import first_per_key
from escapecast.workspace import materialize

# Approximate number of vector components per block. Each side is shuffled once per block of the other.
BLOCK_COMPONENTS = 2**20

# Batch sizes for scoring anchors against rows within a task.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 512
# Per-row overhead in addition to the vector, measured in vector components.
_ROW_OVERHEAD = 16
_LONGEST_VECTOR = 2.0**31
_EXACT_IN_DOUBLES = 2.0**52
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningRule:
    """Select an anchor's top ``positives`` and, for each, the top ``negatives`` in a percentage range of its score."""

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError("the percentages must ascend and lie between 0 and 100")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return ``anchor_id, positive_id, negative_id`` triples with both scores and the negative's 1-based ``rank``.

    Ids must be integers. A positive with no negative in its window is omitted, e.g. when its score is below 0.
    """
    projected = select_as(
        vectors,
        id=F.col(id_column),
        label=F.col(label_column),
        vector=F.col(vector_column),
        asks=is_anchor,
    )
    rows = materialize(_quantize_vectors(projected, rule.scale))
    anchors = rows.filter("asks").select("id", "label", "vector")
    single_slot_anchors = anchors.withColumns(
        {"limits": F.array(F.lit(_HIGHEST)), "least": F.lit(_LOWEST)}
    )
    positives = _top_k_per_slot(
        single_slot_anchors, rows, rule.positives, same_label=True
    )
    windows = materialize(_build_score_windows(positives, rule))
    anchors_with_slots = anchors.join(
        windows.select(F.col("anchor_id").alias("id"), "limits", "least"), "id"
    )
    return _select_window_negatives(
        windows,
        _top_k_per_slot(anchors_with_slots, rows, rule.negatives, same_label=False),
        rule.negatives,
    )


def _quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("vector", lambda component: component.cast("double") * scale)
    # The norm filter also drops invalid vectors: a null component makes this null, and Spark sorts NaN highest.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda total, component: total + (F.abs(component) + 1) ** 2
    )
    valid_rows = rows.filter(
        F.isnotnull("id")
        & F.isnotnull("label")
        & (squared_norm_bound < _LONGEST_VECTOR**2)
    )
    int_vector = F.transform(scaled, lambda component: F.floor(component).cast("int"))
    quantized = valid_rows.withColumns(
        {"id": F.col("id").cast("long"), "vector": int_vector}
    )
    return first_per_key(quantized, ["id"], ["label", "vector", "asks"])


def _build_score_windows(positives: DataFrame, rule: MiningRule) -> DataFrame:
    """Return each anchor's ``positives`` with their windows, descending upper slot ``limits`` and ``least`` score."""
    one_percent = F.col("score").cast("decimal(19,0)") / 100
    low = F.ceil(one_percent * rule.lowest_percent)
    high = F.floor(one_percent * rule.highest_percent)
    with_bounds = positives.withColumns(
        {"low": low.cast("long"), "high": high.cast("long")}
    ).filter("low <= high")
    return with_bounds.groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score", "low", "high")).alias("positives"),
        F.sort_array(F.collect_set("high"), asc=False).alias("limits"),
        F.min("low").alias("least"),
    )


def _select_window_negatives(
    windows: DataFrame, slot_negatives: DataFrame, k: int
) -> DataFrame:
    """Select each window's top ``k`` negatives. Slots are disjoint, so concatenating them preserves score order."""
    sorted_negatives = F.sort_array(
        F.collect_list(F.struct("slot", "place", "id", "score"))
    )
    per_anchor = windows.join(
        slot_negatives.groupBy("anchor_id").agg(sorted_negatives.alias("best")),
        "anchor_id",
    )
    per_positive = per_anchor.select(
        "anchor_id", "limits", "best", F.inline("positives")
    )
    start_slot = F.array_position("limits", F.col("high")) - 1
    window_negatives = F.filter(
        "best",
        lambda negative: (negative["slot"] >= start_slot)
        & (negative["score"] >= F.col("low")),
    )
    return per_positive.select(
        "*", F.posexplode(F.slice(window_negatives, 1, k)).alias("place", "negative")
    ).select(
        "anchor_id",
        F.col("id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def _top_k_per_slot(
    anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` other rows per anchor and slot. ``same_label`` selects matching or differing labels."""
    group_keys = ["label"] if same_label else []
    tile_keys = [*group_keys, "anchor_block", "row_block"]
    row_cost = F.max(F.size("vector")) + _ROW_OVERHEAD
    sizes = rows.groupBy(*group_keys).agg(
        F.ceil(F.count_if("asks") * row_cost / BLOCK_COMPONENTS).alias("anchor_blocks"),
        F.ceil(F.count("*") * row_cost / BLOCK_COMPONENTS).alias("row_blocks"),
    )
    block_counts = materialize(sizes.filter(F.col("anchor_blocks") > 0))

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        bucketed = with_group_values(df, block_counts, group_keys).withColumn(
            block_column, F.pmod(F.xxhash64("id"), f"{block_column}s")
        )
        replicated = bucketed.withColumn(
            other_block_column,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_column}s") - 1)),
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            replicated.toDF(*replicated.columns)
            .drop(f"{block_column}s", f"{other_block_column}s")
            .groupBy(*tile_keys)
        )

    def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        sorted_rows = row_block.sort_by("id")
        offsets = range(0, max(len(anchor_block), 1), _ANCHORS_AT_ONCE)
        return pa.concat_tables(
            _accumulate_top_k(
                anchor_block.slice(offset, _ANCHORS_AT_ONCE), sorted_rows, k, same_label
            )
            for offset in offsets
        )

    left = group_by_tile(anchors, "anchor_block", "row_block")
    right = group_by_tile(rows.drop("asks"), "row_block", "anchor_block")
    partial_top_k = left.cogroup(right).applyInArrow(
        search_tile, "anchor_id long, slot long, id long, score long"
    )
    return top_k(
        partial_top_k, ["anchor_id", "slot"], [F.desc("score"), "id"], k, "place"
    )


def _accumulate_top_k(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Keep a running top ``k`` per anchor and slot over rows sorted by id. A row must beat a full slot's minimum."""
    anchor_ids = anchors["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    limits = _pad_lists(anchors["limits"], _LOWEST)
    encoded_labels = pa.concat_arrays(
        [table["label"].combine_chunks() for table in (anchors, rows)]
    ).dictionary_encode()
    anchor_labels, row_labels = np.split(
        encoded_labels.indices.to_numpy(), [len(anchor_ids)]
    )
    anchor_vectors = _pad_lists(anchors["vector"], 0)
    num_slots = max(limits.shape[1], 1)
    thresholds = np.repeat(anchors["least"].to_numpy(), num_slots)
    top_entries = np.empty((3, 0), np.int64)
    for start in range(0, len(rows), _ROWS_AT_ONCE):
        batch = slice(start, start + _ROWS_AT_ONCE)
        scores = _inner_products(anchor_vectors, _pad_lists(rows["vector"][batch], 0))
        limits_above = sum(
            (scores <= limit[:, None] for limit in limits.T),
            np.zeros(scores.shape, np.int32),
        )
        slot_keys = np.arange(len(anchor_ids))[:, None] * num_slots + limits_above - 1
        is_eligible = ((anchor_labels[:, None] == row_labels[batch]) == same_label) & (
            anchor_ids[:, None] != row_ids[batch]
        )
        candidates = np.nonzero(
            is_eligible & (limits_above > 0) & (scores >= thresholds[slot_keys])
        )
        merged = np.hstack(
            [
                top_entries,
                [
                    slot_keys[candidates],
                    row_ids[batch][candidates[1]],
                    scores[candidates],
                ],
            ]
        )
        sorted_keys, _, sorted_scores = merged = merged[
            :, np.lexsort((-merged[2], merged[0]))
        ]
        ranks = np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
        thresholds[sorted_keys[ranks == k - 1]] = sorted_scores[ranks == k - 1] + 1
        top_entries = merged[:, ranks < k]
    return pa.table(
        {
            "anchor_id": anchor_ids[top_entries[0] // num_slots],
            "slot": top_entries[0] % num_slots,
            "id": top_entries[1],
            "score": top_entries[2],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 whenever it can represent every partial sum."""
    width = min(left.shape[1], right.shape[1])
    upper_bound = (
        float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    )
    dtype = np.float64 if upper_bound < _EXACT_IN_DOUBLES else np.int64
    return (left[:, :width].astype(dtype) @ right[:, :width].astype(dtype).T).astype(
        np.int64
    )


def _pad_lists(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    combined = lists.combine_chunks()
    lengths = combined.value_lengths().to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        combined.flatten().to_numpy()
    )
    return matrix
