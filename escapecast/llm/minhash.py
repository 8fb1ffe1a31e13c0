"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani 2019).

Each text gets m half-keys, each built from a few min-hashes. Every pair of half-keys is the key of one hash table,
so m (m - 1) / 2 tables need only m sets of min-hashes: about the square root of what standard banding needs.

1. Exact duplicates are collapsed. A half-key unique to one text cannot collide, so only shared half-keys are paired.
2. The most central text in each bucket is its leader. Texts with the same leader in any table form a candidate
   group. Every candidate pair falls within a group, so the pairs are never enumerated.
3. Candidate groups are split into blocks of bounded size, each including the leader. A task verifies a block's
   links against the full shingle sets and returns a spanning forest of them.
4. In a multi-block group, texts not connected to the leader are compared against every block, so no candidate
   is lost. A group of true near-duplicates has few such texts and takes linear work at any size. Pages that only
   share a template are pruned first, using an exact bound based on their unique shingles.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.llm.batches import map_texts, prefix_sums
from escapecast.llm.corpus import WORD_PATTERN, wrap_rows, null_to_empty, spread
from escapecast.llm.groups import (
    collapse_duplicates,
    find_duplicate_groups,
    find_local_roots,
    with_component,
)
from escapecast.llm.prefilter import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from escapecast.llm.shingles import minhash_signature, overlap_sizes, shingle_sets
from escapecast.operators.joins import lookup_join
from escapecast.operators.sizing import fits_broadcast
from escapecast.workspace import materialize

# A text's weight is 1 plus its byte length divided by this value, which bounds blocks by both row count and bytes.
_BYTES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class NearDuplicateRule:
    """Settings for linking texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent``.

    ``miss_rate`` is the probability that a pair at the threshold shares no bucket; it drops sharply above that.
    ``block_weight`` is roughly the number of short texts per block. It limits task size without dropping candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-5
    block_weight: int = 768
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable rule: {self}")

    @property
    def halves(self) -> int:
        """Minimum half-key count for a pair at the threshold to share two with probability >= 1 - ``miss_rate``."""
        match_prob = (self.percent / 100) ** self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - match_prob) ** m + m * match_prob * (1 - match_prob) ** (m - 1)
            <= self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Texts that are null or have no words have no shingles and are never linked. Each row is a separate document,
    even if its id is duplicated or null. ``component_id`` is null only if every id in the component is null, and
    ``kept`` is true when it equals the row's id. Other columns are ignored, and empty input gives empty output.
    Texts are shingled in full regardless of length.
    """
    sketches = _compute_sketches(docs, rule, id_col, text_col)
    rows = with_component(
        sketches.select("id", "digest", "n_shingles"),
        _find_groups(docs, sketches, rule, text_col),
    )
    return rows.select(F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicate_documents(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, with all columns unchanged.

    Identical rows are also deduplicated. Rows without words belong to no group and are all kept.
    """
    groups = materialize(
        _find_groups(
            docs, _compute_sketches(docs, rule, id_col, text_col), rule, text_col
        )
    )
    digest = F.when(F.col(text_col).rlike(WORD_PATTERN), _text_digest(text_col))
    rows = wrap_rows(docs, id=F.col(id_col), digest=digest)
    sort_key = F.struct(F.isnull("id"), "id", F.xxhash64(F.col("row").cast("string")))
    first_rows = (
        filter_possible_matches(rows, groups, "digest")
        .groupBy("digest")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    retained_rows = first_rows.join(
        groups.filter(~F.col("is_first")), "digest", "left_anti"
    )
    return (
        filter_definite_non_matches(rows, groups, "digest")
        .select("row.*")
        .union(retained_rows.select("row.*"))
    )


def _text_digest(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(null_to_empty(text_col), 256)), 1, 16)


def _compute_sketches(
    docs: DataFrame, rule: NearDuplicateRule, id_col: str, text_col: str
) -> DataFrame:
    """Compute each row's MinHash sketch, returning ``id, digest, weight, n_shingles, halves``."""
    rng = np.random.default_rng(rule.seed)
    shape = (rule.halves, rule.hashes_per_half)
    permutations = rng.integers(
        2**32, size=shape, dtype=np.uint32
    ).ravel() | np.uint32(1)
    multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, rule.shingle_words))
        signatures = np.stack(
            [minhash_signature(shingles, permutations) for shingles in sets]
        ).reshape(-1, *shape)
        half_keys = (signatures * multipliers).sum(axis=2).view(np.int64)
        half_key_lists = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * shape[0], half_keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), half_key_lists],
            ["n_shingles", "halves"],
        )

    sketches = spread(
        docs.select(F.col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    ).select(
        "id",
        _text_digest("text").alias("digest"),
        (1 + F.octet_length("text") / _BYTES_PER_WEIGHT).alias("weight"),
        map_texts(
            "text", sketch_batch, "struct<n_shingles: long, halves: array<long>>"
        ).alias("sketch"),
    )
    return materialize(sketches.select("id", "digest", "weight", "sketch.*"))


def _find_groups(
    docs: DataFrame, sketches: DataFrame, rule: NearDuplicateRule, text_col: str
) -> DataFrame:
    unique_sketches = collapse_duplicates(sketches.filter(F.col("n_shingles") > 0))
    candidates = materialize(
        _build_candidate_groups(unique_sketches).join(
            unique_sketches.select("node", "digest", "weight"), "node"
        )
    )
    all_texts = docs.select(
        _text_digest(text_col).alias("digest"), F.col(text_col).alias("text")
    )
    candidate_texts = filter_possible_matches(
        all_texts, candidates, "digest"
    ).dropDuplicates(["digest"])
    texts = materialize(
        candidate_texts.join(
            candidates.select("digest", "node").distinct(), "digest"
        ).drop("digest")
    )
    return find_duplicate_groups(
        unique_sketches, _find_verified_links(candidates.drop("digest"), texts, rule)
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return distinct ``leader, node`` pairs for buckets with multiple texts, including each leader with itself."""
    half_keys = sketches.select("node", F.explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    # A text with frequent half-keys is central to its group. The low bits break ties.
    centrality = F.shiftleft(
        F.sum(F.floor(16 * F.log2("count"))), 40
    ) + F.shiftrightunsigned(F.xxhash64("node"), 24)
    candidates = materialize(
        lookup_join(
            filter_possible_matches(half_keys, shared_keys, "half"),
            _as_join_lookup(shared_keys),
            ["half"],
            sample_from=half_keys,
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            centrality.alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )
    left_keys = spread(candidates).select(
        "*", F.posexplode("halves").alias("place", "left")
    )
    key_pairs = left_keys.select(
        "*",
        F.explode(F.slice("halves", F.col("place") + 2, F.size("halves"))).alias(
            "right"
        ),
    )
    entries = key_pairs.select(
        "node", "centrality", F.xxhash64("left", "right").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("leader"), F.count("*").alias("size")
    )
    leaders = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    return (
        lookup_join(entries.drop("centrality"), _as_join_lookup(leaders), ["bucket"])
        .select("leader", "node")
        .distinct()
    )


def _as_join_lookup(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the lookup table is too large to broadcast.

    The optimizer estimates exploded rows at their source's size and could otherwise broadcast that side instead.
    """
    return table if fits_broadcast(table) else table.hint("merge")


def _find_verified_links(
    candidates: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    large_groups = materialize(
        _block_counts(candidates, rule, "blocks").filter(F.col("blocks") > 1)
    )
    members = lookup_join(candidates, large_groups, ["leader"], "left").fillna(
        {"blocks": 1}
    )
    block_ids = F.when(
        F.col("node") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(F.array(_assigned_block_id("blocks")))
    forests = _confirm(
        members.select("leader", "node", F.explode(block_ids).alias("tile")),
        texts,
        rule,
    )
    if large_groups.isEmpty():
        return forests

    disconnected_nodes = forests.filter(~F.col("reaches_leader")).select(
        "leader", "node"
    )
    unresolved_groups = materialize(
        lookup_join(disconnected_nodes, large_groups, ["leader"], "left_semi")
        .select("leader")
        .distinct()
    )
    if unresolved_groups.isEmpty():
        return forests
    candidates = _prune_candidates(
        lookup_join(candidates, unresolved_groups, ["leader"], "left_semi"), texts, rule
    )
    members = lookup_join(
        candidates, materialize(_block_counts(candidates, rule, "blocks")), ["leader"]
    )
    probe_nodes = materialize(
        members.join(disconnected_nodes, ["leader", "node"], "left_semi")
    )
    probe_block_counts = materialize(_block_counts(probe_nodes, rule, "parties"))
    member_tiles = lookup_join(
        members, probe_block_counts, ["leader"], sample_from=candidates
    ).select(
        "leader",
        "node",
        _assigned_block_id("blocks").alias("block"),
        F.explode(_all_block_ids("parties")).alias("party"),
    )
    probe_tiles = lookup_join(probe_nodes, probe_block_counts, ["leader"]).select(
        "leader",
        "node",
        F.explode(_all_block_ids("blocks")).alias("block"),
        _assigned_block_id("parties").alias("party"),
    )
    tiles = (
        member_tiles.union(probe_tiles)
        .select("leader", "node", F.struct("block", "party").alias("tile"))
        .distinct()
    )
    return forests.union(_confirm(tiles, texts, rule))


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Keep only candidates that could meet the similarity threshold with another member of their group.

    A shingle unique to one text (``private``) is in every union with that text but in no intersection. A text's
    intersection is therefore at most its non-unique shingle count, and its union is at least its own shingle count
    plus the smallest unique shingle count in its group.
    """

    def list_shingles(batch: pa.Array) -> pa.Array:
        sets = list(shingle_sets(batch, rule.shingle_words))
        offsets = prefix_sums(np.array([len(shingles) for shingles in sets]))
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    candidate_texts = texts.join(
        materialize(candidates.select("node").distinct()), "node", "left_semi"
    )
    shingled = candidate_texts.select(
        "node", map_texts("text", list_shingles, "array<long>").alias("shingles")
    )
    node_shingles = shingled.select(
        "node",
        F.size("shingles").alias("size"),
        F.explode_outer("shingles").alias("shingle"),
    )
    doc_frequencies = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *[F.max(n).alias(n) for n in ("node", "size")]
    )
    unique_counts = materialize(
        doc_frequencies.filter("holders = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("private"))
    )
    with_counts = lookup_join(candidates, unique_counts, ["node"], "left").fillna(
        {"private": 0}
    )
    min_unique_counts = materialize(
        with_counts.groupBy("leader").agg(F.min("private").alias("fewest"))
    )
    can_meet_threshold = 100 * (F.col("size") - F.col("private")) >= rule.percent * (
        F.col("size") + F.col("fewest")
    )
    with_bounds = lookup_join(
        with_counts, min_unique_counts, ["leader"], sample_from=candidates
    )
    return materialize(
        with_bounds.filter((F.col("private") == 0) | can_meet_threshold).select(
            *candidates.columns
        )
    )


def _block_counts(members: DataFrame, rule: NearDuplicateRule, name: str) -> DataFrame:
    required_blocks = F.ceil(F.sum("weight") / rule.block_weight)
    return members.groupBy("leader").agg(
        F.least(required_blocks, F.count("*")).alias(name)
    )


def _assigned_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(blocks)), F.col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _confirm(tiles: DataFrame, texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Link each text to the smallest reachable node in its tile and flag whether it is connected to the leader."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sets = list(shingle_sets(tile["text"].combine_chunks(), rule.shingle_words))
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = overlap_sizes(sets)
        adjacency = (100 + rule.percent) * overlaps >= rule.percent * np.add.outer(
            sizes, sizes
        )
        nodes = tile["node"].to_numpy()
        roots = find_local_roots(nodes, *np.nonzero(np.triu(adjacency, 1)))
        reaches_leader = np.isin(roots, roots[nodes == tile["leader"][0].as_py()])
        return pa.table(
            {
                "leader": tile["leader"],
                "node": nodes,
                "other": roots,
                "reaches_leader": reaches_leader,
            }
        )

    grouped = lookup_join(tiles, _as_join_lookup(texts), ["node"]).groupBy(
        "leader", "tile"
    )
    schema = "leader long, node long, other long, reaches_leader boolean"
    return materialize(grouped.applyInArrow(build_spanning_forest, schema))
