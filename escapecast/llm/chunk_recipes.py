"""Exact deduplication using content-defined chunking and chunk recipes.

A text is split wherever a hash of the preceding few bytes falls below a threshold, so identical content gets the same
chunk boundaries regardless of its offset. Each distinct chunk gets an ID, and a text's *recipe* is the ordered list of
its chunk IDs. Two texts are equal if and only if their recipes are, and a recipe is about 1% of the size of its text.

Chunk IDs are checked for hash collisions. A chunk whose digest occurs once is unique and is never shuffled. The others
are compared byte by byte, each shuffled once per task, and distinct chunks with the same digest get different variant
numbers. A collision therefore cannot merge two texts, and whole documents are never shuffled.

Texts are compared without normalization or truncation. Null text is treated as empty, and all empty texts are equal.
Every duplicate row counts towards its group's size, and all rows with the group's largest id are marked ``kept``; a
null id sorts lowest. Extra columns are ignored, and empty input produces empty output.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escapecast.llm.batches import as_list, map_texts, prefix_sums
from escapecast.llm.corpus import wrap_rows, select_as, null_to_empty, unwrap_rows
from escapecast.llm.prefilter import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from escapecast.operators.joins import lookup_join
from escapecast.workspace import materialize

_WINDOW_BYTES = 16
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_RECIPE_COLUMNS = ["digests", "variants"]


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that produces chunks of ``shortest`` to ``longest`` bytes.

    Past the minimum size, a boundary occurs about every ``spacing`` bytes. These settings never affect which texts
    are considered equal. Lowering ``digest_bits`` only increases the number of collisions to resolve.
    """

    shortest: int = 256
    spacing: int = 1024
    longest: int = 8192
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            _WINDOW_BYTES <= self.shortest <= self.longest
            and self.spacing > 1
            and 1 <= self.digest_bits <= 64
        ):
            raise ValueError(
                f"chunks need {_WINDOW_BYTES} <= shortest <= longest, spacing > 1 and 1 to 64 digest bits"
            )

    def cut(self, texts: pa.Array) -> pa.Array:
        """Return each text's chunk boundaries as byte offsets, from 0 to its length."""
        encoded_texts = as_list(texts.cast(pa.large_binary()))
        text_offsets = prefix_sums(
            np.array([len(encoded) for encoded in encoded_texts], np.int64)
        ).tolist()
        candidates = [
            *self._marks(b"".join(encoded_texts)),
            text_offsets[-1] + self.longest,
        ]
        all_boundaries = []
        for start, end in pairwise(text_offsets):
            boundaries, offset = [0], start
            while offset < end:
                offset = min(
                    candidates[bisect_left(candidates, offset + self.shortest)],
                    offset + self.longest,
                    end,
                )
                boundaries.append(offset - start)
            all_boundaries.append(boundaries)
        return pa.array(all_boundaries, pa.list_(pa.int32()))

    def with_chunks(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with the array columns ``chunks`` and ``digests``."""
        with_boundaries = df.withColumn(
            "cuts", map_texts("text", self.cut, "array<int>")
        )
        encoded = with_boundaries.select(
            "*", F.explode(F.array(F.col("text").cast("binary"))).alias("bytes")
        )
        starts, ends = (F.slice("cuts", first, F.size("cuts") - 1) for first in (1, 2))
        chunks = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring("bytes", start + 1, end - start),
        )
        digests = F.transform("chunks", lambda chunk: self.digest(chunk))
        return (
            encoded.withColumn("chunks", chunks)
            .withColumn("digests", digests)
            .drop("text", "bytes", "cuts")
        )

    def digest(self, chunk: Column) -> Column:
        """Hash a chunk to ``digest_bits`` bits. Collisions are resolved separately."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.digest_bits)

    def _marks(self, content: bytes) -> list[int]:
        """Return candidate boundaries: the offsets where the preceding window hashes below the threshold."""
        if len(content) < _WINDOW_BYTES:
            return []
        uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
        hashes = (
            uint64_view[:-8] * _HASH_MULTIPLIERS[0]
            + uint64_view[8:] * _HASH_MULTIPLIERS[1]
        )
        return (
            np.flatnonzero(hashes < np.uint64(2**64 // self.spacing)) + _WINDOW_BYTES
        ).tolist()


def find_exact_duplicates(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
    **extra_columns: Column,
) -> DataFrame:
    """Return each row's id, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` flag.

    ``extra_columns`` are evaluated on ``docs`` and appended to the output under their keyword names.
    """
    row = F.struct(
        F.col(id_column).alias("id"),
        *[value.alias(f"carried_{name}") for name, value in extra_columns.items()],
    )
    recipes = build_verified_recipes(
        select_as(docs, row=row, text=null_to_empty(text_column)), chunker
    )
    groups = recipes.groupBy(*_RECIPE_COLUMNS).agg(
        F.max("row.id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "row.id")
    return lookup_join(
        recipes,
        materialize(groups.filter(F.col("group_size") > 1)),
        _RECIPE_COLUMNS,
        "left",
    ).select(
        F.col("row.id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("row.id")).alias("kept"),
        *[F.col("row")[f"carried_{name}"].alias(name) for name in extra_columns],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest id. Most unique rows are not shuffled."""
    # Ids may be duplicated or null, so the join key is a hash of both the id and the text.
    row_key = F.sha2(
        F.concat_ws(
            ":",
            null_to_empty(F.col(id_column).cast("string")),
            null_to_empty(text_column),
        ),
        256,
    )
    flagged = find_exact_duplicates(
        docs, chunker, id_column, text_column, _handle=row_key
    )
    duplicates = materialize(
        flagged.filter(F.col("group_size") > 1).select("_handle", "kept").distinct()
    )
    rows = wrap_rows(docs, _handle=row_key)
    retained = lookup_join(
        filter_possible_matches(rows, duplicates, "_handle"),
        duplicates.filter(~F.col("kept")),
        ["_handle"],
        "left_anti",
    )
    return unwrap_rows(
        filter_definite_non_matches(rows, duplicates, "_handle").unionByName(
            retained.dropDuplicates(["_handle"])
        )
    )


def build_verified_recipes(df: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each ``row`` (of any type) with a recipe for its ``text``. Recipes match if and only if the texts do.

    A chunk is identified by its entries in ``digests`` and ``variants``. ``variants`` is left empty when none of the
    text's digests has a collision.
    """
    hashed_texts = df.withColumn("hint", F.xxhash64("text"))
    unverified_recipes = materialize(
        chunker.with_chunks(hashed_texts).select("row", "hint", "digests")
    )
    chunk_refs = unverified_recipes.select("hint", F.explode("digests").alias("digest"))
    variants = materialize(
        _resolve_digest_collisions(hashed_texts, chunk_refs, chunker)
    )
    if variants.isEmpty():
        return _with_empty_variants(unverified_recipes)
    colliding_refs = lookup_join(
        chunk_refs, variants.select("digest"), ["digest"], "left_semi"
    )
    affected_hashes = materialize(colliding_refs.select("hint").distinct())
    affected_texts = lookup_join(
        filter_possible_matches(hashed_texts, affected_hashes, "hint"),
        affected_hashes,
        ["hint"],
        "left_semi",
        sample_from=unverified_recipes,
    )
    collision_free = _with_empty_variants(
        lookup_join(unverified_recipes, affected_hashes, ["hint"], "left_anti")
    )
    return materialize(
        collision_free.unionByName(
            _with_variants(chunker.with_chunks(affected_texts), variants)
        )
    )


def _resolve_digest_collisions(
    hashed_texts: DataFrame, chunk_refs: DataFrame, chunker: Chunker
) -> DataFrame:
    """Compare chunks with repeated digests and assign a ``variant`` number to each distinct chunk that collides."""
    repeated_digests = materialize(
        chunk_refs.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    candidate_texts = filter_possible_matches(
        hashed_texts,
        filter_possible_matches(chunk_refs, repeated_digests, "digest"),
        "hint",
    )
    chunks = chunker.with_chunks(candidate_texts).select(
        F.explode_outer("chunks").alias("chunk")
    )
    hashed_chunks = chunks.withColumn(
        "digest", F.when(F.isnotnull("chunk"), chunker.digest(F.col("chunk")))
    )
    digest_window = Window.partitionBy("digest")
    variant_columns = {
        "variant": F.row_number().over(digest_window.orderBy("chunk")),
        "of": F.count("*").over(digest_window),
    }
    return (
        filter_possible_matches(hashed_chunks, repeated_digests, "digest")
        .distinct()
        .withColumns(variant_columns)
        .filter(F.col("of") > 1)
        .drop("of")
    )


def _with_empty_variants(recipes: DataFrame) -> DataFrame:
    return recipes.select(
        "row", "digests", F.array().cast("array<int>").alias("variants")
    )


def _with_variants(chunked: DataFrame, variants: DataFrame) -> DataFrame:
    numbered = materialize(
        chunked.withColumn("number", F.monotonically_increasing_id())
    )
    exploded = numbered.select(
        "number", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunk_variants = lookup_join(exploded, variants, ["chunk"], "left").fillna(
        {"variant": 0}
    )
    ordered_variants = F.sort_array(F.collect_list(F.struct("place", "variant")))[
        "variant"
    ]
    variants_per_row = chunk_variants.groupBy("number").agg(
        ordered_variants.alias("variants")
    )
    return numbered.join(variants_per_row, "number").select("row", *_RECIPE_COLUMNS)
