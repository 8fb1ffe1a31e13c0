"""Pack documents into training sequences using first-fit decreasing bin packing (Johnson 1974).

Documents are shuffled into random groups of bounded size before tokenization, since text is smaller than its
token ids. Each group is tokenized and packed independently. A document is split only if it exceeds the sequence
length, and the pieces are assigned, longest first, to the first sequence with enough space. A tournament tree
over the remaining capacities finds that sequence in logarithmic time.

Duplicate rows, such as those in a data mix, are counted and numbered in one extra shuffle. Each copy gets its own
hash, and copies are spread across groups, since within one group their equal lengths would make them adjacent.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.functions.hashing import seeded_hash
from escapecast.llm.batches import returned_memory, prefix_sums
from escapecast.llm.corpus import select_as, null_to_empty
from escapecast.llm.prefilter import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from escapecast.llm.tokenizing import TextEncoder
from escapecast.workspace import materialize

_ID_TYPE = np.dtype("<u4")
# Per-document overhead added to the text size, so that a group of empty documents is also bounded.
_BYTES_PER_DOCUMENT = 256
# A task packs its groups sequentially. Words repeat across groups, which saves most of the tokenizer's work.
_GROUPS_PER_TASK = 16
# Up to this many copies of a row are guaranteed to land in different groups.
_MAX_UNNUMBERED_COPIES = 4
# Maximum number of copies of a row that one task generates.
_COPIES_AT_ONCE = 1024


@dataclass(frozen=True)
class PackingPlan:
    """Packing configuration: sequence length, end-of-document and padding token ids, and group size in bytes of text.

    If ``pad_powers_of_two`` is false, a sequence whose token count is a power of two is left unpadded.
    """

    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    group_bytes: int = 2**22
    seed: int = 0
    pad_powers_of_two: bool = True


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    plan: PackingPlan = PackingPlan(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per packed sequence, with ``sequence_id``, ``n_tokens``, padded ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. Each piece has its document id, ``start``, ``length``,
    ``doc_tokens``, ``offset`` and a zero-based ``copy`` index. Sequence ids are unique but not consecutive.

    A null or empty text produces only the end id, and a long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are ordered
    by row hash. Other columns are ignored, and empty input produces empty output.
    """
    encode = TextEncoder(tokenizer_path)
    row_hash = seeded_hash(plan.seed, "pack", id_col, text_col)
    rows = select_as(
        docs, id=F.col(id_col), text=null_to_empty(text_col), draw=row_hash
    )
    piece_ddl = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long"
    schema = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{piece_ddl}, offset long, copy long>>"

    def pack_group(group: pa.Table) -> pa.Table:
        with returned_memory():
            return _pack_group(group, encode, plan, id_col)

    return _assign_groups(rows, plan).groupBy("group").applyInArrow(pack_group, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, its slice of ``ids`` and the checksum ``ids_crc32``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    piece_ids = F.substring(
        "ids",
        F.col("offset") * _ID_TYPE.itemsize + 1,
        F.col("length") * _ID_TYPE.itemsize,
    )
    return pieces.withColumn("ids", piece_ids).withColumn("ids_crc32", F.crc32("ids"))


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in input order, to the first bin with enough space and return its bin and offset.

    The tree's leaves hold the bins' remaining capacities, and each internal node holds the maximum of its children.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} ids does not fit a sequence of {capacity}"
        )
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placements.append((node - num_leaves, capacity - remaining[node]))
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return placements


def _assign_groups(rows: DataFrame, plan: PackingPlan) -> DataFrame:
    """Add ``copy`` and ``group`` columns, replace ``draw`` with a per-copy hash, and repartition by group."""
    size_bytes = F.sum(F.octet_length("text") + _BYTES_PER_DOCUMENT).alias("bytes")
    sizes = materialize(
        rows.groupBy("draw").agg(size_bytes, F.count("*").alias("copies"))
    )
    total_bytes, max_copies = (
        value or 1 for value in sizes.agg(F.sum("bytes"), F.max("copies")).first()
    )
    num_salts = min(max_copies, _MAX_UNNUMBERED_COPIES)
    num_groups = num_salts * math.ceil(total_bytes / plan.group_bytes / num_salts)
    num_partitions = max(
        math.ceil(num_groups / _GROUPS_PER_TASK),
        min(num_groups, rows.sparkSession.sparkContext.defaultParallelism),
    )
    numbered = rows.withColumn("copy", F.lit(0).cast("long"))
    if max_copies > 1:
        duplicate_keys = sizes.filter(F.col("copies") > 1)
        copies = _number_duplicates(
            filter_possible_matches(rows, duplicate_keys, "draw"),
            max_copies,
            num_partitions,
        )
        numbered = filter_definite_non_matches(
            numbered, duplicate_keys, "draw"
        ).unionByName(copies)
    copy_hash = F.when(F.col("copy") == 0, F.col("draw")).otherwise(
        F.xxhash64("draw", "copy")
    )
    salt = (F.pmod("draw", F.lit(num_salts)) + F.col("copy")) % num_salts
    group = (
        F.pmod(copy_hash, F.lit(num_groups))
        - F.pmod(copy_hash, F.lit(num_salts))
        + salt
    )
    return numbered.withColumns(
        {"draw": copy_hash, "group": group.cast("int")}
    ).repartitionById(num_partitions, "group")


def _number_duplicates(
    rows: DataFrame, max_copies: int, num_partitions: int
) -> DataFrame:
    """Count identical rows, which aggregates them map-side, then explode them again with a ``copy`` index."""
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_AT_ONCE))
    chunks = counts.withColumn("first", F.explode(chunk_starts))
    if max_copies > _COPIES_AT_ONCE:
        chunks = chunks.filter("first = 0").union(
            chunks.filter("first > 0").repartition(num_partitions, "draw", "first")
        )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_AT_ONCE, "copies") - 1
    )
    return chunks.select(*rows.columns, F.explode(copy_indices).alias("copy"))


def _pack_group(
    group: pa.Table, encode: TextEncoder, plan: PackingPlan, id_col: str
) -> pa.Table:
    encoded = encode(group["text"].combine_chunks())
    seq_len = plan.sequence_length
    token_ids = encoded.values.to_numpy()
    doc_offsets = encoded.offsets.to_numpy().astype(int)
    doc_tokens = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_tokens // seq_len)
    doc_idx = np.repeat(np.arange(len(group)), piece_counts)
    starts = (np.arange(len(doc_idx)) - prefix_sums(piece_counts)[doc_idx]) * seq_len
    lengths = np.minimum(doc_tokens[doc_idx] - starts, seq_len)

    order = np.lexsort((group["draw"].to_numpy()[doc_idx], -lengths))
    doc_idx = doc_idx[order]
    starts = starts[order]
    lengths = lengths[order]
    bins, offsets = np.array(first_fit(lengths.tolist(), seq_len)).T

    sequences = np.full((bins.max() + 1, seq_len), plan.pad_id, _ID_TYPE)
    # Write an end id for every piece. Token ids overwrite it in all but the last piece of each document.
    sequences[bins, offsets + lengths - 1] = plan.end_id
    for row, offset, start, end in zip(
        bins, offsets, doc_offsets[doc_idx] + starts, doc_offsets[doc_idx + 1]
    ):
        piece_ids = token_ids[start:end][:seq_len]
        sequences[row, offset : offset + len(piece_ids)] = piece_ids

    fields = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_idx],
        "offset": offsets,
    }
    fields["copy"] = group["copy"].to_numpy()[doc_idx]
    pieces = pa.record_batch(
        {id_col: group["id"].combine_chunks().take(doc_idx), **fields}
    ).to_struct_array()
    token_counts = np.bincount(bins, lengths).astype(int)
    ends = np.where(
        (np.bitwise_count(token_counts) > 1) | plan.pad_powers_of_two,
        seq_len,
        token_counts,
    )
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32)
            + np.arange(len(sequences)),
            "n_tokens": token_counts,
            "ids": pa.array(
                [sequence[:end].tobytes() for sequence, end in zip(sequences, ends)],
                pa.binary(),
            ),
            "pieces": pa.ListArray.from_arrays(
                prefix_sums(np.bincount(bins)), pieces.take(bins.argsort(stable=True))
            ),
        }
    )
