import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from escapecast.llm import packing
from escapecast.llm.jobs import pack_documents
from escapecast.llm.packing import (
    PackingPlan,
    first_fit,
    pack_sequences,
    explode_pieces,
)
from escapecast.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from escapecast.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "~",
        "'s",
        "'",
        "Σ",
        "\u0301",
        "<|endoftext|>",
        "\u00a0",
        "İ",
        "12",
        "word",
    ]
)


def iter_expected_chunks(rows, length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), length):
            yield doc_id, start, len(ids[start : start + length]), ids[
                start : start + length
            ].tobytes(), len(ids)


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=100, deadline=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
            min_size=10,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected

    assert_same_token_ids()


def test_encoder_matches_tokenizer_for_characters_at_any_word_position():
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x21, 0x600)]
    templates = ["{0}", "{0}.", "{0}{1}", "Word{0},", "{1}{0}ed?", "{0}..", "{0}'s"]
    words = [
        template.format(character, rng.choice(characters))
        for character in characters
        for template in templates
    ]
    expected = Tokenizer.from_file(resolve_tokenizer_path()).encode_batch(
        words, add_special_tokens=False
    )
    assert TextEncoder(resolve_tokenizer_path())(pa.array(words)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_encoder_recognizes_added_token_inside_word(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    path = str(tmp_path / "extended.json")
    tokenizer.add_tokens(["qzx"])
    tokenizer.save(path)
    [ids] = TextEncoder(path)(pa.array(["an unqzxed word."])).to_pylist()
    assert (
        ids == tokenizer.encode("an unqzxed word.").ids
        and tokenizer.token_to_id("qzx") in ids
    )


def test_job_packs_every_token_once_with_little_padding(spark, data_dir):
    pieces = pack_documents(spark, data_dir).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (*piece[:3], zlib.crc32(piece[3]), piece[4])
        for piece in iter_expected_chunks(rows, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) <= 2048 and lengths.total() >= 0.99 * 2048 * len(
        lengths
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text("long", 30_000),
                *[make_random_text(n, n) for n in range(60)],
            ]
        )
    ]
    rows += [(5, "same")] * 200 + [(None, make_random_text(n, 5)) for n in range(50)]
    plan = PackingPlan(sequence_length=128, pad_id=7, group_bytes=20_000)
    sequences_df = materialize(
        pack_sequences(
            with_conflicting_columns(documents(spark, rows)),
            resolve_tokenizer_path(),
            plan,
        )
    )
    pieces_df = explode_pieces(sequences_df)
    assert_same_rows(
        collect_sorted_rows(
            pieces_df, "doc_id", "start", "length", "ids", "doc_tokens"
        ),
        iter_expected_chunks(rows, 128),
    )
    lengths = get_sequence_lengths(pieces_df.collect())
    for sequence in sequences_df.collect():
        assert (
            sequence.n_tokens == lengths[sequence.sequence_id]
            and len(sequence.ids) == 4 * 128
        )
        assert set(np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]) <= {7}
    assert (
        len({row.sequence_id >> 32 for row in pieces_df.filter("doc_id = 5").collect()})
        > 5
    )


def test_packing_is_deterministic_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, "word " * (n % 9)) for n in range(300)])
    plan = PackingPlan(sequence_length=8, group_bytes=20_000)
    first, second = (
        collect_sorted_rows(
            pack_sequences(
                docs_df.repartition(num_partitions), resolve_tokenizer_path(), plan
            )
        )
        for num_partitions in (1, 5)
    )
    assert first == second


def test_group_packing_matches_naive_first_fit_decreasing(spark):
    rows, bins = [(n, make_random_text(n, n % 37)) for n in range(150)] + [
        (150, "a b c")
    ], []
    for length in sorted(
        (piece[2] for piece in iter_expected_chunks(rows, 100)), reverse=True
    ):
        bins += (
            [] if any(sum(bin_items) + length <= 100 for bin_items in bins) else [[]]
        )
        next(bin_items for bin_items in bins if sum(bin_items) + length <= 100).append(
            length
        )
    packed = sorted(
        pack_sequences(
            documents(spark, rows), resolve_tokenizer_path(), PackingPlan(100)
        ).collect()
    )
    assert [[piece.length for piece in sequence.pieces] for sequence in packed] == bins


def test_padding_can_be_disabled_for_power_of_two_lengths(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b c d")])
    plan = PackingPlan(7, pad_powers_of_two=False)
    packed = pack_sequences(docs_df, resolve_tokenizer_path(), plan).collect()
    assert sorted(
        (sequence.n_tokens, len(sequence.ids) // 4) for sequence in packed
    ) == [(4, 4), (5, 7)]


@pytest.mark.parametrize("crowd", [0, 70])
def test_duplicate_rows_are_numbered_and_packed_separately_regardless_of_partitioning(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(packing, "_COPIES_AT_ONCE", 16)
    rows = [(n, make_random_text(n, n)) for n in range(100)] * 2 + [
        (-1, "same")
    ] * crowd
    packed_dfs = [
        pack_sequences(
            documents(spark, rows).repartition(num_partitions), resolve_tokenizer_path()
        )
        for num_partitions in (1, 5)
    ]
    first, second = (
        collect_sorted_rows(
            explode_pieces(df), "doc_id", "copy", "sequence_id", "offset"
        )
        for df in packed_dfs
    )
    assert first == second
    assert sorted(piece[:2] for piece in first) == [
        *product([-1], range(crowd)),
        *product(range(100), range(2)),
    ]
    assert (
        len(
            {
                (doc_id, sequence_id)
                for doc_id, _, sequence_id, _ in first
                if doc_id >= 0
            }
        )
        == 200
    )


def test_texts_are_shuffled_once(spark):
    packed_df = pack_sequences(
        documents(spark, [(1, "a"), (2, "b")]),
        resolve_tokenizer_path(),
        PackingPlan(group_bytes=99),
    )
    assert get_physical_plan(packed_df).count(") Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(documents(spark, []), resolve_tokenizer_path()).collect() == []
    )
