"""Test that sequence packing includes every token from ``tokenizers`` exactly once, without padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm import packing, queries
from kithgraph.llm.packing import Piece
from kithgraph.llm.tokens import BlockEncoder, read_tokenizer_json
from tests.llm.support import (
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    " ",
    "'s",
    "'",
    "the",
    "É",
    "漢",
    "12",
    "!",
    "<|endoftext|>",
    "\0",
]


def get_reference_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return BlockEncoder(read_tokenizer_json())


def assert_encodes(encoder: BlockEncoder, texts: list[str]) -> None:
    token_ids, offsets = encoder.encode([text.encode() for text in texts], 0)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        get_reference_token_ids(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert_encodes(encoder, texts)


def test_token_ids_match_for_all_two_byte_characters_and_long_runs(encoder):
    assert_encodes(
        encoder,
        [
            f"a{chr(codepoint)}1 {chr(codepoint) * 2}! {chr(codepoint)}'s"
            for codepoint in range(0x900)
        ],
    )
    assert_encodes(encoder, ["a" * 300_000, " " * 100_000 + "b"])


def test_long_remainders_are_packed_with_pieces_from_shorter_tiers():
    sequences = packing.plan_sequences([16 + 11, 5, 3, 1, 4], (4, 8, 16))
    assert sequences == [
        [(16, 0, 0)],
        [(11, 0, 16), (5, 1, 0)],
        [(4, 4, 0)],
        [(3, 2, 0), (1, 3, 0)],
    ]


def brute_force_pack(lengths: list[int], tiers: tuple[int, ...]) -> list[list[int]]:
    """Return the piece lengths of each sequence that fills a tier, scanning all remainders for the best fit."""
    sequences = [[tiers[-1]] for length in lengths for _ in range(length // tiers[-1])]
    remainders = [length % tiers[-1] for length in lengths if length % tiers[-1]]
    while remainders and sum(remainders) >= (
        free_space := min(tier for tier in tiers if tier >= max(remainders))
    ):
        sequences.append([])
        while free_space:
            remainders.remove(
                best_fit := max(
                    (size for size in remainders if size <= free_space),
                    default=min(remainders),
                )
            )
            remainders += [best_fit - free_space] * (best_fit > free_space)
            sequences[-1].append(min(best_fit, free_space))
            free_space -= min(best_fit, free_space)
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_packing_plan_matches_brute_force(lengths):
    planned = [
        [piece.length for piece in sequence]
        for sequence in packing.plan_sequences(lengths, (4, 8, 16))
    ]
    expected = brute_force_pack(lengths, (4, 8, 16))
    assert planned[: len(expected)] == expected and sum(map(sum, planned)) == sum(
        lengths
    )
    assert all(sum(sequence) in (1, 2, 4, 8) for sequence in planned[len(expected) :])


def test_steps_group_sequences_of_equal_length_and_similar_cost():
    one_piece = [Piece(8, 0, 0)]
    two_pieces = [Piece(4, 1, 0), Piece(4, 2, 0)]
    short = [Piece(4, 3, 0)]
    assert packing.balance_steps(
        [one_piece, two_pieces, short, one_piece, two_pieces], 2
    ) == [[one_piece] * 2, [two_pieces] * 2, [short]]


def assert_packed(pieces: list, rows: list[tuple]) -> None:
    tokens_by_doc = {doc_id: get_reference_token_ids(text) for doc_id, text in rows}
    sequences = defaultdict(list)
    coverage = Counter()
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(np.array(expected_tokens, "<u4")),
            len(tokens_by_doc[piece.doc_id]),
        )
        coverage.update(
            (piece.doc_id, piece.start + pos) for pos in range(piece.length)
        )
        sequences[piece.sequence_id].append(piece)
    assert coverage == Counter(
        (doc_id, pos) for doc_id, _ in rows for pos in range(len(tokens_by_doc[doc_id]))
    )
    assert len({(piece.copy_id, piece.start) for piece in pieces}) == len(pieces)
    copies = {(piece.doc_id, piece.copy_id) for piece in pieces}
    assert Counter(doc_id for doc_id, _ in copies) == Counter(
        doc_id for doc_id, _ in rows
    )
    for sequence in sequences.values():
        offsets, lengths = np.array(
            sorted((piece.offset, piece.length) for piece in sequence)
        ).T
        assert (
            offsets == lengths.cumsum() - lengths
        ).all() and lengths.sum() == sequence[0].tier
        assert sequence[0].tier in {2**power for power in range(11)}


def test_edge_case_rows_are_packed_without_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 3_000)
    rows = [(n, generate_text(n, 7 * n)) for n in range(60)] + [
        (60, None),
        (None, "x"),
        (61, generate_text(0, 20_000)),
    ]
    rows += [rows[9]] * 3
    pieces_df = packing.pack_documents(
        with_conflicting_columns(table(spark, rows), "start", "ids")
    ).cache()
    assert_packed(pieces_df.collect(), rows)
    sequences = packing.assemble_sequences(pieces_df).collect()
    assert all(len(row.ids) == sum(row.lengths) == row.tier for row in sequences)
    assert Counter(token for row in sequences for token in row.ids) == Counter(
        token for _, text in rows for token in get_reference_token_ids(text)
    )
    assert max(Counter(row.step_id for row in sequences).values()) == 8
    assert len({(row.step_id, row.tier) for row in sequences}) == len(
        {row.step_id for row in sequences}
    )


def test_pack_documents_handles_empty_input(spark):
    assert packing.pack_documents(table(spark, [])).count() == 0
