"""Test repeated substring detection against brute-force sliding-window counts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import bwt, queries, repeats
from tests.llm.support import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def find_repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    spans_per_text = []
    for text in texts:
        spans = []
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + length))
        spans_per_text.append(spans)
    return spans_per_text


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def make_edge_case_documents() -> list[tuple]:
    passage = generate_text(0, 30)
    long_text = generate_text(1, 4_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 300,
        "abc" * 90,
        long_text + " " + long_text[500:640],
    ]
    texts += [
        f"{generate_text(10 + n, n % 9)} {passage[n % 4 :]} {generate_text(50 + n, n % 7)}"
        for n in range(25)
    ]
    texts += [replace_random_words(generate_text(2, 120), n, n) for n in range(5)] + [
        generate_text(3, 50)[:60],
        generate_text(3, 50)[60:],
        generate_text(4, 40),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (None, generate_text(5, 40)),
        (None, generate_text(5, 20)),
        (7, generate_text(6, 40)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(BYTE_STRING_LISTS, min_size=1, max_size=3),
    st.sets(st.integers(1, 8), min_size=1),
    st.sampled_from([5, 99]),
)
def test_repeated_windows_match_brute_force(collections, lengths, max_windows):
    masks = bwt.find_repeated_windows(collections, dict.fromkeys(lengths, max_windows))
    for length in lengths:
        expected = []
        for strings in collections:
            counts = Counter(
                text[pos : pos + length]
                for text in strings
                for pos in range(len(text) - length + 1)[:max_windows]
            )
            positions = (
                (text, pos) for text in strings for pos in range(len(text) + 1)
            )
            expected += [
                pos < max_windows and counts[text[pos : pos + length]] > 1
                for text, pos in positions
            ]
        assert masks[length].tolist() == expected


def test_computes_suffix_and_lcp_arrays_for_banana():
    symbols = np.frombuffer(b"banana$", np.uint8)
    suffix_array = bwt.sort_rotations(symbols, 7)
    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]
    assert bwt.compute_lcp_array([symbols[suffix_array - 1]], 7).tolist() == [
        0,
        0,
        1,
        3,
        0,
        0,
        2,
        0,
    ]
    assert bwt.compute_lcp_array([symbols[suffix_array - 1]], 2).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
        2,
        0,
    ]


@pytest.mark.parametrize(
    "length, anchor_symbols", [(40, bwt.MAX_SYMBOLS), (41, 200), (3, 5_000)]
)
def test_spans_match_brute_force(
    spark, monkeypatch, without_broadcasts, length, anchor_symbols
):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_SYMBOLS", anchor_symbols)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 1_000)
    rows = make_edge_case_documents()
    marked_df = repeats.mark_repeats(
        with_conflicting_columns(table(spark, rows), "spans", "id_hash", "start"),
        length,
    )
    assert marked_df.columns == ["doc_id", "text", "id_hash", "start", "a.b", "spans"]
    expected = find_repeated_spans([(text or "").encode() for _, text in rows], length)
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.spans])
        for row in marked_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((*row, spans) for row, spans in zip(rows, expected)), key=repr
    )


def assert_repeats_marked(spark, texts: list[str], lengths: dict[str, int]) -> None:
    marked_rows = (
        repeats.mark_repeats_by_length(table(spark, list(enumerate(texts))), lengths)
        .orderBy("doc_id")
        .collect()
    )
    for column, length in lengths.items():
        expected = find_repeated_spans([text.encode() for text in texts], length)
        assert [
            [tuple(span) for span in row[column]] for row in marked_rows
        ] == expected


def test_marks_multiple_lengths_when_segments_split_into_single_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_SYMBOLS", 150)
    assert_repeats_marked(
        spark,
        [text or "" for _, text in make_edge_case_documents()],
        {"short": 60, "long": 130, "again": 60},
    )


def test_skewed_anchors_are_split_to_fit_index_size_limit(spark, monkeypatch):
    max_anchor_sizes = []
    original_indexed_spans = repeats._indexed_spans

    def indexed_spans_spy(segments, lengths):
        max_anchor_sizes.append(
            segments.groupBy("anchor").sum("size").groupBy().max("sum(size)").first()[0]
            or 0
        )
        return original_indexed_spans(segments, lengths)

    monkeypatch.setattr(repeats, "_indexed_spans", indexed_spans_spy)
    texts = [
        f"{generate_text(n, 20)} {generate_text(0, 85)} {generate_text(9_000 + n, 20)}"
        for n in range(1, 8_001)
    ]
    assert_repeats_marked(spark, texts, {"spans": 400})
    assert (
        len(max_anchor_sizes) == 3
        and 0
        < max_anchor_sizes[-1]
        <= max(max_anchor_sizes)
        <= repeats.MAX_ANCHOR_SYMBOLS
    )


def test_remove_repeats_drops_partial_utf8_characters_and_emptied_documents(spark):
    passage = generate_text(0, 20)
    rows = [
        (1, f"aä{passage}ö!"),
        (2, f"bˤ{passage}ü?"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    cleaned_df = repeats.remove_repeats(
        with_conflicting_columns(table(spark, rows), "spans", "document"), 40
    )
    expected = [(1, "a!"), (2, "b?"), (4, None), (5, ""), (6, "clean")]
    assert_rows(cleaned_df, [(*row, "extra", "extra", "extra") for row in expected])


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0
