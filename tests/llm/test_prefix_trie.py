"""Test the prefix trie and its centroid sums against in-memory reference implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import centroids, prefix_trie
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    normalized_rows = (
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return conversations


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    words_saved = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts.update(node[:-1] for node in conv_ids_by_node if node)
    for node, conv_ids in conv_ids_by_node.items():
        num_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            words_saved[node[:depth]] += (len(conv_ids) - 1) * num_words
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            ).encode()
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                child_counts[node],
                leaf_counts[node],
                words_saved[node],
                terminal_ids_hash.hexdigest(),
            )
        )
    return rows


def make_edge_case_conversations() -> list[tuple]:
    """Generate synthetic chat turns with heavy branching, many duplicates and one very long conversation."""
    rng = random.Random(0)
    messages = ["hi", "hi there", "a b\tc", "", None]
    rows = [
        (conv_id, 10 * turn, rng.choice(["user", "user", None]), rng.choice(messages))
        for conv_id in range(-20, 40)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (conv_id, turn, "user", "same again")
        for conv_id in range(90, 130)
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", "on and on")
        for conv_id, length in ((500, 200), (501, 70))
        for turn in range(length)
    ]
    rows += [
        (7, None, "system", "first"),
        (8, 0, "assistant", "tied"),
        rows[0],
        (None, 0, "user", "lost"),
    ]
    return rows + [
        (conv_id, 0, "user", generate_text(0, 50_000))
        for conv_id in (2**63 - 1, -(2**63))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=60,
    )
)
def test_centroid_sums_match_bottom_up_aggregation(nodes):
    parent_offsets, weights, values = np.array(nodes).T
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, 0)
    subtree_weights = weights.copy()
    expected = np.zeros_like(values)
    for node in np.flatnonzero(parents != np.arange(len(nodes)))[::-1]:
        subtree_weights[parents[node]] += subtree_weights[node]
        expected[parents[node]] += expected[node] + values[node]
    assert (
        centroids.sum_descendants(parents, subtree_weights, values[:, None])
        .ravel()
        .tolist()
        == expected.tolist()
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_extra_columns_and_conversations_without_turns(spark):
    rows = make_edge_case_conversations()
    conv_id_rows = [(-99,), (7,), (999,), (999,), (None,)]
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "depth", "node", "tie", "n_convs"
    )
    actual_df = prefix_trie.build_prefix_trie(
        turns_df, table(spark, conv_id_rows, "conv_id long")
    )
    assert_rows(
        actual_df,
        build_reference_trie(group_turns_by_conversation(rows) | {-99: [], 999: []}),
    )


def test_build_prefix_trie_handles_empty_input(spark):
    assert prefix_trie.build_prefix_trie(table(spark, [], TURNS_SCHEMA)).count() == 0
