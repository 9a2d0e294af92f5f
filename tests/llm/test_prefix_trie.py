"""Tests for the prefix trie and radix tree. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adprism.llm import prefix_trie
from adprism.llm.prefix_trie import build_prefix_trie, with_ending_digests
from adprism.llm.radix_tree import RadixTree
from tests.support import session_settings, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def build_reference_trie(conversations):
    """Enumerate every prefix and return the expected trie nodes, keyed by (minimum conv_id, depth)."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = {}
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = [
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        nodes[ids[0], len(prefix)] = (
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(terminal_ids),
            parents.count(prefix),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        )
    return nodes


def collect_trie_nodes(trie):
    rows = with_ending_digests(trie).select("conv_id", "depth", *NODE_COLUMNS).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return table(spark, TURNS_SCHEMA, rows).repartition(3)


@given(
    st.lists(
        st.binary(max_size=3) | st.text("ab", max_size=8).map(str.encode), max_size=80
    )
)
def test_radix_tree_stores_sorted_keys_with_path_compression(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    nodes = [node for node, _ in tree.bottom_up()]
    stored = {
        node.key[: node.depth]: node.value for node in nodes if node.value is not None
    }
    assert stored == {key: key for key in keys}
    assert all(
        node is tree.root or node.value is not None or len(node.children) > 1
        for node in nodes
    )
    leaves = [node.key for node in nodes if not node.children]
    assert leaves == sorted(leaves)


def test_radix_node_grows_through_four_layouts():
    tree, capacities = RadixTree(), []
    for byte in np.random.default_rng(0).permutation(256).tolist():
        tree.insert(bytes([byte]), byte)
        assert tree.root.layout.get(byte).value == byte
        capacities.append(tree.root.layout.capacity)
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208
    assert [child.value for child in tree.root.children] == list(range(256))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("run_bytes", [1, 200, 1 << 20])
def test_trie_matches_reference_regardless_of_run_size(spark, run_bytes):
    rng = np.random.default_rng(run_bytes)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "🙏é"), ("use", "rhi")]
    conversations = {
        conv_id
        * 40_000: [
            messages[i] for i in rng.choice(4, rng.integers(7), p=[0.6, 0.2, 0.1, 0.1])
        ]
        for conv_id in range(-60, 200)
    }
    conversations |= {
        conv_id: [("user", f"question {conv_id}"), ("assistant", "no")]
        for conv_id in range(1, 300)
    }
    ids_df = table(spark, "conv_id long", [(conv_id,) for conv_id in conversations])
    with session_settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": (
                "7" if run_bytes == 200 else "1000"
            )
        },
    ):
        actual = collect_trie_nodes(
            build_prefix_trie(
                make_turns_df(spark, conversations), ids_df, run_bytes=run_bytes
            )
        )
    assert actual == build_reference_trie(conversations)


def test_handles_nulls_duplicates_ties_long_texts_and_column_name_conflicts(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    tied_rows = [
        (3, 0, "a", "x"),
        (3, 0, "a", "y"),
        (4, 7, "a", "y"),
        (4, 7, "a", "x"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = table(spark, TURNS_SCHEMA, rows + tied_rows).selectExpr(
        "*", "'x' AS key", "1 AS depth", "2 AS step", "3 AS sizes"
    )
    prefix = [("", ""), ("user", long_text)]
    tied_turns = [("a", "x"), ("a", "y")]
    assert collect_trie_nodes(build_prefix_trie(turns_df)) == build_reference_trie(
        {1: prefix, 2: [*prefix, prefix[1]], 3: tied_turns, 4: tied_turns}
    )


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_nodes(build_prefix_trie(table(spark, TURNS_SCHEMA, []))) == {}


def test_deep_conversations_with_custom_token_count_expression(spark):
    turns_df = spark.range(40_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'a b c' AS text"
    )
    nodes_df = build_prefix_trie(turns_df, tokens="size(split(text, ' '))").nodes
    root = nodes_df.filter("depth = 0").first()
    assert (nodes_df.count(), root.n_leaves, root.saved_tokens) == (20_002, 1, 60_000)


@pytest.mark.usefixtures("as_if_large")
def test_shared_prefix_and_duplicate_conversations_do_not_skew_partitions(
    spark, monkeypatch
):
    text_expr = "if(id % 2 = 0 OR id < 4000, 'same', string(id)) AS text"
    turns_df = spark.range(12_000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", text_expr
    )
    captured_dfs = []
    original_materialize = prefix_trie.materialize
    monkeypatch.setattr(
        prefix_trie,
        "materialize",
        lambda df: captured_dfs.append(original_materialize(df)) or captured_dfs[0],
    )
    prefix_node = build_prefix_trie(turns_df).nodes.filter("depth = 1").first()
    assert (prefix_node.n_convs, prefix_node.n_children, prefix_node.n_leaves) == (
        6000,
        4001,
        4001,
    )
    assert (
        max(size for _, size in captured_dfs[0].groupBy("slice").count().collect())
        < 1500
    )
