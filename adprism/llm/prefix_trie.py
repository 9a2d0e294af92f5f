"""A trie of conversation prefixes, for measuring the savings from prefix caching or tree-structured packing.

A conversation's key is the concatenation of its turn ids, each a big-endian 128-bit digest, so no text is shuffled.
Identical conversations are first deduplicated and counted. The distinct keys are then range-partitioned, so a common
prefix spreads over as many tasks as needed, and each sorted run of keys is inserted into an adaptive radix tree. Each
run is given the number of turns it shares with the preceding and following keys, which makes every metric additive
across runs. Only the few nodes that span multiple runs need a final aggregation in Spark.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.batches import text_slices
from adprism.llm.radix_tree import RadixTree, common_prefix_length
from adprism.operators.keys import salted_join
from adprism.workspace import materialize, materialize_as_parquet

ID_BYTES = 16

_RUN_BYTES = 1 << 20
_IDS_PER_PAGE = 1 << 16
_NO_SHARED_PREFIX = -1
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = {
    "node_id": pa.binary(),
    "parent_id": pa.binary(),
    **dict.fromkeys(("depth", "tokens", "conv_id", *_SUM_COLUMNS), pa.int64()),
    "is_split": pa.bool_(),
    "parent_conv_id": pa.int64(),
}
_SQL_TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}


class PrefixTrie(NamedTuple):
    """`nodes` has one row per distinct prefix, and `endings` maps each `conv_id` to its terminal `node_id`.

    Each node has a `node_id`, a `parent_id`, a `depth` in turns, and the `tokens` of its last turn. Among the
    conversations with that prefix, `n_convs` is the total, `n_ends` the number that end at the node, and `conv_id`
    the minimum id; `parent_conv_id` is the parent's `conv_id`. `n_leaves` and `saved_tokens` (tokens saved by prefix
    sharing) cover the node and all of its descendants.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
    run_bytes: int = _RUN_BYTES,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text), sizing each turn with the SQL expression `tokens`.

    Turns are ordered by `turn`, nulls first, with ties broken by turn id; a duplicate row counts as another turn. A
    null role or text is treated as empty, and rows with a null `conv_id` are dropped. Ids found only in
    `conversations` have no turns and end at the root. If there are no conversations, the trie has no nodes. Other
    columns are ignored. Each turn takes 24 bytes in its conversation's row regardless of text length, and each radix
    tree holds about `run_bytes` of keys.
    """
    paths_df = materialize_as_parquet(
        _build_conversation_paths(turns, conversations, tokens)
    )
    distinct_paths_df = paths_df.groupBy("key", "sizes").agg(
        *aliased_columns(n_convs="count(*)", conv_id="min(conv_id)")
    )
    partial_nodes_df = materialize_as_parquet(
        _build_partial_nodes(distinct_paths_df, run_bytes)
    )

    agg_cols = aliased_columns(
        conv_id="min(conv_id)",
        tokens="max(tokens)",
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
    merged_df = materialize_as_parquet(
        partial_nodes_df.filter("is_split")
        .groupBy("node_id", "parent_id", "depth")
        .agg(*agg_cols)
    )
    nodes_df = partial_nodes_df.filter("NOT is_split").unionByName(
        merged_df, allowMissingColumns=True
    )
    split_parents_df = merged_df.select(
        *aliased_columns(parent_id="node_id", overall="conv_id")
    )
    joined_df = salted_join(
        nodes_df,
        split_parents_df,
        ["parent_id"],
        spread_by="node_id",
        table_rows=merged_df.count(),
    )
    parent_cols = aliased_columns(parent_conv_id="coalesce(overall, parent_conv_id)")
    return PrefixTrie(
        joined_df.select(
            "node_id",
            "parent_id",
            "depth",
            "tokens",
            "conv_id",
            *parent_cols,
            *_SUM_COLUMNS,
        ),
        paths_df.select("conv_id", *aliased_columns(node_id=_digest_expr("key"))),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids of the conversations ending there.

    SHA-256 cannot be merged from partial results, so ids are collected into bounded pages and each node's pages are
    streamed through a single hasher.
    """
    pages_df = trie.endings.groupBy(
        "node_id", *aliased_columns(page=f"conv_id div {_IDS_PER_PAGE}")
    ).agg(
        *aliased_columns(
            ids="binary(array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ','))"
        )
    )
    sorted_df = pages_df.repartition("node_id").sortWithinPartitions("node_id", "page")
    digests_df = sorted_df.mapInArrow(_hash_pages, "node_id binary, ends_sha256 string")
    return trie.nodes.join(digests_df, "node_id", "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _digest_expr(value: str) -> str:
    return f"substring(unhex(sha2({value}, 256)), 1, {ID_BYTES})"


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: str
) -> DataFrame:
    """Return each conversation's `key` and the `sizes` of its turns."""
    normalized_df = turns.select(
        "conv_id",
        "turn",
        *aliased_columns(role="coalesce(role, '')", text="coalesce(text, '')"),
    )
    turn_id_expr = _digest_expr("concat(octet_length(role), ':', role, text)")
    steps_df = normalized_df.select(
        "conv_id",
        *aliased_columns(
            step=f"struct(turn, {turn_id_expr} AS id, coalesce({tokens}, 0L) AS size)"
        ),
    )
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    grouped_df = (
        steps_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(*aliased_columns(steps="sort_array(collect_list(step))"))
    )
    key_expr = "unhex(array_join(transform(steps, step -> hex(step.id)), ''))"
    return grouped_df.select(
        *aliased_columns(conv_id="bigint(conv_id)", key=key_expr, sizes="steps.size")
    )


def _build_partial_nodes(distinct_paths_df: DataFrame, run_bytes: int) -> DataFrame:
    """Return partial aggregates, one row for each node and each run of keys that passes through it."""
    # Range bounds are sampled, so materialize the partitions to keep them consistent across both reads.
    sorted_df = distinct_paths_df.repartitionByRange("key").sortWithinPartitions("key")
    partitioned_df = materialize(sorted_df.withColumn("slice", F.spark_partition_id()))
    # Collects only one row per partition.
    key_ranges = sorted(
        partitioned_df.groupBy("slice")
        .agg(*aliased_columns(low="min(key)", high="max(key)"))
        .collect()
    )
    shared_turns = [
        _count_shared_turns(left.high, right.low)
        for left, right in itertools.pairwise(key_ranges)
    ]
    boundary_overlaps = dict(
        zip(
            (key_range.slice for key_range in key_ranges),
            itertools.pairwise([_NO_SHARED_PREFIX, *shared_turns, _NO_SHARED_PREFIX]),
        )
    )
    schema = ", ".join(
        f"{name} {_SQL_TYPES[data_type]}"
        for name, data_type in _PARTIAL_NODE_SCHEMA.items()
    )
    return partitioned_df.mapInArrow(
        partial(_build_slice_nodes, margins=boundary_overlaps, run_bytes=run_bytes),
        schema,
    )


def _count_shared_turns(key: bytes, other: bytes) -> int:
    return common_prefix_length(key, other) // ID_BYTES


def _build_slice_nodes(
    batches: Iterable[pa.RecordBatch],
    margins: Mapping[int, tuple[int, int]],
    run_bytes: int,
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in text_slices(batch["key"], run_bytes)
    )
    shared_before = None
    for run, next_run in itertools.pairwise(itertools.chain(runs, [None])):
        shared_at_start, shared_at_end = margins[run[0]["slice"]]
        shared_after = (
            _count_shared_turns(run[-1]["key"], next_run[0]["key"])
            if next_run
            else shared_at_end
        )
        partial_nodes = _build_run_nodes(
            run,
            shared_at_start if shared_before is None else shared_before,
            shared_after,
        )
        yield pa.RecordBatch.from_pylist(partial_nodes, pa.schema(_PARTIAL_NODE_SCHEMA))
        shared_before = shared_after


class _Subtree(NamedTuple):
    """Aggregates over keys `first` to `last` of a run. `tops` holds the topmost trie nodes emitted for them so far."""

    first: int
    last: int
    conv_id: int
    n_convs: int
    n_leaves: int
    saved_tokens: int
    tops: list[dict]


def _build_run_nodes(run: Sequence[dict], before: int, after: int) -> list[dict]:
    """Build the trie nodes for a sorted run sharing `before` turns with the previous key and `after` with the next.

    A node that already appeared in an earlier run is not counted again, either as a child or toward the token cost.
    """
    tree = RadixTree()
    for row_index, path in enumerate(run):
        tree.insert(path["key"], row_index)
    node_ids = [_prefix_ids(path["key"]) for path in run]

    partial_nodes, subtree_by_node = [], {}
    for node, parent_depth in tree.bottom_up():
        subtrees = [subtree_by_node.pop(child) for child in node.children]
        n_ends = 0
        if node.value is not None:
            row_index = node.value
            n_ends = run[node.value]["n_convs"]
            has_children = bool(subtrees) or (
                row_index == len(run) - 1 and node.depth == after * ID_BYTES
            )
            subtrees.insert(
                0,
                _Subtree(
                    row_index,
                    row_index,
                    run[row_index]["conv_id"],
                    n_ends,
                    int(not has_children),
                    0,
                    [],
                ),
            )
        first, last, conv_id, n_convs, n_leaves, saved_tokens, top_nodes = (
            _merge_subtrees(subtrees)
        )

        # Emit a trie node at each turn boundary on the compressed path up to the parent.
        for depth in range(node.depth // ID_BYTES, parent_depth // ID_BYTES, -1):
            in_earlier_run = first == 0 and depth <= before
            tokens = run[first]["sizes"][depth - 1] if depth else 0
            saved_tokens += (n_convs - (not in_earlier_run)) * tokens
            partial_node = {
                "node_id": node_ids[first][depth],
                "parent_id": node_ids[first][depth - 1] if depth else None,
                "depth": depth,
                "tokens": tokens,
                "conv_id": conv_id,
                "n_convs": n_convs,
                "n_ends": n_ends,
                "n_children": len(top_nodes) - (first == 0 and depth < before),
                "n_leaves": n_leaves,
                "saved_tokens": saved_tokens,
                "is_split": in_earlier_run or (last == len(run) - 1 and depth <= after),
            }
            for child in top_nodes:
                child["parent_conv_id"] = conv_id
            partial_nodes.append(partial_node)
            top_nodes, n_ends = [partial_node], 0
        subtree_by_node[node] = _Subtree(
            first, last, conv_id, n_convs, n_leaves, saved_tokens, top_nodes
        )
    return partial_nodes


def _merge_subtrees(neighbours: Sequence[_Subtree]) -> _Subtree:
    (
        first_indices,
        last_indices,
        conv_ids,
        n_convs,
        n_leaves,
        saved_tokens,
        top_nodes,
    ) = zip(*neighbours, strict=True)
    sums = sum(n_convs), sum(n_leaves), sum(saved_tokens)
    return _Subtree(
        first_indices[0],
        last_indices[-1],
        min(conv_ids),
        *sums,
        list(itertools.chain.from_iterable(top_nodes)),
    )


def _prefix_ids(key: bytes) -> list[bytes]:
    """Hash each turn-aligned prefix of `key`, starting with the empty prefix. The digests match `_digest_expr`."""
    hasher = hashlib.sha256()
    ids = [hasher.digest()[:ID_BYTES]]
    for start in range(0, len(key), ID_BYTES):
        hasher.update(key[start : start + ID_BYTES])
        ids.append(hasher.digest()[:ID_BYTES])
    return ids


def _hash_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_digest_batch(hashers: dict) -> pa.RecordBatch:
        hex_digests = [hasher.hexdigest() for hasher in hashers.values()]
        return pa.record_batch(
            {
                "node_id": pa.array(list(hashers), pa.binary()),
                "ends_sha256": hex_digests,
            }
        )

    hashers = {}
    for batch in batches:
        for node_id, ids in zip(
            batch["node_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            if node_id in hashers:
                hashers[node_id].update(b"," + ids)
            else:
                hashers[node_id] = hashlib.sha256(ids)
        if len(hashers) > 1:
            pending_entry = hashers.popitem()
            yield to_digest_batch(hashers)
            hashers = dict([pending_entry])
    if hashers:
        yield to_digest_batch(hashers)
