"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Identical texts are deduplicated.
2. The blocks of all parity sketches are counted, and each text selects its rarest ones as blocking keys (see `parity`).
   Matching texts always share a selected block. Most texts select only unique blocks and need no further work.
3. Each remaining text is compared with its leader, the most typical text that it shares a block with. This connects
   a group of near duplicates of any size in linear time.
4. For blocks whose texts still span multiple components, the pairs that could merge two components are compared.

Comparisons run on tiles of bounded size and return only edges that merge components, so pairs are never materialized.
Shingles are compared by 64-bit hash and whole texts by 128 bits of SHA-256.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import columns, aliased_columns
from adprism.llm.batches import to_list_array, sanitize_text
from adprism.llm.components import connected_components
from adprism.llm.key_counts import MAX_BROADCAST_BYTES, count_keys, total_text_bytes
from adprism.llm.parity import BAND_MASK, Blocks, Similarity
from adprism.operators.keys import MAX_BROADCAST_ROWS, salted_join
from adprism.workspace import materialize, materialize_as_parquet

TILE_SHINGLES = 500_000

# Fixed cost added to each text's shingle count when sizing tiles. This bounds the number of pairs per tile.
_OVERHEAD_PER_TEXT = 500
_LEVELS_PER_DOUBLING = 5


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per row of `docs` (doc_id, text), with its near-duplicate group.

    `n_shingles` is the size of the row's shingle set, `component_id` the minimum `doc_id` in its connected component,
    and `component_size` the component's row count. Both include the row itself. `digest` identifies the row's exact
    text, `component_digest` the text of the group's first row, and `typical_digest` the group's most typical text.

    Texts that are null or contain no words match nothing. Rows with duplicate or null IDs are treated like any other
    document, and a group with only null IDs has a null `component_id`. Other columns are ignored. Very long texts
    are compared without truncation, and empty input returns no rows.
    """
    hashed_docs = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        sanitize_text("text").alias("text"),
    )
    doc_digests = materialize(hashed_docs.select("doc_id", "digest"))
    copies = materialize(
        doc_digests.groupBy("digest").agg(
            *aliased_columns(first_id="min(doc_id)", copies="count(*)")
        )
    )
    texts = _sketch_texts(
        _deduplicate_texts(hashed_docs.drop("doc_id"), copies),
        similarity,
        max_broadcast_bytes,
    )

    candidates = texts.filter("text IS NOT NULL")
    verify = partial(
        _verify_candidates, candidates.select("node", "text"), similarity, tile_shingles
    )
    components = connected_components(
        verify(_build_leader_buckets(candidates), among_visitors=False)
    )
    cross_component_edges = verify(
        _build_cross_component_buckets(_with_component(candidates, components)),
        among_visitors=True,
    )
    components = connected_components(cross_component_edges.union(components))

    text_components = materialize(
        _with_component(texts.drop("blocks", "text"), components).join(copies, "digest")
    )
    group_aggregates = aliased_columns(
        component_id="min(first_id)",
        component_size="sum(copies)",
        component_digest="min_by(digest, struct(first_id IS NULL, first_id, digest))",
        typical_digest="max_by(digest, struct(typicality, digest))",
    )
    groups = text_components.groupBy("component").agg(*group_aggregates)
    doc_groups = salted_join(
        doc_digests,
        salted_join(text_components, groups, ["component"], "node"),
        ["digest"],
        "doc_id",
    )
    component_columns = aliased_columns(
        component_id="if(n_shingles = 0, doc_id, component_id)",
        component_size="if(n_shingles = 0, 1, component_size)",
    )
    return doc_groups.select(
        "doc_id",
        "n_shingles",
        *component_columns,
        "digest",
        "component_digest",
        "typical_digest",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unmodified row with the minimum `doc_id` from each group found by `near_duplicate_groups`."""
    members = near_duplicate_groups(docs, similarity).filter("component_size > 1")
    keep_flags = members.groupBy("digest").agg(
        *aliased_columns(first_id="min(doc_id)", stays="any(digest = component_digest)")
    )
    keep_flags = materialize(keep_flags)
    hashed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest("text").alias("digest")
    )
    flagged_docs = salted_join(
        hashed_docs, keep_flags, ["digest"], "doc_id", table_rows=keep_flags.count()
    )
    representatives = flagged_docs.filter(
        "stays AND doc_id <=> first_id"
    ).dropDuplicates(["digest"])
    return flagged_docs.filter("stays IS NULL").union(representatives).select("row.*")


def text_digest(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def tile_count(condition: str, tile_shingles: int) -> str:
    """Return a SQL aggregate for the number of tiles needed by the texts matching `condition`, based on `n_shingles`."""
    return f"int(ceil(sum(if({condition}, n_shingles + {_OVERHEAD_PER_TEXT}, 0)) / {tile_shingles}))"


def _deduplicate_texts(hashed_texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Return one row per digest. If the duplicate digests are few enough to broadcast, only their texts are shuffled."""
    duplicate_digests = copies.filter("copies > 1").select("digest")
    if duplicate_digests.count() > MAX_BROADCAST_ROWS:
        return materialize_as_parquet(hashed_texts.distinct())
    duplicate_digests = F.broadcast(duplicate_digests)
    return hashed_texts.join(duplicate_digests, "digest", "anti").union(
        materialize_as_parquet(
            hashed_texts.join(duplicate_digests, "digest", "semi").distinct()
        )
    )


def _sketch_texts(
    texts: DataFrame, similarity: Similarity, max_broadcast_bytes: int
) -> DataFrame:
    """Sketch each text and assign it a `node` ID. Only texts that select shared blocks have `blocks` and keep `text`."""
    counts = count_keys(
        texts,
        total_text_bytes(texts),
        similarity.blocks,
        _summarise_shared_blocks,
        _read_shared_blocks,
    )
    output_schema = "digest binary, n_shingles long, typicality double, blocks array<long>, text string"
    sketches = counts.apply(
        texts, _select_candidate_blocks, output_schema, max_broadcast_bytes
    )
    # Break typicality ties, or tied texts would choose each other as leader and be compared twice.
    node_columns = columns(
        node="monotonically_increasing_id()",
        typicality="typicality + hash(digest) / 1e17",
    )
    return materialize_as_parquet(sketches.withColumns(node_columns))


def _summarise_shared_blocks(keys: np.ndarray, counts: np.ndarray) -> dict[str, object]:
    """Encode each block shared by multiple texts in five bytes: a key fingerprint and a log-quantized count.

    The join remains exact, as it only requires that a shared block is reported as shared, with the same count for every text.
    """
    fingerprints, first_indices = np.unique(
        _key_fingerprints(keys[counts > 1]), return_index=True
    )
    log_counts = np.rint(
        _LEVELS_PER_DOUBLING * np.log2(counts[counts > 1][first_indices])
    ).astype(np.uint8)
    return {"summary": fingerprints.tobytes() + log_counts.tobytes()}


def _read_shared_blocks(summary: bytes | memoryview, keys: np.ndarray) -> np.ndarray:
    shared_fingerprints = np.frombuffer(summary, np.uint32, len(summary) // 5)
    counts = np.zeros(len(keys), np.int64)
    if len(shared_fingerprints):
        fingerprints = _key_fingerprints(keys)
        log_counts = np.frombuffer(summary, np.uint8, offset=shared_fingerprints.nbytes)
        indices = np.minimum(
            np.searchsorted(shared_fingerprints, fingerprints),
            len(shared_fingerprints) - 1,
        )
        is_match = shared_fingerprints[indices] == fingerprints
        counts[is_match] = np.rint(
            2 ** (log_counts[indices[is_match]] / _LEVELS_PER_DOUBLING)
        )
    return counts


def _key_fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys >> BAND_MASK.bit_length()).astype(np.uint32)


def _select_candidate_blocks(
    batch: pa.RecordBatch, blocks: Blocks, counts: np.ndarray
) -> pa.RecordBatch:
    blocking_keys, offsets = blocks.offers(counts)
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "n_shingles": blocks.set_sizes,
            "typicality": blocks.typicality(counts),
            "blocks": to_list_array(blocking_keys.view(np.int64), offsets),
            "text": batch["text"].take(
                pa.array(np.arange(len(batch)), mask=np.diff(offsets) == 0)
            ),
        }
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_leader_buckets(candidates: DataFrame) -> DataFrame:
    """Bucket each text with its leader (`home`), the most typical text that shares one of its selected blocks."""
    node_blocks = candidates.select(
        "node", "n_shingles", "typicality", F.explode("blocks").alias("block")
    )
    leaders = node_blocks.groupBy("block").agg(
        *aliased_columns(home="max_by(node, typicality)", best="max(typicality)")
    )
    leader_pairs = salted_join(
        node_blocks.drop("typicality"), leaders, ["block"], "node", "inner"
    ).filter("home != node")
    assignments = leader_pairs.groupBy("node", "n_shingles").agg(
        *aliased_columns(home="max_by(home, best)")
    )
    members = assignments.selectExpr(
        "home", "stack(2, node, n_shingles, home, 0L) AS (node, n_shingles)"
    ).distinct()
    return members.withColumns(columns(band="0L", component="node"))


def _build_cross_component_buckets(candidates: DataFrame) -> DataFrame:
    """For each block that spans components, bucket its texts under the component (`home`) of its most typical text."""
    node_blocks = candidates.select(
        "node",
        "n_shingles",
        "typicality",
        "component",
        F.explode("blocks").alias("block"),
    )
    blocks = node_blocks.groupBy("block").agg(
        *aliased_columns(
            home="max_by(component, typicality)",
            mixed="min(component) < max(component)",
        )
    )
    spanning_blocks = materialize(blocks.filter("mixed").drop("mixed"))
    members = salted_join(
        node_blocks,
        spanning_blocks,
        ["block"],
        "node",
        "inner",
        table_rows=spanning_blocks.count(),
    )
    return members.select(
        "home",
        "node",
        "n_shingles",
        *aliased_columns(band=f"block & {BAND_MASK}"),
        "component",
    ).distinct()


def _verify_candidates(
    texts: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
    members: DataFrame,
    among_visitors: bool,
) -> DataFrame:
    """Return edges (node, other) that merge the components of matching members within each (home, band) bucket.

    Members of the `home` component and members of other components (visitors) are hash-partitioned into separate
    tiles, with visitor tiles numbered first. Each visitor tile is compared with every home tile and, if
    `among_visitors` is true, with every other visitor tile.
    """
    members = materialize(members)
    count_tiles = partial(tile_count, tile_shingles=tile_shingles)
    tile_counts = members.groupBy("home", "band").agg(
        *aliased_columns(
            visiting=count_tiles("component != home"),
            resident=count_tiles("component = home"),
        )
    )
    tile_expr = "if(component = home, visiting + pmod(hash(node), resident), pmod(hash(node), visiting))"
    target_tiles_expr = (
        f"sequence({0 if among_visitors else 'visiting'}, visiting + resident - 1)"
    )
    tile_pairs = (
        salted_join(members, tile_counts, ["home", "band"], "node")
        .join(texts, "node")
        .withColumn("tile", F.expr(tile_expr))
        .withColumn(
            "met",
            F.expr(
                f"explode(if(component = home, sequence(0, visiting - 1), {target_tiles_expr}))"
            ),
        )
        .filter("met != tile")
        .select(
            "home",
            "band",
            *aliased_columns(first="least(tile, met)", second="greatest(tile, met)"),
            "component",
            "text",
        )
    )

    def find_merge_edges(tile_pair: pa.Table) -> pa.Table:
        old_labels = tile_pair["component"].to_numpy()
        new_labels = similarity.merge_linked(
            tile_pair["text"].combine_chunks(), old_labels
        )
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "other": new_labels[old_labels != new_labels],
            }
        )

    return tile_pairs.groupBy("home", "band", "first", "second").applyInArrow(
        find_merge_edges, "node long, other long"
    )
