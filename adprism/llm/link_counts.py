"""Compute the exact number of Jaccard links per document without enumerating pairs.

Links only occur within a near-duplicate group, and most need no pairwise comparison. The Hamming distance between
sparse parity sketches is a metric, so by the triangle inequality two texts are linked if each is within its half of
the distance threshold from the group's representative text. These texts form the group's core, whose links follow
from its row count. Only the remaining texts, the fringe, are compared with the other members, in bounded-size tiles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.batches import SLICE_BYTES, slices, sanitize_text
from adprism.llm.near_duplicates import (
    TILE_SHINGLES,
    near_duplicate_groups,
    text_digest,
    tile_count,
)
from adprism.llm.parity import Similarity
from adprism.operators.keys import salted_join
from adprism.workspace import materialize, materialize_as_parquet


def jaccard_link_counts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the `near_duplicate_groups` of `docs` (doc_id, text) with `n_links`, the number of other linked rows.

    The count includes every copy of a linked text and every other copy of the row's own text, regardless of id.
    Texts that are null or contain no words have no links. Other columns are ignored.
    """
    doc_groups = materialize_as_parquet(
        near_duplicate_groups(docs, similarity, tile_shingles)
    )
    members = _get_linked_texts(
        docs, doc_groups.filter("component_size > 1"), similarity
    )
    size_aggs = aliased_columns(
        core_rows="sum(if(core, copies, 0))",
        core_tiles=tile_count("core", tile_shingles),
        fringe_tiles=tile_count("NOT core", tile_shingles),
    )
    group_sizes = materialize(members.groupBy("typical_digest").agg(*size_aggs))
    members = salted_join(
        members,
        group_sizes,
        ["typical_digest"],
        "digest",
        table_rows=group_sizes.count(),
    )

    implied_links = members.select(
        "digest", *aliased_columns(links="if(core, core_rows, copies) - 1")
    )
    link_counts = (
        implied_links.union(_count_fringe_links(members, similarity))
        .groupBy("digest")
        .agg(*aliased_columns(n_links="sum(links)"))
    )
    return salted_join(doc_groups, link_counts, ["digest"], "doc_id").select(
        *doc_groups.columns, *aliased_columns(n_links="coalesce(n_links, 0)")
    )


def _get_linked_texts(
    docs: DataFrame, linked_rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each distinct `text` that has a link, with its number of `copies` and a `core` membership flag."""
    copy_counts = linked_rows.groupBy("digest", "typical_digest", "n_shingles").agg(
        *aliased_columns(copies="count(*)")
    )
    copy_counts = materialize(copy_counts)
    keyed_docs = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        sanitize_text("text").alias("text"),
    )
    texts = salted_join(
        keyed_docs,
        copy_counts,
        ["digest"],
        "doc_id",
        "inner",
        table_rows=copy_counts.count(),
    )
    texts = materialize_as_parquet(texts.drop("doc_id").distinct())

    @F.arrow_udf("boolean")
    def is_in_core(text: pa.Array, representative: pa.Array) -> pa.Array:
        row_slices = slices(
            pc.binary_length(text).to_numpy()
            + pc.binary_length(representative).to_numpy(),
            SLICE_BYTES,
        )
        return pa.array(
            np.concatenate(
                [
                    similarity.within_half(text[rows], representative[rows])
                    for rows in row_slices
                ]
            )
        )

    representatives = texts.filter("digest = typical_digest").select(
        "typical_digest", *aliased_columns(typical="text")
    )
    paired = salted_join(texts, representatives, ["typical_digest"], "digest")
    return materialize_as_parquet(
        paired.withColumn("core", is_in_core("text", "typical")).drop("typical")
    )


def _count_fringe_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return partial counts (digest, links) by comparing each fringe tile with itself and its group's other tiles."""
    tile_expr = "if(core, fringe_tiles + pmod(hash(digest), core_tiles), pmod(hash(digest), fringe_tiles))"
    tile_pairs = (
        members.filter("fringe_tiles > 0")
        .withColumn("tile", F.expr(tile_expr))
        .withColumn(
            "met",
            F.expr("explode(sequence(0, fringe_tiles + if(core, 0, core_tiles) - 1))"),
        )
        .select(
            "*",
            *aliased_columns(first="least(tile, met)", second="greatest(tile, met)")
        )
        .select("typical_digest", "first", "second", "tile", "digest", "copies", "text")
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        adjacency = similarity.link_matrix(tile_pair["text"].combine_chunks())
        if tile_pair["first"][0] != tile_pair["second"][0]:
            tile_ids = tile_pair["tile"].to_numpy()
            adjacency &= tile_ids[:, None] != tile_ids
        return pa.table(
            {
                "digest": tile_pair["digest"],
                "links": adjacency @ tile_pair["copies"].to_numpy(),
            }
        )

    return tile_pairs.groupBy("typical_digest", "first", "second").applyInArrow(
        count_links, "digest binary, links long"
    )
