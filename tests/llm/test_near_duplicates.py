import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adprism.llm import near_duplicates, queries
from adprism.llm.components import connected_components
from adprism.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from adprism.llm.parity import Similarity
from adprism.llm.sql import NEAR_DUPLICATES
from adprism.operators import keys
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_near_threshold_texts,
    make_documents_df,
    generate_text,
    collect_sorted,
    run_duckdb_query,
)
from tests.support import collect_by_key, table


def assert_groups_are_exact(groups_df, texts):
    expected = brute_force.linked_groups(texts)
    group_sizes = Counter(expected)
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "component_size"
    ) == {
        doc_id: (
            len(brute_force.shingles(text)),
            expected[doc_id],
            group_sizes[expected[doc_id]],
        )
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("width", "percent"), [(5, 75), (1, 75), (2, 20), (3, 90), (5, 100)]
)
def test_similar_texts_share_a_blocking_key_and_are_merged(width, percent):
    texts = generate_near_threshold_texts(
        percent, (3, 6, 8, 9, 12, 20, 36, 66, 130, 500), copies=20
    )
    similarity = Similarity(width, percent)
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    blocks = similarity.blocks(pa.array(texts))
    _, inverse, counts = np.unique(blocks.keys, return_inverse=True, return_counts=True)
    blocking_keys, offsets = blocks.offers(np.where(counts > 1, counts, 0)[inverse])
    key_sets = [set(doc_keys) for doc_keys in np.split(blocking_keys, offsets[1:-1])]

    for (a, a_keys), (b, b_keys) in itertools.combinations(
        zip(shingle_sets, key_sets, strict=True), 2
    ):
        assert a_keys & b_keys or not a or 100 * len(a & b) < percent * len(a | b)
    merged = similarity.merge_linked(pa.array(texts), np.arange(len(texts)))
    assert merged.tolist() == brute_force.linked_groups(texts, width, percent)


def test_shared_passage_alone_generates_no_candidates():
    rng = np.random.default_rng(0)
    passage = generate_text(rng, 100)
    blocks = Similarity().blocks(
        pa.array([f"{passage} {generate_text(rng, 150)}" for _ in range(200)])
    )
    _, inverse, counts = np.unique(blocks.keys, return_inverse=True, return_counts=True)
    assert len(blocks.offers(np.where(counts > 1, counts, 0)[inverse])[0]) == 0


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    actual = collect_by_key(
        connected_components(table(spark, "node long, other long", edges)),
        "node",
        "component",
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_groups_are_exact_for_edge_case_long_and_threshold_texts(spark):
    rng = np.random.default_rng(1)
    long_text = generate_text(rng, 60_000)
    words = [f"w{i}" for i in range(200)]
    # Sharing 75 of 100 shingles meets the similarity threshold; sharing 74 does not.
    boundary_texts = [
        " ".join(part) for part in (words[:104], words[:79], words[26:104])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        long_text[40_000:],
        long_text[:200_000],
        "É",
        "é",
    ]
    assert_groups_are_exact(
        near_duplicate_groups(make_documents_df(spark, texts)), texts
    )


def test_groups_are_exact_with_small_tiles_and_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    for module in (keys, near_duplicates):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_threshold_texts(
        2, (60,), copies=250
    ) + generate_near_threshold_texts(3, (8, 30, 130), copies=15)
    texts += texts[:1] * 150
    assert_groups_are_exact(
        near_duplicate_groups(make_documents_df(spark, texts), Similarity(), 20_000, 0),
        texts,
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    retained_rows = [
        (1, "A b"),
        (1, "other"),
        (None, "unnamed"),
        (5, "named"),
        (6, None),
        (6, None),
        (7, " "),
    ]
    duplicate_rows = [
        (1, "A b"),
        (2, "a B"),
        (3, "A b"),
        (None, "unnamed"),
        (None, "named"),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string",
        retained_rows + duplicate_rows + [(8, "x y"), (8, "X Y")],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("row", "digest", "stays", "component_id")}
    )
    actual = Counter(map(tuple, drop_near_duplicates(docs_df).collect()))
    assert actual - Counter((*row, *["mine"] * 4) for row in retained_rows) in [
        {(8, text, *["mine"] * 4): 1} for text in ("x y", "X Y")
    ]
    assert actual.total() == len(retained_rows) + 1


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted(
        queries.near_duplicates(spark, sample_dir)
    ) == run_duckdb_query(NEAR_DUPLICATES, sample_dir, "documents")
