import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adprism.llm.link_counts import jaccard_link_counts
from adprism.llm.parity import Similarity
from adprism.operators import keys
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_near_threshold_texts,
    make_documents_df,
    generate_text,
)
from tests.support import collect_by_key, table


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 50), (3, 100)])
def test_link_matrix_matches_brute_force_and_each_core_is_a_clique(width, percent):
    similarity = Similarity(width, percent)
    texts = generate_near_threshold_texts(percent, (4, 40, 3000), copies=25) + ["", " "]
    adjacency = similarity.link_matrix(pa.array(texts))
    assert adjacency.sum(axis=1).tolist() == brute_force.count_similar_texts(
        texts, width, percent
    )
    for centre in texts[::5]:
        core_indices = np.flatnonzero(
            similarity.within_half(pa.array(texts), pa.array([centre] * len(texts)))
        )
        assert adjacency[np.ix_(core_indices, core_indices)].sum() == len(
            core_indices
        ) * (len(core_indices) - 1)


def test_counts_are_exact_for_core_non_core_and_duplicate_texts_with_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    base_words = generate_text(np.random.default_rng(0), 120).split()
    texts = [
        " ".join([*base_words[index % 40 :], f"edit{index}"]) for index in range(150)
    ]
    texts += [
        *generate_near_threshold_texts(4, (8, 60), copies=70),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:3] * 40,
    ]
    counts_df = jaccard_link_counts(
        make_documents_df(spark, texts), tile_shingles=10_000
    )
    assert collect_by_key(counts_df, "doc_id", "n_links") == dict(
        enumerate(brute_force.count_similar_texts(texts))
    )


def test_counts_each_duplicate_and_null_id_row_despite_column_name_collisions(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (None, "A b"), (2, None), (2, None)],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("digest", "copies", "core", "n_links")}
    )
    actual = (
        jaccard_link_counts(docs_df)
        .select("doc_id", "n_links")
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [(None, 2), (1, 2), (1, 2), (2, 0), (2, 0)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_link_counts(make_documents_df(spark, [])).count() == 0
