import itertools
import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adprism.llm import neighbours, queries
from adprism.llm.hilbert import hilbert_keys
from adprism.llm.neighbours import SearchSettings, nearest_neighbours
from adprism.llm.sql import EXACT_TOP_K
from adprism.llm.top_k import top_k_inner_products
from tests.llm import brute_force
from tests.llm.support import make_embeddings_df, collect_sorted, run_duckdb_query
from tests.support import to_pandas

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (2, [3.0, 3.0]),
    (3, [0.0, 0.0]),
    (4, []),
    (5, [-1.0, 0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
    (None, [1.0, 0.0]),
]


def recall(hits, ids, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    for query_id, _, vec_id, score in hits:
        assert score == pytest.approx(
            unit_vectors[index_by_id[query_id]] @ unit_vectors[index_by_id[vec_id]],
            abs=1e-14,
        )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    ground_truth = brute_force.exact_top_k(ids, unit_vectors, query_ids, 5)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in ground_truth]
    return len({hit[::2] for hit in hits} & {hit[::2] for hit in ground_truth}) / len(
        ground_truth
    )


@pytest.mark.parametrize("spread", [0.004, 1.0, 3e5])
def test_top_k_is_exact_across_blocks_with_ties_or_large_scores(spark, spread):
    ids = np.arange(300) * 7 % 300
    vectors = np.random.default_rng(0).normal(size=(300, 6)) * spread
    vectors[:100] = vectors[0]
    df = make_embeddings_df(
        spark, list(zip(ids.tolist(), vectors.tolist(), strict=True))
    )
    result_df = top_k_inner_products(df, df.where("vec_id % 3 = 0"), 5, block_rows=70)
    expected = brute_force.exact_top_k(
        ids, np.floor(256 * vectors).astype(np.int64), range(0, 300, 3), 5
    )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (
            top_k_inner_products,
            [(1, 1, 2, 131072), (1, 2, 3, 0), (1, 3, 4, 0), (1, 4, 5, -65536)],
        ),
        (nearest_neighbours, [(1, 1, 2, 1.0), (1, 2, 5, -1.0)]),
    ],
)
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, search, expected):
    df = make_embeddings_df(spark, EDGE_CASE_VECTORS).withColumns(
        {name: F.lit("clash") for name in ("score", "floor", "copy")}
    )
    assert (
        collect_sorted(
            search(df, df.where("vec_id IS NULL OR vec_id = 1 OR vec_id > 5"), 5)
        )
        == expected
    )


@pytest.mark.parametrize("search", [top_k_inner_products, nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, search, rows):
    df = make_embeddings_df(spark, rows)
    assert search(df, df, 5).collect() == []


def test_raises_on_score_overflow(spark):
    df = make_embeddings_df(spark, [(1, [1e30]), (2, [1.0])])
    with pytest.raises(ValueError, match="too large"):
        top_k_inner_products(df, df, 1)


@pytest.mark.parametrize("size", [5e6, 5e12])
def test_accepts_large_vector_when_only_self_score_would_overflow(spark, size):
    df = make_embeddings_df(spark, [(0, [size, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])])
    result_df = top_k_inner_products(df, df.where("vec_id = 0"), 5)
    assert collect_sorted(result_df) == [(0, 1, 1, int(size) * 65536), (0, 2, 2, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_queries_and_hot_pages_do_not_skew_tasks(spark, monkeypatch):
    rng = np.random.default_rng(0)
    task_counts = []
    search_pages = neighbours._search_pages
    vectors = rng.normal(size=(1200, 8))
    vectors[600:] = vectors[600]
    unindexed_vectors = vectors[0] + 1e-6 * rng.normal(size=(600, 8))
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries_df = df.where("vec_id >= 600").union(
        make_embeddings_df(
            spark, list(enumerate(unindexed_vectors.tolist(), start=2000))
        )
    )

    def spy_search_pages(page_queries_df, *args):
        task_counts.extend(
            page_queries_df.groupBy(*neighbours._TASK_KEYS).count().collect()
        )
        return search_pages(page_queries_df, *args)

    monkeypatch.setattr(neighbours, "_search_pages", spy_search_pages)
    monkeypatch.setattr("adprism.operators.keys.MAX_BROADCAST_ROWS", 0)
    hits = collect_sorted(
        nearest_neighbours(
            df, queries_df, 2, SearchSettings(curves=2, readers_per_task=50)
        )
    )
    assert max(row["count"] for row in task_counts) < 80
    assert [hit[2] for hit in hits[:1200]] == [601, 602, 600, 602] + [600, 601] * 598
    assert [hit[2] for hit in hits[1200::2]] == [0] * 600


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_use_narrow_windows_and_duplicates_return_lowest_ids(
    spark, as_if_large, caplog
):
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    vectors = (
        3
        + rng.normal(size=(200, 32)).repeat(30, axis=0)
        + 0.2 * rng.normal(size=(6000, 32))
    )
    vectors[4000:] = vectors[4000]
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    with caplog.at_level(logging.INFO, "adprism.llm.neighbours"):
        settings = SearchSettings(curves=6, probes=60)
        hits = collect_sorted(
            nearest_neighbours(df, df.where("vec_id % 10 = 0"), 5, settings)
        )

    assert (
        recall([hit for hit in hits if hit[0] < 4000], ids, vectors, range(0, 4000, 10))
        >= 0.9
    )
    assert [hit[2] for hit in hits if hit[0] == 5990] == [4000, 4001, 4002, 4003, 4004]
    assert caplog.records[-1].args[0] <= 30


@pytest.mark.parametrize("jitter", [1e-2, 1e-3, 1e-5])
def test_finds_neighbours_within_large_near_duplicate_cluster(spark, jitter, caplog):
    rng = np.random.default_rng(0)
    ids = np.arange(4500)
    vectors = rng.normal(size=(4500, 64))
    vectors[3000:] = vectors[3000] + jitter * rng.normal(size=(1500, 64))
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    with caplog.at_level(logging.INFO, "adprism.llm.neighbours"):
        hits = collect_sorted(nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5))

    cluster_recall = recall(
        [hit for hit in hits if hit[0] >= 3000], ids, vectors, range(3000, 4500, 50)
    )
    overall_recall = recall(hits, ids, vectors, range(0, 4500, 50))
    assert min(cluster_recall, overall_recall) >= 0.9
    _, n_recalled, n_expected = caplog.records[-1].args
    assert n_recalled / n_expected == overall_recall


def test_result_is_independent_of_rerank_factor(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(240)
    vectors = rng.normal(size=(3, 16)).repeat(80, axis=0) + 1e-3 * rng.normal(
        size=(240, 16)
    )
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    low_factor_hits, high_factor_hits = (
        collect_sorted(
            nearest_neighbours(
                df, df, 5, SearchSettings(curves=2, rerank_factor=factor)
            )
        )
        for factor in (1, 100)
    )
    assert (
        low_factor_hits == high_factor_hits
        and recall(low_factor_hits, ids, vectors, ids) == 1
    )


def test_approximate_query_reaches_90_percent_recall(spark, sample_dir):
    embeddings_pdf = to_pandas(queries.read_table(spark, sample_dir, "embeddings"))
    ids = embeddings_pdf.vec_id.to_numpy()
    hits = collect_sorted(queries.approximate_neighbours(spark, sample_dir))
    assert (
        recall(
            hits,
            ids,
            np.stack(embeddings_pdf.embedding).astype(float),
            ids[ids % 50 == 0],
        )
        >= 0.9
    )


def test_exact_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted(queries.exact_top_k(spark, sample_dir)) == run_duckdb_query(
        EXACT_TOP_K, sample_dir, "embeddings"
    )
