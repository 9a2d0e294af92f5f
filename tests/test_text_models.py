import math
import random
import re
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from adprism.functions.text import WHITESPACE_CHARACTERS
from adprism.models import sparse, svd
from adprism.models.convergence import NotConvergedError
from adprism.models.copy_features import TextEncoder
from adprism.models.sparse import project
from adprism.models.svd import truncated_svd
from adprism.models.tfidf import CHARACTER_NGRAMS, WORDS, Corpus, Vocabulary
from tests.support import get_executed_plan, table, to_pandas


def build_corpus(spark, texts):
    return Corpus.of(
        table(spark, "id int, text string", list(enumerate(texts))), "id", "text"
    )


def compute_weight_matrix(vocabulary, corpus):
    """Return the TF-IDF weights from `Vocabulary.weights` as a dense document-term matrix."""
    weights = to_pandas(vocabulary.weights(corpus)).pivot(
        index="id", columns="term", values="weight"
    )
    return (
        weights.reindex(columns=vocabulary.terms["term"].to_pylist())
        .fillna(0)
        .to_numpy()
    )


def vectors(df, column):
    return np.stack(to_pandas(df).sort_values("id")[column])


@pytest.fixture(scope="module")
def themed_texts():
    """Return eight synthetic topics and texts drawn from them round-robin, plus a final out-of-vocabulary text."""
    rng = random.Random(2)
    topics = [
        ["".join(rng.choices("aeiouklmnst", k=6)) for _ in range(12)] for _ in range(8)
    ]
    return topics, [" ".join(rng.choices(topics[n % 8], k=9)) for n in range(160)] + [
        "?"
    ]


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_lexicographically(spark):
    corpus = build_corpus(
        spark, ["zzz zzz bbb aaa once once once once", "ZZZ bbb aaa पूजा", "पूजा no"]
    )
    vocabulary = Vocabulary.fit(corpus, replace(WORDS, max_terms=2))
    assert vocabulary.terms.to_pydict() == {
        "term": ["aaa", "zzz"],
        "idf": pytest.approx([1 + np.log(4 / 3)] * 2),
    }


@pytest.mark.parametrize("rule", [CHARACTER_NGRAMS, WORDS])
def test_embedding_weights_match_dataframe_weights(spark, rule):
    corpus = build_corpus(
        spark,
        ["A bc\u00a0\n Déf🙏🙏g aaaaaa", "🙏", "पूजा  पूजा a", " ", "", None] * 3
        + ["unknown"],
    )
    vocabulary = Vocabulary.fit(corpus, rule)
    identity_embedding = vocabulary.embedding(
        "text", partial(project, vectors=np.eye(len(vocabulary)))
    )
    block_weights = vectors(
        corpus.frame.withColumn("weights", identity_embedding), "weights"
    )
    np.testing.assert_allclose(block_weights, compute_weight_matrix(vocabulary, corpus))


def test_weights_match_reference_tfidf_without_aggregate_or_sort(spark, themed_texts):
    texts = [
        *["A bc\u00a0\n Déf🙏🙏g aaaaaa", "🙏", "पूजा  पूजा a\0b", " ", "", None] * 3,
        *themed_texts[1],
    ]
    padded = [[f" {word} " for word in (text or "").lower().split()] for text in texts]
    counts = [
        Counter(
            w[i : i + n]
            for w in words
            for n in (3, 4, 5)
            for i in range(len(w) - n + 1)
        )
        for words in padded
    ]
    doc_freq = Counter(term for term_counts in counts for term in term_counts)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + n))
        for term, n in doc_freq.items()
        if n >= 3
    }
    expected = {}
    for doc_id, term_counts in enumerate(counts):
        tfidf = {
            term: (1 + math.log(tf)) * idf[term]
            for term, tf in term_counts.items()
            if term in idf
        }
        norm = math.hypot(*tfidf.values())
        expected |= {
            (doc_id, term): weight / norm for term, weight in tfidf.items()
        } or {(doc_id, ""): 0}

    corpus = build_corpus(spark, texts)
    weights = Vocabulary.fit(corpus, CHARACTER_NGRAMS).weights(corpus)
    rows = weights.collect()
    assert len(rows) == len(expected)
    assert {(row.id, row.term): row.weight for row in rows} == pytest.approx(
        expected, rel=1e-12
    )
    assert not re.search("Aggregate|Sort|Window", get_executed_plan(weights))


def test_batched_projection_exactly_matches_per_vector_projection(monkeypatch):
    rng = np.random.default_rng(0)
    dense = (
        rng.random((40, 300))
        * (rng.random((40, 300)) < 0.5)
        * (np.arange(40) % 13 > 0)[:, None]
    )
    (rows, columns), directions = np.nonzero(dense), rng.normal(size=(60, 300))
    block = {
        "shape": np.array(dense.shape),
        "rows": rows,
        "columns": columns,
        "values": dense[rows, columns],
    }
    per_vector = np.vstack(
        [project(block, direction[None]) for direction in directions]
    )
    monkeypatch.delattr("adprism.models.sparse._multiply")
    assert np.array_equal(project(block, directions), per_vector)
    np.testing.assert_allclose(per_vector, directions @ dense.T, atol=1e-12)


def test_components_approximate_exact_svd(spark, themed_texts, folder):
    corpus = build_corpus(spark, themed_texts[1])
    encoder = TextEncoder.fit(corpus, max_components=30)
    weights = compute_weight_matrix(encoder.vocabulary, corpus)
    components = encoder.components
    embeddings = vectors(encoder.transform(corpus), "components")
    energies = np.square(embeddings).sum(axis=0)

    np.testing.assert_allclose(components @ components.T, np.eye(30), atol=1e-9)
    np.testing.assert_allclose(embeddings, weights @ components.T, atol=1e-12)
    assert (
        energies.sum()
        >= 0.98 * np.square(np.linalg.svd(weights, compute_uv=False)[:30]).sum()
    )
    assert (np.diff(energies) <= 1e-12).all()
    assert not embeddings[-1].any()

    encoder.save(spark, folder)
    assert np.array_equal(
        vectors(TextEncoder.load(spark, folder).transform(corpus), "components"),
        embeddings,
    )


def test_svd_converges_on_flat_spectrum_and_raises_with_too_few_iterations(spark):
    rng = random.Random(0)
    corpus = build_corpus(
        spark,
        [" ".join(f"w{rng.randrange(900):03}" for _ in range(6)) for _ in range(900)],
    )
    vocabulary = Vocabulary.fit(corpus, WORDS)
    weights = compute_weight_matrix(vocabulary, corpus)
    with vocabulary.training_rows(corpus, 1000) as rows:
        components = truncated_svd(rows, len(vocabulary), 20, seed=0)
        with pytest.raises(NotConvergedError, match="in 2 iterations"):
            truncated_svd(rows, len(vocabulary), 20, seed=0, max_passes=2)
    optimal_energy = np.square(np.linalg.svd(weights, compute_uv=False)[:20]).sum()
    assert np.square(weights @ components.T).sum() >= 0.97 * optimal_energy


def test_components_beyond_matrix_rank_are_zero(spark):
    encoder = TextEncoder.fit(
        build_corpus(spark, ["lamp of light", "LAMP of light", "sacred river"] * 3)
    )
    np.testing.assert_allclose(
        np.linalg.norm(encoder.components, axis=1), [1, 1] + [0] * 6, atol=1e-9
    )


@pytest.mark.parametrize(
    "texts",
    [[" lamp दीप lamp a ", None, " ", " 🙏\0 lamps lamp दीप "], [None, " "], [None]],
)
def test_ngrams_are_extracted_once_per_distinct_word(texts, monkeypatch):
    seen_words = []
    original = sparse._runs_within_words
    monkeypatch.setattr(
        sparse,
        "_runs_within_words",
        lambda words: seen_words.extend(words.to_pylist()) or original(words),
    )
    rows, term_ids, terms = sparse.find_ngrams(pa.array(texts, pa.string()))
    assert len(seen_words) == len(set(seen_words)) and len(terms) == len(terms.unique())
    assert Counter(
        zip(rows.tolist(), terms.take(term_ids).to_pylist(), strict=True)
    ) == Counter(
        (row, f" {word} "[start : start + size])
        for row, text in enumerate(texts)
        for word in (text or "").split()
        for size in (3, 4, 5)
        for start in range(len(word) + 3 - size)
    )


def test_components_are_sent_to_executors_in_term_major_order(spark, monkeypatch):
    projections, original = [], Vocabulary.embedding
    monkeypatch.setattr(
        Vocabulary,
        "embedding",
        lambda *args: projections.append(args[-1]) or original(*args),
    )
    vocabulary = Vocabulary(
        CHARACTER_NGRAMS, pa.table({"term": [" a ", " b "], "idf": [1.0, 1.0]})
    )
    encoded_df = TextEncoder(vocabulary, np.arange(80.0).reshape(40, 2)).transform(
        build_corpus(spark, ["b"])
    )
    assert encoded_df.first().components == list(range(1, 80, 2))
    assert projections[0].keywords["vectors"].T.flags.c_contiguous


def test_tokenizer_splits_on_all_whitespace_without_regex(spark):
    texts = [f"{space}A{space}{space}b\u200b{space}" for space in WHITESPACE_CHARACTERS]
    corpus = build_corpus(spark, texts)
    weights = Vocabulary.fit(corpus, CHARACTER_NGRAMS).weights(corpus)
    terms = [" a ", " b\u200b", "b\u200b ", " b\u200b "]
    assert Counter(row.term for row in weights.collect()) == dict.fromkeys(
        terms, len(texts)
    )
    assert "regexp" not in get_executed_plan(weights)


def test_tiled_gram_product_uses_only_nonzero_columns_of_each_tile(monkeypatch):
    monkeypatch.setattr(sparse, "_TILE_CELLS", 4 * 300)
    rng = np.random.default_rng(0)
    weights = rng.random((14, 300)) * (rng.random((14, 300)) < 0.03)
    weights[4:8] = 0
    batch = pa.record_batch(
        {
            "terms": list(map(np.flatnonzero, weights)),
            "weights": [row[row > 0] for row in weights],
        }
    )
    widths = [
        tile.shape[1] for _, _, tile in sparse.dense_tiles(sparse.to_block(batch, 300))
    ]
    assert widths == [
        weights[start : start + 4].any(axis=0).sum() for start in range(0, 14, 4)
    ]
    basis = rng.normal(size=(5, 300)).astype(np.float32)
    np.testing.assert_allclose(
        *svd._multiply_by_gram(batch, basis), basis @ weights.T @ weights, atol=1e-5
    )


@pytest.mark.parametrize(
    ("size", "n_tasks"), [(0, 1), (700, 3), (100_000, 8), (255_000, 16)]
)
def test_partition_count_above_core_count_is_a_multiple_of_cores(spark, size, n_tasks):
    texts_df = table(spark, "id int, text string", [(0, "a")])
    assert (
        Corpus.of(texts_df, "id", "text", size).frame.rdd.getNumPartitions() == n_tasks
    )
