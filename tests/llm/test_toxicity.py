"""Tests for the toxicity classifier. The insults in these tests are made-up words."""

import math
import os
import re
import string
import tracemalloc
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adprism.llm import queries
from adprism.llm.batches import sizes_to_offsets
from adprism.llm.block_max import BlockMaxIndex, SparseRows
from adprism.llm.example_index import TermScaling
from adprism.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_python_operators,
)
from tests.support import collect_by_key, table, to_pandas

LABELS_SCHEMA = "doc_id long, toxic int"


class ReferenceModel:
    """Pure-Python reference k-NN classifier for equally weighted examples, given as {doc_id: (text, toxic)}."""

    def __init__(self, examples, scaling):
        self.labels = {doc_id: toxic for doc_id, (_, toxic) in examples.items()}
        self.scaling = scaling
        self.holders = defaultdict(set)
        for doc_id, (text, _) in examples.items():
            for form in {
                form for word in self.words(text) for form in self.forms(word)
            }:
                self.holders[form].add(doc_id)
        self.weights = {}
        self.vectors = {
            doc_id: self.vector(text) for doc_id, (text, _) in examples.items()
        }

    @staticmethod
    def words(text):
        tokens = re.split(
            f"[ \t-\r{re.escape(string.punctuation)}]", (text or "").lower()
        )
        return Counter(
            filter(
                None,
                (
                    "".join(c for c in token if unicodedata.category(c)[0] in "LMN")
                    for token in tokens
                ),
            )
        )

    @staticmethod
    def forms(word):
        return [(word, None), *((word[:length], length) for length in range(3, 9))]

    def weight(self, word):
        n_docs = len(self.labels)
        doc_freq = len(self.holders[word, None])
        scaling = self.scaling
        base_rate = (sum(self.labels.values()) + 1) / (n_docs + 2)
        log_ratios = [
            math.log((1 - scaling.toxic_share) / (1 - base_rate)),
            math.log(scaling.toxic_share / base_rate),
        ]
        log_likelihood_ratio = max(
            sum(log_ratios[self.labels[doc_id]] for doc_id in self.holders[form])
            for form in self.forms(word)
        )
        posterior = (
            1 / (1 + math.exp(min(-log_likelihood_ratio, 600)) / scaling.prior_odds)
            if doc_freq
            else 0
        )
        scale = posterior * scaling.boost + (1 - posterior) / math.sqrt(
            1 + doc_freq / scaling.harmless_at
        )
        return (1 + math.log((1 + n_docs) / (1 + doc_freq))) * scale

    def vector(self, text):
        counts = self.words(text)
        self.weights.update(
            {word: self.weight(word) for word in counts if word not in self.weights}
        )
        weights = {
            word: (1 + math.log(count)) * self.weights[word]
            for word, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    def nearest(self, text, without=None):
        query = self.vector(text)
        cosines = {
            doc_id: sum(query[w] * row[w] for w in query.keys() & row.keys())
            for doc_id, row in self.vectors.items()
        }
        ranked = sorted(
            (-round(cosine, 10), doc_id)
            for doc_id, cosine in cosines.items()
            if cosine and doc_id != without
        )
        return {doc_id: cosines[doc_id] for _, doc_id in ranked[:15]}

    def vote(self, neighbours):
        weights = {
            doc_id: cosine / (1.05 - cosine) for doc_id, cosine in neighbours.items()
        }
        return sum(
            weight * self.labels[doc_id] for doc_id, weight in weights.items()
        ) / (sum(weights.values()) + 0.1 / 0.95)


def isotonic_curve(votes, targets):
    """Fit an isotonic regression by pooling adjacent violators until the mean targets are non-decreasing."""
    groups = [votes == vote for vote in np.unique(votes)]
    while len(
        violations := np.flatnonzero(
            np.diff([targets[group].mean() for group in groups]) < -1e-12
        )
    ):
        groups[violations[-1]] |= groups.pop(violations[-1] + 1)
    return [[values[group].mean() for group in groups] for values in (votes, targets)]


def sparse(dense):
    rows, columns = np.nonzero(dense)
    return SparseRows(
        columns, dense[rows, columns], sizes_to_offsets(np.count_nonzero(dense, axis=1))
    )


def score(spark, model, texts):
    results = collect_by_key(
        make_documents_df(spark, texts).withColumn("found", model.score("text")),
        "doc_id",
        "found",
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def fit(spark, texts, labels, **settings):
    labels_df = table(spark, LABELS_SCHEMA, list(enumerate(labels)))
    return fit_toxicity_model(
        make_documents_df(spark, texts), labels_df, ToxicitySettings(**settings)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (texts, labels). The first 40 texts are toxic, as are the last 100 (near duplicates of the first text)."""
    rng = np.random.default_rng(0)
    texts = [generate_text(rng, size) for size in rng.integers(40, 200, 300)]
    for i in range(40):
        insults = [
            "snarg",
            f"zork{generate_text(rng, 1)}",
            f"zork{generate_text(rng, 1)}",
        ]
        texts[i] += " " + " ".join(insults[i % 2 :])
    texts += [f"{texts[0]} bystander {generate_text(rng, 1)}" for _ in range(100)]
    return texts, [int(not 40 <= i < 300) for i in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, labels = corpus
    rows = [*enumerate(labels), (0, 0), (50, None), (None, 1), (9999, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, texts).withColumn("toxic", F.lit("clash")),
        table(spark, LABELS_SCHEMA, rows),
    )


def test_index_returns_exact_top_k_and_prunes_most_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    term_probs = np.minimum(8 / np.arange(1, 2001), 0.9)
    vectors = (
        rng.integers(1, 4, (3200, 2000))
        * (rng.random((3200, 2000)) < term_probs)
        / term_probs**0.7
    )
    vectors[1:900:3], vectors[3000:3020] = vectors[:900:3], vectors[:20]
    vectors[3190:, 10:] = 0
    doc_vectors, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [3000]
    )
    index = BlockMaxIndex(sparse(doc_vectors.T), len(doc_vectors))
    fully_scored = []
    original_complete = index._complete
    monkeypatch.setattr(
        index,
        "_complete",
        lambda *args: fully_scored.extend(args[-1]) or original_complete(*args),
    )

    actual = index.search(sparse(query_vectors), 6)
    exact_scores = query_vectors @ doc_vectors.T
    top_k = np.argsort(-exact_scores.round(10), axis=1, kind="stable")[:, :6]
    assert actual.columns.tolist() == top_k.ravel().tolist()
    np.testing.assert_allclose(
        actual.weights,
        np.take_along_axis(exact_scores, top_k, axis=1).ravel(),
        atol=1e-12,
    )
    assert len(fully_scored) < 0.05 * exact_scores.size


@pytest.mark.parametrize(
    "scaling", [TermScaling(), TermScaling(boost=1, harmless_at=math.inf)]
)
def test_evidence_votes_and_scores_match_reference_model(
    spark, sample_dir, monkeypatch, scaling
):
    monkeypatch.setattr(
        "adprism.llm.toxicity._group_sizes", lambda sketches: np.ones(len(sketches))
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    labelled = to_pandas(
        docs_df.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    ).drop_duplicates("text")
    examples = {row.doc_id: (row.text, row.toxic) for row in labelled.itertuples()}
    reference = ReferenceModel(examples, scaling)
    texts = [*to_pandas(docs_df).text[::3], *EDGE_CASE_TEXTS[:7]]
    labels_df = table(spark, LABELS_SCHEMA, list(reference.labels.items()))
    model = fit_toxicity_model(docs_df, labels_df, ToxicitySettings(scaling=scaling))

    votes = np.array(
        [
            reference.vote(reference.nearest(text, without=doc_id))
            for doc_id, (text, _) in examples.items()
        ]
    )
    n_toxic = labelled.toxic.sum()
    n_clean = (1 - labelled.toxic).sum()
    curve = isotonic_curve(
        votes,
        np.where(labelled.toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)),
    )
    for text, result in zip(texts, score(spark, model, texts), strict=True):
        neighbours = reference.nearest(text)
        assert [neighbour.doc_id for neighbour in result.evidence] == list(neighbours)
        assert [neighbour.cosine for neighbour in result.evidence] == pytest.approx(
            list(neighbours.values()), abs=1e-11
        )
        vote = reference.vote(neighbours)
        assert (result.vote, result.score) == pytest.approx(
            (vote, np.interp(vote, *curve)), abs=1e-7
        )


def test_near_duplicates_all_vote_without_inflating_term_weights(spark, model, corpus):
    assert (
        len(model.voters.doc_id) == len(set(corpus[0]))
        and model.voters.examples.sum() == 400
    )
    clean_text = generate_text(np.random.default_rng(2), 60)
    benign_result, insult_result = score(
        spark, model, [f"{clean_text} bystander", f"{clean_text} snarg"]
    )
    assert benign_result.score < 0.1 and insult_result.score > 0.9


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    # Synthetic data: 400 random-letter insults, each with six stems and appearing in eight texts.
    insults = [
        "".join(letters)
        for letters in rng.choice(list(string.ascii_lowercase), (400, 12))
    ]
    toxic_texts = [
        " ".join(words)
        for _ in range(8)
        for words in rng.permutation(insults).reshape(-1, 20)
    ]
    model = fit(
        spark,
        toxic_texts + [generate_text(rng, 20) for _ in range(1500)],
        [1] * len(toxic_texts) + [0] * 1500,
    )
    assert sum(result.score > 0.9 for result in score(spark, model, insults)) == len(
        insults
    )


def test_worker_loads_index_without_copying(spark):
    rng = np.random.default_rng(3)
    texts = [generate_text(rng, 1000) for _ in range(600)]
    index = fit(spark, texts, [0, 1] * 300).index

    def measure_peak_load_bytes(_):
        tracemalloc.start()
        try:
            with open(index._path, "rb") as broadcast_file:
                index.load(broadcast_file)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Ignore the first load, since it may also import modules on the worker.
    _, peak_bytes = (
        spark.sparkContext.parallelize(range(2), 1)
        .map(measure_peak_load_bytes)
        .collect()
    )
    assert peak_bytes < 2 * sum(len(set(text.split())) for text in texts)


def test_detects_unseen_and_trailing_insults_without_flagging_edge_cases(spark, model):
    clean_text = generate_text(np.random.default_rng(1), 40_000)
    results = score(
        spark,
        model,
        [
            "ka lo, «ZORKISH» snarg!",
            clean_text + " snarg zorky" * 400,
            clean_text * 20,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert min(result.score for result in results[:2]) > 0.9
    assert all(0 < result.score < 0.05 for result in results[2:])
    assert [result.evidence for result in results[3:6]] == [[]] * 3


def test_ties_break_by_doc_id_and_duplicates_count_as_one_neighbour(spark):
    model = fit(
        spark,
        ["ka lo", "lo ka", "ka lo", "LO, KA", None],
        [1, 0, 0, 1, 1],
        neighbours=2,
        doubt_cosine=0,
    )
    (result,) = score(spark, model, ["ka lo"])
    assert ([tuple(neighbour) for neighbour in result.evidence], result.vote) == (
        [(0, 1.0, 2, 1), (1, 1.0, 1, 0)],
        0.25,
    )


def test_max_example_bytes_limits_examples_without_truncation(spark):
    texts = [f"word{i:02}" * 10 for i in range(50)] + ["giant " * 1000]
    assert len(fit(spark, texts, [0] * 51, max_example_bytes=630).voters.doc_id) == 10


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    rows = [
        (None, "ka lo", "mine"),
        (1, None, "mine"),
        (1, None, "mine"),
        (2, "ka lo mi snarg zorka", "mine"),
    ]
    assert (
        drop_toxic(
            table(spark, "doc_id long, text string, score string", rows), model
        ).collect()
        == rows[:3]
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([0, 0, 0], 0.25)])
def test_scores_fall_back_to_prior_without_toxic_examples(spark, labels, expected):
    model = fit(spark, ["ka", "lo", "mi"] if labels else [], labels, max_examples=2)
    assert [
        result.score for result in score(spark, model, ["snarg", None])
    ] == pytest.approx([expected] * 2, abs=0.01)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out = to_pandas(
        scores_df.drop("evidence").join(labels_df, "doc_id").where("held_out")
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.9
        and held_out.predicted[held_out.toxic == 0].mean() < 0.01
    )
    for _, group in held_out.groupby("predicted"):
        assert group.score.mean() == pytest.approx(group.toxic.mean(), abs=0.03)
    assert (
        held_out.predicted == (held_out.score >= 0.7)
    ).all() and count_python_operators(scores_df) == 1
