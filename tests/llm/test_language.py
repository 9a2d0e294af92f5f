"""Tests for language identification, using two synthetic languages."""

import functools
import itertools
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adprism.llm import queries
from adprism.llm.crf import forward_backward
from adprism.llm.language import (
    LanguageModel,
    TrainingSample,
    _Tagger,
    fit_language_model,
    filter_by_language,
)
from adprism.llm.words import chain
from tests.llm.support import make_documents_df, generate_text, count_python_operators
from tests.support import collect_by_key, table, to_pandas

SYLLABLES = {"north": "kö sch ter un ba ach", "south": "ñi lo ra ción ba mi"}
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(0)
    rows = [
        (None, generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(40)
    ]
    return table(
        spark,
        LABELLED_DOCS_SCHEMA,
        [
            *rows,
            *rows[:1] * 50,
            (1, None, "none"),
            (2, "12 34", "digits"),
            (3, "ba", None),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def identify(spark, model, texts):
    predictions = collect_by_key(
        make_documents_df(spark, texts).withColumn("found", model.identify("text")),
        "doc_id",
        "found",
    )
    return [predictions[position] for position in range(len(texts))]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    potentials = rng.random((8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(np.unique(offsets)):
        word_indices = np.arange(start, stop)
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        path_weights = potentials[word_indices, paths].prod(axis=1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    for actual, expected in zip(
        forward_backward(potentials, offsets, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_marginals_are_unchanged_when_transition_counting_is_disabled():
    rng = np.random.default_rng(0)
    crf_inputs = rng.random((8, 3)), np.array([0, 2, 2, 7, 8]), rng.normal(size=(3, 3))
    np.testing.assert_array_equal(
        forward_backward(*crf_inputs, count_moves=False)[0],
        forward_backward(*crf_inputs)[0],
    )


def test_tagging_unseen_words_has_bounded_peak_memory(model):
    # Generate words of eleven random letters so that no word repeats.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (1000, 1200), np.uint8
    )
    letters[:, ::12] = ord(" ")
    texts = pa.array([row.tobytes().decode() for row in letters])
    tagger = _Tagger(model.languages, model.crf)
    tracemalloc.start()
    try:
        predictions = tagger.identify(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * letters.size
    small_batch_predictions = _Tagger(model.languages, model.crf).identify(texts[-3:])
    assert predictions.field("score")[-3:].to_pylist() == pytest.approx(
        small_batch_predictions.field("score").to_pylist()
    )


def reference_word_scores(crf, word):
    """Sum a word's feature weights: n-grams of up to three characters, affixes of up to four, and lexicon features."""
    padded = f" {word} "
    features = [
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - max(size - 1, 1))
    ]
    features += {
        affix
        for size in (4, 5)
        if size <= len(padded)
        for affix in (padded[:size], padded[-size:])
    }
    buckets = [
        functools.reduce(chain, map(ord, feature), np.ones(1, np.uint64))[0] >> 47
        for feature in features
    ]
    lexicon_features = dict(zip(crf.lexicon.to_pylist(), crf.listed, strict=False)).get(
        word, np.zeros(2)
    )
    return (
        crf.spelling_weights[buckets].sum(axis=0)
        + lexicon_features @ crf.lexicon_weights
    )


def test_tagger_matches_brute_force_reference(spark, model):
    rng = np.random.default_rng(3)
    texts = [generate_text(rng, size, "ba ba ba kö lo x") for size in range(1, 9)] + [
        "ba x",
        "y",
    ]
    for text, prediction in zip(texts, identify(spark, model, texts), strict=True):
        scores = np.array(
            [reference_word_scores(model.crf, word) for word in text.split()], float
        )
        paths = np.array(list(itertools.product(range(2), repeat=len(scores))))
        transition_scores = model.crf.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1
        )
        south_share = np.average(
            paths.mean(axis=1),
            weights=np.exp(
                scores[range(len(scores)), paths].sum(axis=1) + transition_scores
            ),
        )
        assert prediction.lang == ("south" if south_share > 0.5 else "north")
        assert prediction.score == pytest.approx(
            max(south_share, 1 - south_share), abs=1e-5
        )


def test_tie_resolves_to_first_language(spark, model):
    zero_weights = {
        name: 0 * getattr(model.crf, name)
        for name in ("spelling_weights", "lexicon_weights", "transitions")
    }
    (prediction,) = identify(
        spark,
        LanguageModel(spark, model.languages, replace(model.crf, **zero_weights)),
        ["ñilo köter"],
    )
    assert (prediction.lang, prediction.score) == ("north", 0.5)


def test_fit_uses_only_labelled_texts_with_letters_and_favours_self_transitions(model):
    assert model.languages == ["north", "south"]
    assert (
        np.diag(model.crf.transitions).min()
        > np.diag(model.crf.transitions[::-1]).max() + 1
    )


def test_splits_code_switched_text_into_spans_and_resolves_shared_words_by_context(
    spark, model
):
    parts = [
        "Kösch terun ba achkö unter",
        "ÑILO ración ba loñi, mira ciónlo ramiñi lolo",
        "schach",
    ]
    text = f"🙏 {parts[0]} — 12 {parts[1]}!\n{parts[2]}."
    (prediction,) = identify(spark, model, [text])
    spans = [(text[span.start : span.stop], span.lang) for span in prediction.spans]
    assert spans == list(zip(parts, ["north", "south", "north"], strict=True))
    assert (prediction.lang, prediction.score) == (
        "south",
        pytest.approx(8 / 14, abs=0.04),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        identify(spark, model, [None, "", " \n", "12 + 3 … 🙏 \u0301"])
        == [("und", 0.0, [])] * 4
    )


def test_long_text_is_not_truncated(spark, model):
    rng = np.random.default_rng(1)
    text = f"{generate_text(rng, 30_000, SYLLABLES['north'])} {generate_text(rng, 70_000, SYLLABLES['south'])}"
    long_text_result, long_word_result = identify(
        spark, model, [text, "kösch" * 50_000]
    )
    assert (long_text_result.lang, long_text_result.score) == (
        "south",
        pytest.approx(0.7, abs=0.01),
    )
    assert (long_word_result.lang, long_word_result.score) == (
        "north",
        pytest.approx(1),
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (None, "köter achun", None),
        *[(1, "ñilo ración", "wrong")] * 2,
        (2, None, "north"),
        (3, "42", "north"),
    ]
    docs_df = table(spark, LABELLED_DOCS_SCHEMA, rows).withColumn(
        "score", F.lit("mine")
    )
    assert [row[:3] for row in filter_by_language(docs_df, model).collect()] == rows[:3]
    assert filter_by_language(docs_df, model, languages=["north"]).collect() == [
        (*rows[0], "mine")
    ]


def test_model_without_training_data_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    model = fit_language_model(table(spark, LABELLED_DOCS_SCHEMA, []))
    docs_df = make_documents_df(spark, ["words", "12", None])
    assert identify(spark, model, ["words"]) == [("und", 0.0, [])]
    assert filter_by_language(docs_df, model).count() == 1


def test_fit_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(labelled, TrainingSample(max_languages=1))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    predictions = to_pandas(
        result_df.drop("spans").join(
            queries.read_table(spark, sample_dir, "documents"), "doc_id"
        )
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert (
        predictions.score.between(0, 1).all() and count_python_operators(result_df) == 1
    )
