import numpy as np
import pytest
from pyspark.sql import functions as F

from adprism.llm import queries
from adprism.llm.bloom import LogFrequencyFilter
from adprism.llm.key_counts import encode_exact_summary, read_exact_counts
from adprism.llm.ngram_model import fit_ngram_model
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted,
)
from tests.support import collect_by_key, table, to_pandas


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    bloom_filter = LogFrequencyFilter()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2, len(keys))
    counts[0] = 10**13
    cells = bloom_filter.build(keys, counts)

    estimates = bloom_filter.read(cells, keys)
    quantised = bloom_filter.quantise(counts)
    assert np.abs(quantised / counts - 1).max() <= 0.25
    assert (estimates >= quantised).all() and (estimates > quantised).mean() < 0.02
    assert (bloom_filter.read(cells, absent_keys) > 0).mean() < 0.02
    assert cells.nbytes < 4 * len(keys)


def test_truncated_key_collision_rate_is_far_below_filter_error_rate():
    keys = np.random.default_rng(0).integers(2**64, size=2_000_000, dtype=np.uint64)
    bloom_filter = LogFrequencyFilter()
    assert (
        np.diff(np.sort(keys & bloom_filter.key_mask(len(keys)))) == 0
    ).mean() < 0.0003
    assert bloom_filter.key_mask(2**60) == 2**64 - 1


@pytest.mark.parametrize(
    "counts", [[], [1], [255], [254, 255, 256, 1, 10**15, 3, 2**32, 7, 9]]
)
def test_exact_counts_round_trip_across_one_byte_boundary(counts):
    keys = np.sort(
        np.random.default_rng(0).integers(
            2**64, size=2 * len(counts) + 1, dtype=np.uint64
        )
    )
    summary = encode_exact_summary(keys[1::2], np.array(counts, np.int64))
    assert read_exact_counts(summary, keys[1::2]).tolist() == counts
    assert not read_exact_counts(summary, keys[::2]).any()


def test_oversized_filter_matches_exact_model_with_broadcast_and_shuffle(spark):
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a hot line"] * 30,
        *(generate_text(rng, size, "ka Lo mi") for size in range(60)),
    ]
    model = fit_ngram_model(
        make_documents_df(spark, texts[::2]),
        order=3,
        layout=LogFrequencyFilter(base=1.01, bits=4000),
    )
    counts = brute_force.ngram_counts(texts[::2], 3)
    total = brute_force.unigram_total(counts)

    docs_df = make_documents_df(spark, texts).withColumns(
        {name: F.lit("clash") for name in ("batch", "score", "shard")}
    )
    scored = collect_sorted(model.score(docs_df))
    assert scored == collect_sorted(model.score(docs_df, max_broadcast_bytes=0))
    assert model.counts.table.rdd.getNumPartitions() == model.counts.shards
    for text, (_, n_tokens, n_known, *scores) in zip(texts, scored, strict=True):
        tokens = [*brute_force.words(text), brute_force.END_TOKEN]
        assert (n_tokens, n_known) == (
            len(tokens),
            sum((token,) in counts for token in tokens),
        )
        assert scores == pytest.approx(
            [
                brute_force.log_probability(text, counts, total, order)
                for order in (1, 3)
            ]
        )


def test_long_text_is_fully_counted_and_scores_higher_than_reversed_text(spark):
    text = "one two three four " * 300_000
    model = fit_ngram_model(make_documents_df(spark, [text]))
    assert (model.tokens, model.distinct_tokens) == (1_200_001, 5)
    original_row, reversed_row = collect_sorted(
        model.score(make_documents_df(spark, [text, " ".join(text.split()[::-1])]))
    )
    assert original_row[3] == pytest.approx(reversed_row[3])
    assert original_row[4] > original_row[3] > reversed_row[4]


def test_empty_model_scores_duplicate_and_null_id_rows(spark):
    model = fit_ngram_model(make_documents_df(spark, []))
    docs_df = table(
        spark, "doc_id long, text string", [(None, "a b"), (1, None), (1, None)]
    )
    scored = model.score(docs_df).orderBy("doc_id").collect()
    assert list(map(tuple, scored)) == [
        (None, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_query_outperforms_exact_unigram_baseline_on_held_out_text(spark, sample_dir):
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    scored = to_pandas(queries.ngram_scores(spark, sample_dir))
    counts = brute_force.ngram_counts(scored.doc_id[~scored.held_out].map(texts), 3)
    total = brute_force.unigram_total(counts)
    held_out = scored[scored.held_out]

    def expected_scores(order):
        return [
            brute_force.log_probability(texts[doc_id], counts, total, order)
            for doc_id in held_out.doc_id
        ]

    assert len(scored) == len(texts) and set(scored.train_tokens) == {
        scored.n_tokens[~scored.held_out].sum()
    }
    assert held_out.base_score.tolist() == pytest.approx(expected_scores(1))
    assert held_out.score.sum() == pytest.approx(sum(expected_scores(3)), rel=0.01)
    assert held_out.score.sum() > sum(expected_scores(2)) > held_out.base_score.sum()
