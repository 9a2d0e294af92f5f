import re
from collections import Counter

import numpy as np
import pytest

from adprism.llm import queries, sql
from adprism.llm.collocations import (
    PhraseRules,
    _score_candidates,
    find_collocations,
    top_collocations,
)
from adprism.llm.prefix_free import (
    ParseSettings,
    frequent_ngrams,
    build_chunk_dictionary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted,
    run_duckdb_query,
)
from tests.support import table

DOCS_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    (lang or "und", tuple(words[start:stop])) for stop in stops
                )
    return counts


def reference_collocations(rows, rules):
    counts = reference_ngram_counts(rows, rules.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    fragments = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * count >= rules.fragment_percent * counts[lang, words[start:stop]]
    }
    collocations = []
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (2_000_000 * count // sum(pair), split, *pair)
            for split, pair in enumerate(split_counts)
        )
        if (lang, words) not in fragments:
            collocations.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left_count,
                    right_count,
                    counts[lang, ()],
                    score,
                )
            )
    return sorted(collocations)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    parts = ["a", "A", "b", "c", "É", "é", "New York", ".", "d,", "\t", "e!\r\nf"]
    passage = generate_text(rng, 90)
    texts = [" ".join(rng.choice(parts, rng.integers(80))) for _ in range(150)]
    texts += [f"{generate_text(rng, offset)} {passage}" for offset in range(12)] + [
        "la " * 3000,
        *EDGE_CASE_TEXTS * 7,
    ]
    return [(("en", None, "und")[index % 3], text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("max_words", "settings"),
    [
        (4, ParseSettings(chunk_words=1)),
        (5, ParseSettings(chunk_words=3, max_filter_bytes=8)),
        (2, ParseSettings()),
    ],
)
def test_ngram_counts_are_exact_regardless_of_chunk_and_filter_size(
    spark, rows, max_words, settings
):
    docs_df = table(spark, DOCS_SCHEMA, rows).fillna("und", ["lang"]).repartition(3)
    counts = reference_ngram_counts(rows, max_words).items()
    expected = sorted(
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts
        if count >= 2
    )
    assert collect_sorted(frequent_ngrams(docs_df, max_words, 2, settings)) == expected


def test_chunk_dictionary_deduplicates_repeated_passage_at_any_offset(spark):
    rng = np.random.default_rng(1)
    passage = generate_text(rng, 3000)
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [("en", f"{generate_text(rng, offset)} {passage}") for offset in range(50)],
    )
    chunks = build_chunk_dictionary(docs_df, window=3).collect()
    assert sum(len(row.chunk) for row in chunks) < 3 * len(passage)
    assert sum(
        (len(row.chunk.split()) - row.overlap) * row.frequency for row in chunks
    ) == 50 * 3000 + sum(range(50))


@pytest.mark.usefixtures("as_if_large")
def test_collocations_match_brute_force_with_edge_cases_and_column_name_collisions(
    spark, rows
):
    docs_df = table(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS phrase", "2 AS count", "3 AS a", "4 AS chunk"
    )
    rules = PhraseRules(min_count=3)
    result_df = find_collocations(docs_df, rules)
    expected = reference_collocations(rows, rules)
    assert collect_sorted(result_df) == expected

    ranked = sorted(expected, key=lambda row: (-row[-1], -row[2], row[1].encode()))
    expected_english = [
        ("en", rank, *row[1:])
        for rank, row in enumerate((row for row in ranked if row[0] == "en"), start=1)
    ]
    assert (
        collect_sorted(top_collocations(result_df, 40).filter("lang = 'en'"))
        == expected_english[:40]
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    large_count = 2**62
    counts_df = table(
        spark,
        "lang string, phrase string, count long",
        [("en", word, large_count + 1) for word in ("a", "b", "")],
    )
    candidates_df = table(
        spark,
        "lang string, phrase string, size int, a long",
        [("en", "a b", 2, large_count)],
    )
    assert _score_candidates(candidates_df, counts_df).first().score == 999_999


def test_long_text_is_not_truncated(spark):
    docs_df = table(
        spark, DOCS_SCHEMA, [("en", "tick tock. " * 500_000 + "the end. " * 30)]
    )
    assert [row[1:3] for row in collect_sorted(find_collocations(docs_df))] == [
        ("the end", 30),
        ("tick tock", 500_000),
    ]


@pytest.mark.parametrize("docs", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, docs):
    assert top_collocations(
        find_collocations(table(spark, DOCS_SCHEMA, docs)), 5
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_sorted(queries.phrase_collocations(spark, sample_dir))
    assert actual and actual == run_duckdb_query(
        sql.COLLOCATIONS, sample_dir, "documents"
    )
