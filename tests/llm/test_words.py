import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from adprism.llm.batches import slices
from adprism.llm.words import WordCache, find_shingles, find_words
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS

TEXT_LISTS = st.lists(
    st.text("aAbé\0 \n\u00a0", max_size=90) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    max_size=6,
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_words_match_reference_and_hashes_do_not_collide(texts):
    actual = find_words(pa.array(["skipped", *texts])[1:])
    expected = [brute_force.words(text) for text in texts]
    flat_words = [word for words in expected for word in words]
    assert [word.encode() for word in actual.strings().to_pylist()] == flat_words
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flat_words, actual.hashes(), strict=True)))
        == len(set(flat_words))
        == len(set(actual.hashes()))
    )


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    shingles = find_shingles(pa.array(texts, pa.string()), width)
    hashes = [shingles.of(index) for index in range(len(texts))]
    expected = [brute_force.shingles(text, width) for text in texts]
    assert list(map(len, hashes)) == list(map(len, expected))
    assert [len(np.intersect1d(a, b)) for a in hashes for b in hashes] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_words_differing_in_last_character_have_distinct_hashes():
    words = [
        f"{'x' * size}{suffix}" for size in (7, 8, 63, 64, 65, 5000) for suffix in "ab"
    ]
    assert len(set(find_words(pa.array([" ".join(words)])).hashes())) == len(words)


def test_word_cache_computes_each_word_once_and_handles_collisions_and_full_cache(
    monkeypatch,
):
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(filter(None, words.to_pylist()))
        return pc.utf8_length(words)

    def assert_lengths(cache):
        assert cache(pa.array(["rare", "the", "the"])).to_pylist() == [4, 3, 3]
        assert cache(pa.array(["a", "the", "rare"])).to_pylist() == [1, 3, 4]

    assert_lengths(WordCache(compute_lengths))
    assert computed_words == ["rare", "the", "a"]
    assert_lengths(WordCache(compute_lengths, max_bytes=0))
    monkeypatch.setattr("adprism.llm.words._MEMO_SLOTS", 1)
    assert_lengths(WordCache(compute_lengths))


def test_oversized_row_gets_its_own_slice():
    assert list(slices(np.array([2, 3, 0, 9, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
