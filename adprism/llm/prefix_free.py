"""Exact counts of frequent word n-grams using prefix-free parsing (Boucher et al., 2019).

A trigger is a window of words whose hash is divisible by a modulus. Each chunk extends from one trigger through the
next, so adjacent chunks overlap by one window and a repeated passage yields the same chunks at any position. N-grams
are extracted from the deduplicated chunks only, weighted by chunk frequency. An n-gram is assigned to the chunk in
which it starts before the overlap, and the window is long enough for it to end in that chunk too.

N-gram sizes are counted in ascending order. An n-gram can be frequent only if both of its (n-1)-grams are, so a Bloom
filter of those prunes most rare n-grams before the shuffle. The remaining candidates are counted exactly, by text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    text_slices,
    sanitize_text,
)
from adprism.llm.words import chain, find_words, hash_ranges
from adprism.workspace import materialize_as_parquet

# Phrases never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_GOES_ON, _ENDS_PIECE = b" ."
_FILTER_BITS_PER_PHRASE = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ParseSettings:
    """Target chunk length in words and maximum Bloom filter size in bytes. Neither setting affects the counts."""

    chunk_words: int = 32
    max_filter_bytes: int = 32 << 20


class _Tokens(NamedTuple):
    """A batch of tokenized rows. Each word is followed by a marker byte indicating whether it ends a segment.

    `bounds` holds the byte offsets of the words in `data`, and `offsets` holds the word offsets of the rows.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "_Tokens":
        words = find_words(texts, b" \t" + PHRASE_DELIMITERS)
        data = np.frombuffer(words.data, np.uint8).copy()
        word_ends = words.starts + words.sizes
        is_segment_start = np.zeros(len(word_ends) + 1, bool)
        is_segment_start[
            np.searchsorted(
                words.starts, np.flatnonzero(_byte_mask(words.data, PHRASE_DELIMITERS))
            )
        ] = True
        is_segment_start[words.offsets] = True
        data[word_ends] = np.where(is_segment_start[1:], _ENDS_PIECE, _GOES_ON)
        keep_mask = ~_byte_mask(words.data, words.separators)
        keep_mask[word_ends] = True
        return cls(data[keep_mask], sizes_to_offsets(words.sizes + 1), words.offsets)

    @classmethod
    def of_chunks(cls, chunks: pa.Array) -> "_Tokens":
        data, offsets = get_binary_buffers(chunks)
        bounds = np.append(
            0, np.flatnonzero((data == _GOES_ON) | (data == _ENDS_PIECE)) + 1
        )
        return cls(data, bounds, np.searchsorted(bounds, offsets))

    def window_hashes(self, width: int, seeds: np.ndarray | None = None) -> np.ndarray:
        """Hash the window of `width` words starting at each word, mixing in the row's seed if given."""
        word_hashes = hash_ranges(
            self.data.tobytes(), self.bounds[:-1], np.diff(self.bounds) - 1
        )
        hashes = (
            word_hashes
            if seeds is None
            else chain(np.repeat(seeds, np.diff(self.offsets)), word_hashes)
        )
        for shift in range(1, width):
            hashes = chain(hashes, np.roll(word_hashes, -shift))
        return hashes

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its row, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            self.offsets[-1]
        )

    def spans(
        self, starts: np.ndarray, stops: np.ndarray, with_last_byte: bool
    ) -> pa.StringArray:
        sizes = self.bounds[stops] - self.bounds[starts] - (not with_last_byte)
        return to_binary_array(
            self.data[concat_ranges(self.bounds[starts], sizes)],
            sizes_to_offsets(sizes),
        ).view(pa.string())


def build_chunk_dictionary(
    texts_df: DataFrame, window: int, settings: ParseSettings = ParseSettings()
) -> DataFrame:
    """Return the distinct chunks of `texts_df` (lang, text) as `lang`, `chunk`, `overlap` (in words) and `frequency`."""
    split_chunks = partial(
        _split_into_chunks, window=window, modulus=settings.chunk_words
    )
    sanitized_df = texts_df.select("lang", sanitize_text("text").alias("text"))
    chunks_df = sanitized_df.mapInArrow(
        split_chunks, "lang string, chunk string, overlap int"
    )
    return chunks_df.groupBy("lang", "chunk", "overlap").agg(
        *aliased_columns(frequency="count(*)")
    )


def frequent_ngrams(
    texts_df: DataFrame,
    max_words: int,
    min_count: int,
    settings: ParseSettings = ParseSettings(),
) -> DataFrame:
    """Return each `phrase` of 1 to `max_words` words with a per-`lang` `count` of at least `min_count`, and its `size`.

    The empty phrase (size 0) holds the total word count. A-Z are lowercased, and words are joined by a single space.
    """
    dictionary_df = _persist_with_shuffle_cleanup(
        build_chunk_dictionary(texts_df, max(max_words - 1, 1), settings)
    )
    ngram_dfs, bloom_filter = [], None
    for size in range(1, max_words + 1):
        if ngram_dfs:
            bloom_filter = _build_bloom_filter(
                ngram_dfs[-1], size - 1, settings.max_filter_bytes
            )
        partial_counts_df = dictionary_df.mapInArrow(
            partial(_count_ngrams, size=size, admitted=bloom_filter),
            "key string, count long",
        )
        frequent_df = (
            partial_counts_df.groupBy("key")
            .agg(*aliased_columns(count="sum(count)"))
            .filter(f"count >= {min_count}")
        )
        phrases_df = frequent_df.select(
            *aliased_columns(
                lang=r"split(key, '\t', 2)[1]", phrase=r"split(key, '\t', 2)[0]"
            ),
            "count",
        )
        ngram_dfs.append(
            _persist_with_shuffle_cleanup(
                phrases_df.select(
                    "*", *aliased_columns(size=f"if(phrase = '', 0, {size})")
                )
            )
        )
        if bloom_filter is not None:
            bloom_filter.unpersist()
    return reduce(DataFrame.union, ngram_dfs)


def _persist_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet with eager shuffle cleanup, so shuffle files don't accumulate across n-gram sizes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], window: int, modulus: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], 1 << 20)
    ):
        tokens = _Tokens.of_texts(batch["text"])
        is_boundary = (tokens.window_hashes(window) % modulus == 0) & (
            tokens.words_left() >= window
        )
        is_boundary = np.append(is_boundary, True)
        is_boundary[tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(tokens.offsets, boundaries[:-1], "right") - 1
        overlap = np.where(
            boundaries[1:] < tokens.offsets[row_indices + 1], window, 0
        ).astype(np.int32)
        chunks = tokens.spans(
            boundaries[:-1], boundaries[1:] + overlap, with_last_byte=True
        )
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_indices),
                "chunk": chunks,
                "overlap": overlap,
            }
        )


def _language_hash_seeds(langs: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(langs.fill_null(""))
    return hash_ranges(data.tobytes(), offsets[:-1], np.diff(offsets))


def _build_bloom_filter(phrases_df: DataFrame, size: int, max_bytes: int) -> Broadcast:
    """Broadcast a single-hash Bloom filter of the `size`-word phrases, as a power-of-two number of 64-bit cells."""
    max_cells = min(
        2 * phrases_df.count() * _FILTER_BITS_PER_PHRASE // 64, max_bytes // 8
    )
    n_cells = 1 << max(max_cells.bit_length() - 1, 0)

    @F.arrow_udf("long")
    def get_bit_index(langs: pa.Array, chunks: pa.Array) -> pa.Array:
        tokens = _Tokens.of_chunks(chunks)
        hashes = tokens.window_hashes(size, _language_hash_seeds(langs))[
            tokens.offsets[:-1]
        ]
        return pa.array((hashes & (64 * n_cells - 1)).astype(np.int64))

    bit_indices_df = phrases_df.select(
        get_bit_index("lang", F.concat("phrase", F.lit(" "))).alias("place")
    )
    nonzero_cells = bit_indices_df.groupBy(*aliased_columns(cell="place div 64")).agg(
        *aliased_columns(bits="bit_or(shiftleft(1L, int(place % 64)))")
    )
    nonzero_cells = nonzero_cells.toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return phrases_df.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], size: int, admitted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["chunk"])
    ):
        tokens = _Tokens.of_chunks(batch["chunk"])
        chunk_indices = parent_indices(tokens.offsets)
        overlap = batch["overlap"].to_numpy()
        is_candidate = tokens.words_left() > overlap[chunk_indices]
        continues_segment = tokens.data[tokens.bounds[1:] - 1] == _GOES_ON
        for shift in range(size - 1):
            is_candidate &= np.roll(continues_segment, -shift)
        if admitted is not None:
            cells = admitted.value
            hashes = tokens.window_hashes(size - 1, _language_hash_seeds(batch["lang"]))
            may_be_frequent = (
                cells[(hashes >> 6) & (len(cells) - 1)] >> (hashes & 63) & 1
            ).astype(bool)
            is_candidate &= may_be_frequent & np.roll(may_be_frequent, -1)

        starts = np.flatnonzero(is_candidate)
        frequency = batch["frequency"].to_numpy()
        phrases = tokens.spans(starts, starts + size, with_last_byte=False)
        yield from _sum_counts_by_key(
            batch["lang"].take(chunk_indices[starts]),
            phrases,
            frequency[chunk_indices[starts]],
        )
        if size == 1:
            non_overlap_words = np.diff(tokens.offsets) - overlap
            yield from _sum_counts_by_key(
                batch["lang"], pa.repeat("", len(batch)), non_overlap_words * frequency
            )


def _sum_counts_by_key(
    langs: pa.Array, phrases: pa.Array, counts: np.ndarray
) -> list[pa.RecordBatch]:
    """Sum counts by one tab-joined `key`, which shuffles less data than two columns. Phrases never contain tabs."""
    keys = pc.binary_join_element_wise(
        phrases, langs.cast(pa.string()), "\t", null_handling="skip"
    )
    grouped = pa.table({"key": keys, "n": counts}).group_by("key", use_threads=False)
    return (
        grouped.aggregate([("n", "sum")])
        .rename_columns({"n_sum": "count"})
        .to_batches()
    )
