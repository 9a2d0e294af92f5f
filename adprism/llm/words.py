"""Vectorised tokenisation, word hashing, shingling and per-word memoisation for batches of texts."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adprism.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

_LONG_WORD_BYTES = 64
_MEMO_SLOTS = 1 << 22
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Combine each sequence hash with the next item, `following`, to hash the extended sequence."""
    return mix64(hashes * _GOLDEN + following)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges of `data`. `offsets` delimits each text's words."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def strings(self) -> pa.StringArray:
        return to_binary_array(
            self.data.translate(None, self.separators), sizes_to_offsets(self.sizes)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.sizes)


def hash_ranges(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = chain(
        sizes.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = chain(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
        if not len(pending):
            break
    for word_idx, start in zip(pending, starts[pending]):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[start : start + sizes[word_idx]]
        )
    return hashes


def find_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into words on ASCII `separators`, which must include the space. `lower` applies to A-Z only."""
    data, text_offsets = get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = bytearray(b"\1" * 256)
    for separator in separators:
        is_word_byte[separator] = 0
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    return Words(
        data,
        separators,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
        text_offsets,
    )


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


def find_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash each text's distinct shingles of `width` lower-cased words.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = find_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad after each text so that a short text still forms one full shingle.
    starts = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for position in range(1, width):
        rolling_hashes *= _GOLDEN
        rolling_hashes += padded[position : position - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = Shingles(
        mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
    for text_idx in range(len(texts)):
        shingles.of(text_idx).sort()
    distinct_idx = find_run_starts(shingles.hashes, shingles.offsets)
    return Shingles(
        shingles.hashes[distinct_idx], np.searchsorted(distinct_idx, shingles.offsets)
    )


class WordCache:
    """Memoises an expensive function per distinct word, clearing the cache when it exceeds `max_bytes`.

    Hash collisions are safe: the hash only selects a slot, and a result is reused only if the stored word matches.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([""])
        self._results = self._compute(self._words)
        self._rows = np.zeros(_MEMO_SLOTS, np.int32)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        data, offsets = get_binary_buffers(encoded.dictionary)
        slots = (
            hash_ranges(data.tobytes(), offsets[:-1], np.diff(offsets)) % _MEMO_SLOTS
        )
        rows = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), encoded.dictionary)
        )
        rows[misses] = self._rows[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )

        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        results = self._results.take(rows).take(encoded.indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        return results
