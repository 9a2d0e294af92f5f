"""Parity sketches of shingle sets, and exact Jaccard similarity filters based on them.

Each shingle flips one bit of a sketch. Shingles common to two sets cancel out, so the Hamming distance between
their sketches is at most the size of their symmetric difference, and similar sets of known size differ in at most
d bits. When split into blocks, such sketches differ in at most d blocks. This allows prefix filtering: under any
global ordering, their first d + 1 blocks have at least one in common. Blocks are ordered by ascending frequency.

Blocks are taken from the sparse sketch, which has one bit for each 64-bit hash value. Hamming distances are
computed on that sketch after XOR-folding it to a few bits per shingle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adprism.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from adprism.llm.words import Shingles, chain, find_shingles

# These bits of a block key store its size band. Band b covers sets with more than 2^(b-1) and up to 2^b shingles.
BAND_MASK = 63

_SPARE_BLOCKS = 64
_BLOCKS_PER_DIFFERENCE = 1.75
_FOLDED_BITS_PER_SHINGLE = 8
_SHINGLES_PER_PRODUCT = 2048


class Blocks(NamedTuple):
    """The keys of the non-empty blocks in a batch of sketches.

    Sketch i belongs to text `texts[i]`, its keys start at `offsets[i]`, and its prefix length is `quotas[i]`.
    """

    keys: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    quotas: np.ndarray
    set_sizes: np.ndarray

    def offers(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's prefix keys that also occur in another text, along with their offsets.

        `counts` is the number of texts that contain each key, or 0 if only one does.
        """
        shared_idx = np.flatnonzero(counts)
        sketch_idx = np.searchsorted(self.offsets, shared_idx, "right") - 1
        shared_idx = shared_idx[
            np.lexsort((self.keys[shared_idx], counts[shared_idx], sketch_idx))
        ]
        rank_from_end = (
            np.searchsorted(sketch_idx, sketch_idx, "right")
            - 1
            - np.arange(len(shared_idx))
        )
        in_prefix = (
            np.diff(self.offsets)[sketch_idx] - rank_from_end <= self.quotas[sketch_idx]
        )
        keys_per_text = np.bincount(
            self.texts[sketch_idx[in_prefix]], minlength=len(self.set_sizes)
        )
        return self.keys[shared_idx[in_prefix]], sizes_to_offsets(keys_per_text)

    def typicality(self, counts: np.ndarray) -> np.ndarray:
        """Return the mean log count of each text's keys, which is highest for the original among edited copies."""
        log_count_sums = np.add.reduceat(np.log1p(counts), self.offsets[:-1])
        n_texts = len(self.set_sizes)
        return np.bincount(self.texts, log_count_sums, n_texts) / np.bincount(
            self.texts, np.diff(self.offsets), n_texts
        ).clip(1)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `percent`."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def blocks(self, texts: pa.Array) -> Blocks:
        """Compute each text's block keys for its own size band and every band that a larger match could fall in."""
        shingles = find_shingles(texts, self.shingle_words)
        set_sizes = np.diff(shingles.offsets)
        max_match_size = set_sizes * 100 // self.percent
        own_band = _size_band(set_sizes)
        band_counts = np.where(
            set_sizes > 0, _size_band(max_match_size) - own_band + 1, 0
        )
        text_idx = parent_indices(sizes_to_offsets(band_counts))
        band = concat_ranges(own_band, band_counts)
        sizes = set_sizes[text_idx]
        prefix_lengths = (
            self._max_difference(sizes, np.minimum(max_match_size[text_idx], 1 << band))
            + 1
        )
        block_counts = (
            self._max_difference(1 << band, 1 << band) * _BLOCKS_PER_DIFFERENCE
            + _SPARE_BLOCKS
        )

        hashes = shingles.hashes[concat_ranges(shingles.offsets[text_idx], sizes)]
        hash_offsets = sizes_to_offsets(sizes)
        block_idx = (hashes >> 32) * np.repeat(
            block_counts.astype(np.uint64), sizes
        ) >> 32
        starts = find_run_starts(block_idx, hash_offsets)
        keys = chain(
            np.bitwise_xor.reduceat(hashes, starts), block_idx[starts]
        ) & ~np.uint64(BAND_MASK)
        keys_per_sketch = np.diff(np.searchsorted(starts, hash_offsets))

        # Empty blocks sort last. In the rare case that a prefix includes any, sentinel key 0 represents all of them.
        needs_sentinel = keys_per_sketch < prefix_lengths
        keys = np.insert(keys, np.cumsum(keys_per_sketch)[needs_sentinel], 0)
        keys_per_sketch = keys_per_sketch + needs_sentinel
        keys |= np.repeat(band.astype(np.uint64), keys_per_sketch)
        return Blocks(
            keys, sizes_to_offsets(keys_per_sketch), text_idx, prefix_lengths, set_sizes
        )

    def merge_linked(self, texts: pa.Array, components: np.ndarray) -> np.ndarray:
        """Merge components that contain matching texts, keeping the smaller id, and return each text's component.

        Texts that are already in the same component are not compared.
        """
        shingles = find_shingles(texts, self.shingle_words)
        sizes = np.diff(shingles.offsets)
        sketches = _fold_shingles(shingles)
        components = components.copy()
        for text_idx in range(1, len(sizes)):
            candidates = np.flatnonzero(components[:text_idx] != components[text_idx])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[text_idx]).sum(
                axis=1, dtype=np.int64
            )
            within_bound = distances <= self._max_difference(
                sizes[candidates], sizes[text_idx]
            )
            candidates = candidates[within_bound][np.argsort(distances[within_bound])]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._verify(shingles.of(text_idx), shingles.of(candidate)):
                    target_id, source_id = sorted(components[[text_idx, candidate]])
                    components[components == source_id] = target_id
                    candidates = candidates[components[candidates] != target_id]
        return components

    def within_half(self, texts: pa.Array, centres: pa.Array) -> np.ndarray:
        """Return whether each text is close enough to its centre that all such texts are guaranteed to match."""
        encoded_centres = centres.dictionary_encode()
        text_shingles, centre_shingles = (
            find_shingles(side, self.shingle_words)
            for side in (texts, encoded_centres.dictionary)
        )
        sizes = np.diff(text_shingles.offsets)
        centre_indices = encoded_centres.indices.to_numpy()
        overlaps = np.array(
            [
                _intersection_size(text_shingles.of(i), centre_shingles.of(j))
                for i, j in enumerate(centre_indices)
            ]
        )
        differences = (
            sizes + np.diff(centre_shingles.offsets)[centre_indices] - 2 * overlaps
        )
        return (sizes > 0) & (differences <= self._max_difference(sizes, 0))

    def link_matrix(self, texts: pa.Array) -> np.ndarray:
        """Return the boolean adjacency matrix of matches within a tile of texts, excluding self-matches."""
        shingles = find_shingles(texts, self.shingle_words)
        order = np.argsort(shingles.hashes)
        doc_frequencies = np.diff(
            find_run_starts(shingles.hashes[order]), append=len(order)
        )
        rows = parent_indices(shingles.offsets)[order][
            np.repeat(doc_frequencies > 1, doc_frequencies)
        ]
        offsets = sizes_to_offsets(doc_frequencies[doc_frequencies > 1])
        overlaps = np.zeros((len(texts), len(texts)))
        for start in range(0, len(offsets) - 1, _SHINGLES_PER_PRODUCT):
            bounds = offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
            incidence = np.zeros((len(texts), len(bounds) - 1), np.float32)
            incidence[rows[bounds[0] : bounds[-1]], parent_indices(bounds)] = 1
            overlaps += incidence @ incidence.T
        np.fill_diagonal(overlaps, 0)
        sizes = np.diff(shingles.offsets)
        return (overlaps > 0) & (
            (100 + self.percent) * overlaps >= self.percent * (sizes[:, None] + sizes)
        )

    def _verify(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = _intersection_size(left, right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _max_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return the largest symmetric difference that matching sets of these sizes can have."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two arrays sorted in ascending order."""
    return len(right) and np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _fold_shingles(shingles: Shingles) -> np.ndarray:
    sizes = np.diff(shingles.offsets)
    sketches = np.zeros(
        (len(sizes), 1 + int(sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64), np.uint64
    )
    cell_idx = ((shingles.hashes >> 32) * sketches.shape[1] >> 32).view(np.int64)
    np.bitwise_xor.at(
        sketches.ravel(),
        parent_indices(shingles.offsets) * sketches.shape[1] + cell_idx,
        1 << (shingles.hashes & 63),
    )
    return sketches
