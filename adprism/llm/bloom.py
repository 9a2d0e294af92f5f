"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to
that one. A lookup probes successive levels until the first miss, so false positives can raise the quantised count
but never lower it. All bits of an insertion fall in one 64-bit cell, so each probe is a single memory access.
"""

import numpy as np

from adprism.llm.words import chain

_BITS_SET_PER_KEY = 5


class LogFrequencyFilter:
    """Builds and queries filters whose counts grow by a factor of `base` per level, with `bits` bits per insertion."""

    def __init__(self, base: float = 1.5, bits: int = 12) -> None:
        if base <= 1:
            raise ValueError("the quantisation base must be above 1")
        min_counts = [1]
        while min_counts[-1] < 2**53:
            min_counts.append(max(min_counts[-1] + 1, int(min_counts[-1] * base)))
        self._bits = bits
        self._least_counts = np.array(min_counts[:-1])
        self._typical_counts = np.array(
            [
                0,
                *(
                    (low + high - 1) // 2
                    for low, high in zip(min_counts, min_counts[1:])
                ),
            ]
        )

    def key_mask(self, max_keys: int) -> np.uint64:
        """Return a mask of enough high bits that collisions among `max_keys` keys are far rarer than false positives."""
        dropped_bits = min(max(64 - max_keys.bit_length() - self._bits, 0), 32)
        return ~np.uint64((1 << dropped_bits) - 1)

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantised counts, as a lookup would report them without false positives."""
        return self._typical_counts[self._levels(counts)]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given keys and counts, and return its cells."""
        levels = self._levels(counts)
        cells = np.zeros(1 + int(levels.sum()) * self._bits // 64, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(cells, *_compute_cells_and_masks(keys, level, len(cells)))
        return cells

    def read(self, cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int64)
        active_idx = np.arange(len(keys))
        for level in range(1, len(self._typical_counts)):
            cell_idx, masks = _compute_cells_and_masks(
                keys[active_idx], level, len(cells)
            )
            active_idx = active_idx[cells[cell_idx] & masks == masks]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return self._typical_counts[levels]

    def _levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least_counts, counts, "right")


def _compute_cells_and_masks(
    keys: np.ndarray, level: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = chain(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET_PER_KEY):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks
