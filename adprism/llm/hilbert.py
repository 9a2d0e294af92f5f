"""Hilbert curves through shifted random projections of unit vectors (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

_AXES = 15
_BITS_PER_AXIS = 4
# Maximum grid shift as a fraction of the data range. A larger shift would leave entire half-spaces empty.
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below 2^bits (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_set
    np.bitwise_xor.accumulate(axes, out=axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flip_mask ^= ((1 << level) - 1) * (axes[-1] >> level & 1)
    axes ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert curves that order unit vectors around `centre`, each with its own projection and grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, count: int, seed: int) -> "Curves":
        """Sample `count` random curves. `centre` is the mean of the unit vectors, which also determines their variance."""
        rng = np.random.default_rng(seed)
        n_axes = min(_AXES, len(centre))
        directions = np.linalg.qr(rng.normal(size=(count, len(centre), n_axes))).Q
        stddev = np.sqrt(max(1 - centre @ centre, 1e-12) / len(centre))
        return cls(
            centre, directions / stddev, rng.uniform(0, _MAX_SHIFT, (count, n_axes))
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve."""
        centred, keys = unit_vectors - self.centre, []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF to spread the vectors uniformly over the grid.
            quantiles = (1 + np.tanh(0.8 * (centred @ projection))) / 2
            cells = (
                (quantiles + shift) / (1 + _MAX_SHIFT) * 2**_BITS_PER_AXIS
            ).astype(np.int64)
            keys.append(hilbert_keys(cells, _BITS_PER_AXIS))
        return np.stack(keys, axis=1)
