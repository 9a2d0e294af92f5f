"""Residual sums and row counts per tree node and bin, computed in one scan of a block even when nodes overlap.

Residuals are quantized to fixed point, so their sums are exact and can be regrouped in any order:

* each row's residual and count are packed into one integer and accumulated in a single addition;
* rows that belong to the same set of nodes form a group, and a node's histogram is the sum over its groups;
* adjacent features with few bins are bundled into one byte and separated again after aggregation.
"""

import functools
import math
from collections.abc import Sequence

import numpy as np

_COUNT_BITS = 16
_SUM_BITS = 62 - _COUNT_BITS
_CODES_PER_BYTE = 256


def node_histograms(
    bins: np.ndarray,
    widths: Sequence[int],
    residuals: np.ndarray,
    assignments: Sequence[np.ndarray],
    node_counts: Sequence[int],
) -> list[np.ndarray]:
    """Return one histogram per node assignment, with residual sums and row counts by (node, bin) stacked on axis 0.

    `bins` has one row per feature, and `widths` gives each feature's number of bins. Each array in `assignments` maps
    every row to a node, from 1 to the corresponding entry in `node_counts`, or to 0 if the row is excluded.
    """
    if len(residuals) >> _COUNT_BITS:
        raise ValueError(f"a block must have fewer than {2**_COUNT_BITS} rows")
    exponent = math.frexp(np.abs(residuals).sum())[1] - _SUM_BITS
    shape = [n_nodes + 1 for n_nodes in node_counts]
    group_ids = np.ravel_multi_index(tuple(assignments), shape)
    active_rows = np.flatnonzero(group_ids)
    has_rows = np.bincount(group_ids[active_rows]) > 0
    # The upper bytes of each scatter index hold the row's group; each bundle's code overwrites only the lowest byte.
    scatter_indices = (
        ((has_rows.cumsum() - 1) * _CODES_PER_BYTE)
        .astype("<i8")
        .take(group_ids[active_rows])
    )
    lowest_bytes = scatter_indices.view(np.uint8)[:: scatter_indices.itemsize]
    packed = (
        np.rint(np.ldexp(residuals[active_rows], -exponent)).astype(np.int64)
        << _COUNT_BITS
        | 1
    )

    bundles = _bundle_features(tuple(widths))
    group_totals = np.zeros((len(bundles), has_rows.sum(), _CODES_PER_BYTE), np.int64)
    for totals, (features, _) in zip(group_totals, bundles, strict=True):
        codes = bins[features[0]]
        for feature in features[1:]:
            codes = codes * np.uint8(widths[feature]) + bins[feature]
        lowest_bytes[:] = (
            codes.take(active_rows) if len(active_rows) < len(codes) else codes
        )
        np.add.at(totals.ravel(), scatter_indices, packed)

    group_nodes = zip(
        np.unravel_index(np.flatnonzero(has_rows), shape), node_counts, strict=True
    )
    node_totals = [
        group_totals[:, nodes == node + 1].sum(axis=1)
        for nodes, n_nodes in group_nodes
        for node in range(n_nodes)
    ]
    feature_totals = [
        (
            totals[:, : widths[features[0]]]
            if code_to_bins is None
            else totals[:, : len(code_to_bins)] @ code_to_bins
        )
        for totals, (features, code_to_bins) in zip(
            np.stack(node_totals, axis=1), bundles, strict=True
        )
    ]
    totals = np.concatenate(feature_totals, axis=1)
    unpacked = np.array(
        [(totals >> _COUNT_BITS) * 2.0**exponent, totals & 2**_COUNT_BITS - 1]
    )
    return np.split(unpacked, np.cumsum(node_counts)[:-1], axis=1)


@functools.lru_cache(maxsize=8)
def _bundle_features(
    widths: tuple[int, ...],
) -> list[tuple[list[int], np.ndarray | None]]:
    """Group consecutive features into bundles whose combined bin codes fit in one byte.

    Each bundle is paired with an indicator matrix that maps its codes to bins, or None if it has only one feature.
    """
    bundles = [[]]
    for feature, width in enumerate(widths):
        if (
            math.prod(widths[member] for member in bundles[-1]) * width
            > _CODES_PER_BYTE
        ):
            bundles.append([])
        bundles[-1].append(feature)

    def build_indicator_matrix(bundle: list[int]) -> np.ndarray:
        bundle_widths = [widths[feature] for feature in bundle]
        codes = np.arange(math.prod(bundle_widths))[:, None]
        indicators = (
            codes // math.prod(bundle_widths[i + 1 :]) % width == np.arange(width)
            for i, width in enumerate(bundle_widths)
        )
        return np.hstack(list(indicators), dtype=np.int64)

    return [
        (bundle, build_indicator_matrix(bundle) if len(bundle) > 1 else None)
        for bundle in bundles
    ]
