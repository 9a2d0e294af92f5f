"""Exact top-k cosine similarity search over sparse non-negative unit vectors, using a block-max inverted index.

The algorithm is block-max MaxScore (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). Posting lists
that are short or have a high query weight are scanned in full, which gives a lower bound on the k-th best score.
The remaining lists hold most of the postings and are skipped: each stores its maximum weight per block of entries,
an upper bound on its contribution. Only entries that can still reach the lower bound are fully scored,
using a forward index.
"""

from typing import NamedTuple

import numpy as np

from adprism.llm.batches import sizes_to_offsets, parent_indices, concat_ranges, slices

_BLOCK_SIZE = 32
_SHORT_LIST_THRESHOLD = 256
_HIGH_WEIGHT_THRESHOLD = 0.1
# Upper bounds are computed in float32, so they are inflated by more than the possible rounding error.
_BOUND_MARGIN = 1.001
_SCORES_PER_BATCH = 1 << 19
_POSTINGS_PER_BATCH = 1 << 19


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row i is the slice `offsets[i]:offsets[i + 1]` of `columns` and `weights`."""

    columns: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = self.sizes(rows)
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.columns[indices], self.weights[indices], sizes_to_offsets(sizes)
        )


class BlockMaxIndex:
    """A block-max inverted index over `postings`, which has one row per term and one column per entry.

    Block maxima are stored only for long posting lists, so a list never has more maxima than postings.
    """

    def __init__(self, postings: SparseRows, n_entries: int) -> None:
        self._postings = postings
        self._blocks = n_entries // _BLOCK_SIZE + 1
        long_terms = np.flatnonzero(
            np.diff(postings.offsets) >= max(self._blocks, _SHORT_LIST_THRESHOLD)
        )
        self._long_place = np.full(len(postings.offsets) - 1, -1, np.int32)
        self._long_place[long_terms] = np.arange(len(long_terms))

        entries, weights, offsets = postings.take(long_terms)
        long_idx = parent_indices(offsets).astype(np.min_scalar_type(len(long_terms)))
        self._block_max = np.zeros((len(long_terms), self._blocks), np.float32)
        np.maximum.at(
            self._block_max,
            (long_idx, entries // _BLOCK_SIZE),
            weights.astype(np.float32),
        )
        by_entry = np.argsort(entries, kind="stable")
        sizes = np.bincount(entries, minlength=self._blocks * _BLOCK_SIZE)
        self._long_terms_of = SparseRows(
            long_idx[by_entry], weights[by_entry], sizes_to_offsets(sizes)
        )

    def search(self, queries: SparseRows, k: int) -> SparseRows:
        """Return each query's top k entries and their cosine similarities, rounded to 12 decimals, highest first.

        Ties are broken by lowest entry index. Entries that share no term with the query are never returned.
        """
        rows = np.arange(len(queries.offsets) - 1)
        batch_size = max(_SCORES_PER_BATCH // (self._blocks * _BLOCK_SIZE), 1)
        results = [
            self._search(queries.take(batch), k)
            for batch in np.split(rows, rows[batch_size::batch_size])
        ]
        entries, cosines, sizes = map(np.concatenate, zip(*results, strict=True))
        return SparseRows(entries, cosines, sizes_to_offsets(sizes))

    def _search(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_queries = len(queries.offsets) - 1
        query_idx = parent_indices(queries.offsets)
        long_idx = self._long_place[queries.columns]
        scan = (long_idx < 0) | (queries.weights >= _HIGH_WEIGHT_THRESHOLD)
        partial_scores = self._read_lists(
            n_queries, query_idx[scan], queries.columns[scan], queries.weights[scan]
        )
        skipped_weights = np.zeros((n_queries, len(self._block_max)))
        skipped_weights[query_idx[~scan], long_idx[~scan]] = queries.weights[~scan]

        block_best = partial_scores.max(axis=2)
        max_gain = skipped_weights.astype(np.float32) @ self._block_max * _BOUND_MARGIN
        lower_bound = (
            np.partition(block_best, -k, axis=1)[:, -k]
            if self._blocks >= k
            else np.zeros(n_queries)
        )
        threshold = lower_bound[:, None] - max_gain - 1e-11
        query, block = np.nonzero(
            (block_best >= threshold) & (block_best + max_gain > 0)
        )
        pair_idx, slot = np.nonzero(
            partial_scores[query, block] >= threshold[query, block, None]
        )
        query, block = query[pair_idx], block[pair_idx]
        entry = block * _BLOCK_SIZE + slot
        cosine = (
            partial_scores[query, block, slot]
            + self._complete(skipped_weights, query, entry)
        ).round(12)

        order = np.lexsort((-cosine, query))
        top_k = order[
            (np.arange(len(order)) - np.searchsorted(query, query) < k)
            & (cosine[order] > 0)
        ]
        return (
            entry[top_k],
            cosine[top_k],
            np.bincount(query[top_k], minlength=n_queries),
        )

    def _read_lists(
        self,
        n_queries: int,
        query_idx: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Scan the posting lists of `terms` and return partial scores indexed by query, block and slot in the block."""
        scores = np.zeros(n_queries * self._blocks * _BLOCK_SIZE)
        sizes = self._postings.sizes(terms)
        for batch in slices(sizes, _POSTINGS_PER_BATCH):
            postings = self._postings.take(terms[batch])
            flat_idx = (
                np.repeat(query_idx[batch] * (self._blocks * _BLOCK_SIZE), sizes[batch])
                + postings.columns
            )
            np.add.at(
                scores,
                flat_idx,
                np.repeat(weights[batch], sizes[batch]) * postings.weights,
            )
        return scores.reshape(n_queries, self._blocks, _BLOCK_SIZE)

    def _complete(
        self, skipped_weights: np.ndarray, query: np.ndarray, entry: np.ndarray
    ) -> np.ndarray:
        """Return the skipped terms' contribution to the score of each (query, entry) pair."""
        contributions = np.zeros(len(entry))
        for batch in slices(self._long_terms_of.sizes(entry), _POSTINGS_PER_BATCH):
            long_idx, weights, offsets = self._long_terms_of.take(entry[batch])
            pair_idx = parent_indices(offsets)
            contributions[batch] = np.bincount(
                pair_idx,
                weights * skipped_weights[query[batch][pair_idx], long_idx],
                len(offsets) - 1,
            )
        return contributions
