"""Histogram-based gradient-boosted regression trees with squared error loss, trained on all rows.

Each tree is fitted on the residuals of all previous trees and can split on any feature, using at most one pass per
level. MLlib's `GBTRegressor` works the same way, but has no L2 regularization, computes its bins from a sample and
cannot share passes between models.

Histograms stay on the executors: each pass shuffles them by model and collects only the selected splits. Training
takes hundreds of passes, so it runs on an RDD of cached blocks to avoid query planning and row conversion.

Early stopping selects the number of trees without withholding rows from the final model: a validation model (its
"twin") is trained alongside it on 80% of the rows, and the final model is truncated at the iteration where the
validation model had the lowest error on the remaining 20%.
"""

import itertools
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adprism.functions.sampling import seeded_uniform
from adprism.functions.sql import array, aliased_columns
from adprism.models.bins import compute_bin_edges
from adprism.models.histograms import node_histograms
from adprism.models.passes import (
    SLICE_ROWS,
    from_fixed_point,
    iter_slices,
    settle_worker,
    repartition_by_key,
    task_count,
    to_fixed_point,
    to_matrix,
    to_vectors,
)
from adprism.workspace import get_checkpoint_folder

_MIN_TASK_ROWS = 20_000
# Sentinel threshold: no bin index exceeds it, so the node sends every row to its left child.
_NO_SPLIT = 255
# Cached residuals are updated once per this many trees. In between, every pass reapplies the pending trees.
_TREES_PER_UPDATE = 20
_VALIDATION_FRACTION = 0.2
# Above this many tasks, histograms are aggregated in two stages.
_MAX_MERGED_AT_ONCE = 64
# A tree's first pass also builds histograms for this many candidate root splits, divided among the fits. This saves
# a pass when the actual root splits are among the candidates, and does not affect the resulting trees.
_ROOT_GUESSES = 6
_BLOCKS_PER_SWEEP = 24

# A block of training rows, with rows on the last axis: (bins by feature, residuals by slot, validation mask).
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# The (feature, threshold) of every node in the top levels of a tree, in level order.
_Splits = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters.

    Training stops at `n_trees`, or after `patience` trees with no improvement in validation error. Leaf size is
    unconstrained by default because the L2 penalty already shrinks the values of small leaves.
    """

    n_trees: int = 300
    patience: int = 20
    depth: int = 3
    rate: float = 0.05
    l2: float = 1.0
    min_leaf_rows: int = 1
    n_bins: int = 255


class TargetSpec(NamedTuple):
    """A model's label column and the number of leading features it may use."""

    label: str
    n_features: int


class Ensemble(NamedTuple):
    """Complete binary trees, one per array row, with nodes in level order. Values above a threshold go right."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    @property
    def depth(self) -> int:
        return self.cuts.shape[1].bit_length()

    def trees(self, start: int, stop: int) -> "Ensemble":
        """Return a view of the trees in [start, stop). The base score is included only when `start` is 0."""
        return Ensemble(
            0.0 if start else self.base, *(values[start:stop] for values in self[1:])
        )


class _FitState(NamedTuple):
    """Training state of one model. `slot` is its residuals row; `offsets` locates each feature's histogram bins."""

    slot: int
    is_twin: bool
    offsets: np.ndarray
    ensemble: Ensemble
    likely_roots: list[_Splits]


def predict_column(ensemble: Ensemble, features: str = "features") -> Column:
    """Return the ensemble's prediction for a column of feature arrays."""

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        predictions = [
            _predict(ensemble, to_matrix(rows).T.copy())
            for rows in iter_slices(vectors)
        ]
        return pa.array(np.concatenate(predictions))

    return predict(features)


def predict_with_swapped_features(
    ensemble: Ensemble, features: str, others: str, spans: Sequence[range]
) -> Column:
    """Return an array with one prediction per span, replacing that span of `features` with values from `others`."""

    def predict_slice(original: pa.Array, donor: pa.Array) -> pa.Array:
        original, donor = to_matrix(original).T.copy(), to_matrix(donor).T.copy()
        swapped = (
            np.concatenate(
                [
                    original[: span.start],
                    donor[span.start : span.stop],
                    original[span.stop :],
                ]
            )
            for span in spans
        )
        return to_vectors(
            np.column_stack(
                [_predict(ensemble, feature_matrix) for feature_matrix in swapped]
            )
        )

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array, donor_vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(predict_slice, iter_slices(vectors), iter_slices(donor_vectors)))
        )

    return predict(features, others)


def fit_ensembles(
    examples: DataFrame,
    key: str,
    n_rows: int,
    targets: Sequence[TargetSpec],
    params: BoostingParams,
    seed: int,
) -> list[Ensemble]:
    """Fit one ensemble per target on a materialized DataFrame with a unique key, `features` and the label columns."""
    if not 2 <= params.n_bins <= _NO_SPLIT:
        raise ValueError(f"the number of bins must be from 2 to {_NO_SPLIT}")
    n_tasks = task_count(examples.sparkSession, n_rows, _MIN_TASK_ROWS)
    edges = compute_bin_edges(
        examples.select("features"), n_rows, params.n_bins, n_tasks
    )
    offsets = np.cumsum([0, *(np.isfinite(edges).sum(axis=1) + 1)])
    labels = [target.label for target in targets] * 2

    def to_binned_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in iter_slices(batch)):
            bins = np.array(
                list(map(np.searchsorted, edges, to_matrix(rows["features"]).T)),
                np.uint8,
            )
            block = (
                bins,
                to_matrix(rows["residuals"]).T,
                rows["held_out"].to_numpy(zero_copy_only=False),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    state_cols = aliased_columns(
        residuals=array(labels),
        held_out=f"{seeded_uniform(seed, key)} <= {_VALIDATION_FRACTION}",
    )
    blocks_df = (
        repartition_by_key(examples, key, n_tasks)
        .select("features", *state_cols)
        .mapInArrow(to_binned_blocks, "block binary")
    )
    get_checkpoint_folder(examples.sparkSession)
    blocks = _stored(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))

    def sum_labels(partition: Iterable[_Block]) -> Iterator[np.ndarray]:
        yield to_fixed_point(
            sum(
                (residuals.sum(axis=1) for _, residuals, _ in partition),
                np.zeros(len(labels)),
            ),
            n_tasks,
        )

    means = from_fixed_point(blocks.mapPartitions(sum_labels).sum()) / n_rows
    fits = [
        _FitState(
            slot,
            slot >= len(targets),
            offsets[: target.n_features + 1],
            _init_ensemble(means[slot], params),
            [],
        )
        for slot, target in enumerate([*targets, *targets])
    ]
    ensembles = [
        fits[target_idx].ensemble.trees(0, n_trees)
        for target_idx, n_trees in enumerate(_boost(blocks, fits, params))
    ]

    # Convert thresholds from bin indices to feature values. The last bin's edge is infinity, which means no split.
    last_bin = params.n_bins - 1
    return [
        ensemble._replace(
            cuts=edges[ensemble.features, np.minimum(ensemble.cuts, last_bin)]
        )
        for ensemble in ensembles
    ]


def _boost(blocks: RDD, fits: Sequence[_FitState], params: BoostingParams) -> list[int]:
    """Run boosting with early stopping and return the number of trees to keep for each target.

    `fits` must list the final models first, followed by their validation models. Unpersists `blocks` on exit.
    """
    errors = [[] for fit in fits if fit.is_twin]
    try:
        for tree_idx in range(params.n_trees):
            first_pending = tree_idx - tree_idx % _TREES_PER_UPDATE
            pending_fits = [
                fit._replace(ensemble=fit.ensemble.trees(first_pending, tree_idx + 1))
                for fit in fits
            ]
            for fit, error in zip(
                pending_fits,
                _grow_last_trees(blocks, pending_fits, params),
                strict=True,
            ):
                if fit.is_twin:
                    errors[fit.slot % len(errors)].append(error)
            fits = [
                fit
                for fit in fits
                if tree_idx - np.argmin(errors[fit.slot % len(errors)])
                < params.patience
            ]
            if not fits:
                break
            if tree_idx + 1 == first_pending + _TREES_PER_UPDATE:
                # Cache the blocks already coalesced to avoid concatenating them again in every pass.
                coalesced = (
                    blocks
                    if blocks.getNumPartitions() == 1
                    else blocks.mapPartitions(_coalesce_blocks)
                )
                previous_blocks, blocks = blocks, _stored(
                    coalesced.map(partial(_update_residuals, pending_fits))
                )
                previous_blocks.unpersist()
    finally:
        blocks.unpersist()
    active_slots = {fit.slot for fit in fits}
    return [
        len(history) if slot in active_slots else max(int(np.argmin(history)), 1)
        for slot, history in enumerate(errors)
    ]


def _init_ensemble(base: float, params: BoostingParams) -> Ensemble:
    node_shape = (params.n_trees, 2**params.depth - 1)
    leaf_shape = (params.n_trees, 2**params.depth)
    return Ensemble(
        base,
        np.zeros(node_shape, np.int32),
        np.full(node_shape, _NO_SPLIT, np.uint8),
        np.zeros(leaf_shape),
    )


def _stored(blocks: RDD) -> RDD:
    """Persist and checkpoint the blocks so that losing an executor does not recompute earlier trees.

    The blocks are already bytes, so they are cached deserialized. A serialized cache would copy them in every pass.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
    blocks.count()
    return blocks


def _grow_last_trees(
    blocks: RDD, fits: Sequence[_FitState], params: BoostingParams
) -> list[float]:
    """Grow each fit's last tree in place and return each fit's validation squared error before adding that tree."""
    if blocks.getNumPartitions() == 1:
        trees = blocks.mapPartitions(
            partial(_grow_in_single_task, fits=fits, params=params)
        ).collect()
    else:
        trees = _grow_distributed(blocks, fits, params)
    for fit, tree in zip(fits, trees, strict=True):
        fit.ensemble.features[-1], fit.ensemble.cuts[-1] = zip(
            *tree["splits"], strict=True
        )
        fit.ensemble.leaf_values[-1] = tree["leaf_values"]
        fit.likely_roots[:] = tree["likely_roots"]
    return [tree["error"] for tree in trees]


def _grow_distributed(
    blocks: RDD, fits: Sequence[_FitState], params: BoostingParams
) -> list[dict]:
    """Grow one tree per fit, level by level, reusing the shuffle output of earlier passes for the upper levels."""
    n_tasks = blocks.getNumPartitions()
    offsets = [fit.offsets for fit in fits]
    all_histograms = None
    pending_splits = [
        [(), *fit.likely_roots[: _ROOT_GUESSES // len(fits)]] for fit in fits
    ]
    while any(pending_splits):
        histograms = blocks.mapPartitions(
            partial(_build_histograms, fits, pending_splits, n_tasks)
        )
        if n_tasks > _MAX_MERGED_AT_ONCE:
            histograms = _merge_histograms_in_groups(histograms, math.isqrt(n_tasks))
        histograms_by_fit = histograms.partitionBy(len(fits))
        all_histograms = (
            histograms_by_fit
            if all_histograms is None
            else all_histograms.union(histograms_by_fit)
        )
        trees = all_histograms.mapPartitions(
            partial(_build_trees, offsets, params)
        ).collect()
        pending_splits = [
            [] if "leaf_values" in tree else [tree["splits"]] for tree in trees
        ]
    return trees


def _grow_in_single_task(
    blocks: Iterable[_Block], fits: Sequence[_FitState], params: BoostingParams
) -> list[dict]:
    """Grow one tree per fit from a single partition, which needs no histogram shuffle."""
    blocks, histograms, pending_splits = (
        [_update_residuals(fits, block) for block in blocks],
        [],
        [() for _ in fits],
    )
    for _ in range(params.depth):
        histograms += _build_level_histograms(fits, pending_splits, blocks)
        trees = _build_trees([fit.offsets for fit in fits], params, histograms)
        pending_splits = [tree["splits"] for tree in trees]
    return trees


def _update_residuals(fits: Sequence[_FitState], block: _Block) -> _Block:
    bins, residuals, held_out = block
    residuals = residuals.copy()
    for fit in fits:
        residuals[fit.slot] -= _predict(fit.ensemble, bins)
    return bins, residuals, held_out


def _build_histograms(
    fits: Sequence[_FitState],
    wanted: Sequence[Sequence[_Splits]],
    n_tasks: int,
    blocks: Iterable[_Block],
) -> Iterator[tuple]:
    """Yield a histogram and the validation error for each fit and each of its partial trees in `wanted`.

    A histogram holds residual sums and row counts by (left child, bin). Right children are omitted because they can
    be derived by subtracting the left child from the parent.
    """
    settle_worker()
    totals, errors = {}, np.zeros(len(fits))
    pending_fits = [
        (fit_idx, fits[fit_idx], candidates)
        for fit_idx, candidates in enumerate(wanted)
        if candidates
    ]
    for block in _coalesce_blocks(blocks):
        bins, residuals, held_out = _update_residuals(fits, block)
        errors += [
            np.square(residuals[fit.slot].compress(held_out)).sum() for fit in fits
        ]
        for fit_idx, fit, candidates in pending_fits:
            assignments = [
                _assign_left_nodes(fit, splits, bins, held_out) for splits in candidates
            ]
            node_counts = list(map(_n_left_nodes, candidates))
            histograms = node_histograms(
                bins,
                np.diff(fit.offsets).tolist(),
                residuals[fit.slot],
                assignments,
                node_counts,
            )
            for splits, histogram in zip(candidates, histograms, strict=True):
                totals[fit_idx, splits] = totals.get((fit_idx, splits), 0) + histogram
    for (fit_idx, splits), histogram in totals.items():
        yield fit_idx, (
            splits,
            _encode_histogram(*histogram.reshape(2, -1), errors[fit_idx], n_tasks),
        )


def _coalesce_blocks(blocks: Iterable[_Block]) -> Iterator[_Block]:
    """Concatenate small blocks so that rows far outnumber a feature's bins, amortizing the per-bin cost of a scan.

    Blocks larger than a slice are already coalesced and pass through unchanged.
    """
    for is_coalesced, group in itertools.groupby(
        blocks, lambda block: len(block[-1]) > SLICE_ROWS
    ):
        if is_coalesced:
            yield from group
        else:
            while chunk := list(itertools.islice(group, _BLOCKS_PER_SWEEP)):
                yield tuple(
                    np.concatenate(arrays, axis=-1)
                    for arrays in zip(*chunk, strict=True)
                )


def _build_level_histograms(
    fits: Sequence[_FitState], wanted: Sequence[_Splits], blocks: Iterable[_Block]
) -> Iterator[tuple]:
    """Yield histograms for one level of each fit, as a variant of `_build_histograms` for small inputs.

    Residuals must already be up to date, and are not quantized.
    """
    sums = [
        np.zeros(_n_left_nodes(splits) * fit.offsets[-1])
        for fit, splits in zip(fits, wanted, strict=True)
    ]
    counts = [np.zeros(len(fit_sums), np.int64) for fit_sums in sums]
    errors = np.zeros(len(fits))
    feature_offsets = max((fit.offsets for fit in fits), key=len)[:-1]
    for bins, residuals, held_out in blocks:
        errors += [np.square(residuals[fit.slot, held_out]).sum() for fit in fits]
        all_flat_bins = (
            np.ascontiguousarray(bins[: len(feature_offsets)].T) + feature_offsets
        )
        for fit, splits, fit_sums, fit_counts in zip(
            fits, wanted, sums, counts, strict=True
        ):
            nodes = _assign_left_nodes(fit, splits, bins, held_out)
            active_rows = np.flatnonzero(nodes)
            flat_bins = all_flat_bins[active_rows, : len(fit.offsets) - 1]
            if len(splits) > 1:
                flat_bins += (nodes[active_rows, None] - 1) * fit.offsets[-1]
            fit_sums += np.bincount(
                flat_bins.ravel(),
                residuals[fit.slot, active_rows].repeat(flat_bins.shape[1]),
                len(fit_sums),
            )
            np.add.at(fit_counts, flat_bins.ravel(), 1)
    for fit_idx, splits in enumerate(wanted):
        yield fit_idx, (
            splits,
            _encode_histogram(sums[fit_idx], counts[fit_idx], errors[fit_idx], 1),
        )


def _n_left_nodes(splits: _Splits) -> int:
    return max((len(splits) + 1) // 2, 1)


def _assign_left_nodes(
    fit: _FitState, splits: _Splits, bins: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of the left child each row reaches, or 0 if it goes right or is held out of this fit."""
    nodes = _assign_nodes(splits, bins)
    return (nodes // 2 + 1) * ((nodes & 1 == 0) & ~(held_out & fit.is_twin))


def _encode_histogram(
    sums: np.ndarray, counts: np.ndarray, error: float, n_tasks: int
) -> list[np.ndarray]:
    parts = (
        *to_fixed_point(sums, n_tasks),
        counts.astype(np.int64),
        to_fixed_point(error, n_tasks),
    )
    return [_downcast_integers(part) for part in parts]


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer type that holds the values, to reduce shuffle size."""
    return numbers.astype(np.min_scalar_type(-np.abs(numbers).max() - 1))


def _add_histograms(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.add(a, b, dtype=np.int64) for a, b in zip(some, others, strict=True)]


def _merge_histograms_in_groups(histograms: RDD, n_groups: int) -> RDD:
    def add_salt(partition_idx: int, partition: Iterable[tuple]) -> Iterator[tuple]:
        return (
            ((fit_idx, splits, partition_idx % n_groups), encoded)
            for fit_idx, (splits, encoded) in partition
        )

    def remove_salt(partition: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (fit_idx, (splits, encoded)) for (fit_idx, splits, _), encoded in partition
        )

    return (
        histograms.mapPartitionsWithIndex(add_salt)
        .reduceByKey(_add_histograms, n_groups)
        .mapPartitions(remove_salt)
    )


def _build_trees(
    offsets: Sequence[np.ndarray], params: BoostingParams, measured: Iterable[tuple]
) -> list[dict]:
    """Merge the partial histograms from `_build_histograms` and build the last tree of each fit they cover."""
    settle_worker()
    totals = {}
    for fit_idx, (splits, encoded) in measured:
        fit_totals = totals.setdefault(fit_idx, {})
        fit_totals[splits] = (
            _add_histograms(fit_totals[splits], encoded)
            if splits in fit_totals
            else encoded
        )
    return [
        _build_tree(totals[fit_idx], offsets[fit_idx], params)
        for fit_idx in sorted(totals)
    ]


def _build_tree(
    totals: dict[_Splits, list[np.ndarray]], offsets: np.ndarray, params: BoostingParams
) -> dict:
    """Return a dict with the tree's `splits`, as deep as the available histograms allow.

    A complete tree also includes its `leaf_values`, the validation `error` before adding it, and the candidate root
    splits for the next tree (`likely_roots`).
    """
    splits, histogram = (), None
    for _ in range(params.depth):
        if splits not in totals:
            return {"splits": splits}
        *sums, counts, error = totals[splits]
        left = np.array([from_fixed_point(sums), counts]).reshape(2, -1, offsets[-1])
        histogram = _interleave_children(left, histogram - left) if splits else left
        features, cuts, (sums, counts) = _find_best_splits(histogram, offsets, params)
        splits += tuple(zip(features.tolist(), cuts.tolist(), strict=True))
    leaf_values = params.rate * sums * (counts > 0) / np.maximum(counts + params.l2, 1)
    root_candidates = _predict_root_splits(
        histogram,
        zip(features, cuts, leaf_values.reshape(-1, 2), strict=True),
        offsets,
        params,
    )
    return {
        "splits": splits,
        "leaf_values": leaf_values,
        "error": from_fixed_point(error),
        "likely_roots": root_candidates,
    }


def _predict_root_splits(
    histogram: np.ndarray,
    last_level: Iterable[tuple],
    offsets: np.ndarray,
    params: BoostingParams,
) -> list[_Splits]:
    """Return the best candidate root splits for the next tree, based on the estimated residuals after this one.

    `last_level` holds the (feature, threshold, leaf values) of each final split. In the bins of all other features,
    a node's rows are assumed to divide between its two leaves in the same proportion as in the node overall.
    """
    residual_histogram = histogram.sum(axis=1, keepdims=True)
    for counts, (feature, cut, leaf_values) in zip(
        histogram[1], last_level, strict=True
    ):
        feature_bins = np.arange(offsets[feature], offsets[feature + 1])
        feature_prediction_sums = counts[feature_bins] * np.where(
            feature_bins - feature_bins[0] <= cut, *leaf_values
        )
        prediction_sums = (
            counts * feature_prediction_sums.sum() / max(counts[feature_bins].sum(), 1)
        )
        prediction_sums[feature_bins] = feature_prediction_sums
        residual_histogram[0] -= prediction_sums
    (gains,), _, _ = _split_gains(residual_histogram, offsets, params)
    best_bins = np.argsort(-gains)[:_ROOT_GUESSES]
    features = np.searchsorted(offsets, best_bins, "right") - 1
    return [
        (split,)
        for split in zip(
            features.tolist(), (best_bins - offsets[features]).tolist(), strict=True
        )
    ]


def _split_gains(
    histogram: np.ndarray, offsets: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the regularized gain of splitting each node after each bin, along with the left and right totals."""
    cumulative = histogram.cumsum(axis=-1)
    left = cumulative - np.repeat(
        (cumulative - histogram)[..., offsets[:-1]], np.diff(offsets), axis=-1
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(residual_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return residual_sums**2 / np.maximum(counts + params.l2, 1)

    is_valid = np.minimum(left[1], right[1]) >= params.min_leaf_rows
    return (
        np.where(
            is_valid, score_node(*left) + score_node(*right) - score_node(*parent), 0
        ),
        left,
        right,
    )


def _find_best_splits(
    histogram: np.ndarray, offsets: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature and bin threshold with the highest gain for each node, along with its children's totals."""
    gains, left, right = _split_gains(histogram, offsets, params)
    has_gain = gains.max(axis=-1) > 0
    best_bin = np.where(has_gain, gains.argmax(axis=-1), offsets[-1] - 1)
    node = np.arange(len(gains))
    feature = np.searchsorted(offsets, best_bin, "right") - 1
    cut = np.where(has_gain, best_bin - offsets[feature], _NO_SPLIT)
    return (
        feature,
        cut,
        _interleave_children(left[:, node, best_bin], right[:, node, best_bin]),
    )


def _interleave_children(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Interleave left and right children along the second axis to form the next level."""
    return np.stack([left, right], axis=2).reshape(len(left), -1, *left.shape[2:])


def _nodes(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def _assign_nodes(splits: _Splits, bins: np.ndarray) -> np.ndarray:
    features, cuts = np.array(splits, np.intp).reshape(-1, 2).T
    return _traverse_trees(
        features[None], cuts[None].astype(bins.dtype), bins, len(splits).bit_length()
    )[0]


def _traverse_trees(
    features: np.ndarray, cuts: np.ndarray, feature_matrix: np.ndarray, levels: int
) -> np.ndarray:
    """Return the node each row reaches in each tree at depth `levels`, indexed from the left within that level."""
    nodes = np.zeros((len(features), feature_matrix.shape[1]), np.uint8)
    for level in range(levels):
        goes_right = (
            feature_matrix[features[:, _nodes(level)]] > cuts[:, _nodes(level), None]
        )
        goes_right &= nodes[:, None, :] == np.arange(2**level, dtype=np.uint8)[:, None]
        nodes += nodes
        nodes += goes_right.any(axis=1).view(np.uint8)
    return nodes


def _predict(ensemble: Ensemble, feature_matrix: np.ndarray) -> np.ndarray:
    predictions = np.full(feature_matrix.shape[1], ensemble.base)
    leaves = _traverse_trees(
        ensemble.features, ensemble.cuts, feature_matrix, ensemble.depth
    )
    for leaf_values, leaf_indices in zip(ensemble.leaf_values, leaves, strict=True):
        predictions += leaf_values.take(leaf_indices)
    return predictions
