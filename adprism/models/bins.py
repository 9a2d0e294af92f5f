"""Quantile binning of feature values, based on their exact ranks across all rows.

Each feature's values are range-partitioned and shuffled as arrays rather than one row per value, then each range is
ranked independently. Range boundaries come from a sample and do not affect the resulting bins.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adprism.functions.sql import columns, aliased_columns
from adprism.models.passes import to_matrix
from adprism.workspace import materialize

_RANGE_ROWS = 500_000
_SAMPLES_PER_RANGE = 20


def compute_bin_edges(
    vectors: DataFrame, n_rows: int, n_bins: int, n_tasks: int
) -> np.ndarray:
    """Return the upper bin edges for each feature in the `features` array column. Unused bins have infinite edges.

    A feature with at most `n_bins` distinct values gets one bin per value. Otherwise bins are split at the quantiles.
    """

    def find_quantile_runs(group: pa.Table) -> pa.Table:
        """Group one range's values into runs by quantile, or one run per value if at most `n_bins` are distinct."""
        values, inverse = np.unique(
            group["values"].combine_chunks().flatten(), return_inverse=True
        )
        counts = np.bincount(inverse, group["ties"].combine_chunks().flatten()).astype(
            np.int64
        )
        quantile = (
            (group["below"][0].as_py() + counts.cumsum() - counts)
            * n_bins
            // group["overall"][0].as_py()
        )
        starts = np.flatnonzero(
            (np.diff(quantile, prepend=-1) > 0) | (len(values) <= n_bins)
        )
        stops = np.append(starts[1:], len(values))
        run_cols = {
            "quantile": quantile[starts],
            "low": values[starts],
            "high": values[stops - 1],
            "n": stops - starts,
        }
        return pa.table(
            {"feature": np.full(len(starts), group["feature"][0].as_py()), **run_cols}
        )

    value_counts = materialize(_count_values_by_range(vectors, n_rows))
    range_sizes = value_counts.groupBy("feature", "part").agg(
        *aliased_columns(n="sum(n)")
    )
    running_total, feature_total = (
        f"sum(n) OVER (PARTITION BY feature {order})" for order in ("ORDER BY part", "")
    )
    rank_offsets = range_sizes.select(
        "feature",
        "part",
        *aliased_columns(below=f"{running_total} - n", overall=feature_total),
    )
    ranges = (
        value_counts.repartition(n_tasks, "feature", "part")
        .join(rank_offsets, ["feature", "part"])
        .groupBy("feature", "part")
    )
    runs = ranges.applyInArrow(
        find_quantile_runs,
        "feature long, quantile long, low double, high double, n long",
    )
    binned = runs.withColumns(
        columns(bin=f"if({feature_total} <= {n_bins}, low, quantile)")
    )
    bins = binned.groupBy("feature", "bin").agg(
        *aliased_columns(low="min(low)", high="max(high)")
    )
    bins = bins.toArrow().sort_by([("feature", "ascending"), ("bin", "ascending")])

    feature, low, high = (bins[name].to_numpy() for name in ("feature", "low", "high"))
    edges = np.full((feature[-1] + 1, n_bins), np.inf)
    split_idx = np.flatnonzero(feature[:-1] == feature[1:])
    bin_idx = split_idx - np.searchsorted(feature, feature[split_idx])
    edges[feature[split_idx], bin_idx] = (high[split_idx] + low[split_idx + 1]) / 2
    return edges


def _count_values_by_range(vectors: DataFrame, n_rows: int) -> DataFrame:
    """Count values per batch, `feature` and range partition (`part`).

    Each row holds the distinct non-null `values`, their counts (`ties`) and the total count (`n`).
    """
    n_ranges, bounds = math.ceil(n_rows / _RANGE_ROWS), {}
    if n_ranges > 1:
        sample = vectors.sample(
            min(n_ranges * _SAMPLES_PER_RANGE / n_rows, 1.0), seed=0
        ).toArrow()["features"]
        sorted_sample = np.sort(to_matrix(sample.combine_chunks()), axis=0)
        bounds = dict(
            enumerate(sorted_sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].T)
        )

    def partition_by_range(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_values = batch["features"].flatten()
            n_features = len(flat_values) // max(len(batch), 1)
            for feature in range(n_features):
                feature_values = (
                    flat_values.take(np.arange(feature, len(flat_values), n_features))
                    .drop_null()
                    .to_numpy()
                )
                values, counts = np.unique(feature_values, return_counts=True)
                range_ids, starts = np.unique(
                    np.searchsorted(bounds.get(feature, []), values), return_index=True
                )
                offsets = np.append(starts, len(values)).astype(np.int32)
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, array)
                    for array in (values.astype(float), counts)
                ]
                fields = (
                    np.full(len(range_ids), feature),
                    range_ids,
                    *list_arrays,
                    np.add.reduceat(counts, starts),
                )
                yield pa.record_batch(
                    list(fields), ["feature", "part", "values", "ties", "n"]
                )

    return vectors.mapInArrow(
        partition_by_range,
        "feature long, part long, values array<double>, ties array<long>, n long",
    )
