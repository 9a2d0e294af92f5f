"""Exact top-k inner-product search by distributed histogram selection.

Query blocks are cogrouped with candidate blocks and every pair is scored, without sorting or shuffling all scores.
Each pass builds a histogram of a query's scores over the range known to contain its k-th highest score, and the
merged histogram narrows that range 512-fold. Once the range is a single value, a final pass keeps the scores at or
above that threshold.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adprism.functions.sql import columns, aliased_columns
from adprism.llm.vectors import as_matrix, top_k_hits, clean_vectors
from adprism.workspace import materialize

_BITS_PER_PASS = 9
_MAX_SCORES_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 1024
_EXCLUDED_SCORE = -(2**62)


class _ScoreTile(NamedTuple):
    """Score matrix for a batch of queries against a block of candidates sorted by id."""

    query_ids: np.ndarray
    floors: np.ndarray
    needed: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top k `vectors` as (query_id, rank, vec_id, score), breaking ties by smaller id.

    Both inputs have the schema (vec_id, embedding) and are filtered with `clean_vectors`. A query never matches its
    own id. Each component x is quantised to floor(`scale` * x), so scores are exact integers, and shorter vectors are
    zero-padded. An empty input yields no rows. Raises ValueError if any query-candidate score might not fit in 60 bits.
    """
    vectors, queries = (_quantise_vectors(df, scale) for df in (vectors, queries))
    stats = [_collect_vector_stats(df) for df in (vectors, queries)]
    (n_vectors, n_queries), widths, top_norms = zip(*stats)
    pairs = itertools.product(*top_norms)
    score_bound = max(
        (
            vector.norm * query.norm
            for vector, query in pairs
            if vector.vec_id != query.vec_id
        ),
        default=0,
    )
    if not score_bound < 2**60:
        raise ValueError("the vectors are too large for 64-bit scores; lower the scale")
    # By the Cauchy-Schwarz inequality, every score fits in a signed integer of this many bits.
    bits = int(score_bound * (1 + 1e-9) + 1).bit_length() + 1

    min_blocks = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // _MIN_BLOCK_ROWS,
    )
    n_vector_blocks = max(1 + n_vectors // block_rows, min_blocks)
    n_query_blocks = 1 + n_queries // block_rows
    iter_tiles = partial(
        _iter_score_tiles, max(widths), np.float64 if bits <= 53 else np.int64
    )

    def map_tiles(
        search_state: DataFrame,
        reduce: Callable[[_ScoreTile], list[np.ndarray]],
        *names: str,
    ) -> DataFrame:
        def process_block_pair(
            query_block: pa.Table, vector_block: pa.Table
        ) -> pa.Table:
            batches = [
                pa.record_batch(reduce(tile), names)
                for tile in iter_tiles(query_block, vector_block)
            ]
            return pa.Table.from_batches(
                batches, pa.schema(dict.fromkeys(names, pa.int64()))
            )

        left = search_state.withColumns(
            {
                "row": _assign_block(n_query_blocks),
                "column": _explode_blocks(n_vector_blocks),
            }
        )
        right = vectors.withColumns(
            {
                "row": _explode_blocks(n_query_blocks),
                "column": _assign_block(n_vector_blocks),
            }
        )
        cogrouped = left.groupBy("row", "column").cogroup(
            right.groupBy("row", "column")
        )
        return cogrouped.applyInArrow(
            process_block_pair, ", ".join(f"{name} long" for name in names)
        )

    # Invariant: the k-th highest score is in [floor, floor + 2^bits) and has rank `needed` within that range.
    search_state = queries.withColumns(
        columns(floor=f"{-(1 << bits - 1)}L", needed=f"{k}L")
    )
    while bits:
        shift = max(bits - _BITS_PER_PASS, 0)
        histograms = map_tiles(
            search_state,
            partial(_build_score_histograms, bits, shift),
            "vec_id",
            "bin",
            "scores",
        )
        search_state, bits = (
            materialize(_narrow_score_ranges(search_state, histograms, shift)),
            shift,
        )
    return top_k_hits(
        map_tiles(
            search_state, _select_top_k_candidates, "query_id", "vec_id", "score"
        ),
        k,
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return materialize(clean_vectors(vectors).withColumn("embedding", quantised))


def _collect_vector_stats(vectors: DataFrame) -> tuple[int, int, list[Row]]:
    """Return the row count, the maximum dimension, and the `vec_id` and `norm` of the two largest-norm vectors."""
    norm = aliased_columns(
        norm="sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    )
    n_rows, width = vectors.selectExpr("count(*)", "max(size(embedding))").first()
    return (
        n_rows,
        width or 0,
        vectors.select("vec_id", *norm).orderBy(F.desc("norm")).take(2),
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_blocks))


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _iter_score_tiles(
    width: int, exact_type: type, queries: pa.Table, vectors: pa.Table
) -> Iterator[_ScoreTile]:
    if not len(queries) or not len(vectors):
        return
    vectors = vectors.sort_by("vec_id")
    vec_ids = vectors["vec_id"].to_numpy()
    candidates = as_matrix(vectors["embedding"], width, exact_type)
    for batch in queries.to_batches(
        max(1, _MAX_SCORES_PER_BATCH // max(len(vectors), 1 << _BITS_PER_PASS))
    ):
        query_ids, floors, needed = (
            batch[name].to_numpy() for name in ("vec_id", "floor", "needed")
        )
        scores = as_matrix(batch["embedding"], width, exact_type) @ candidates.T
        scores[query_ids[:, None] == vec_ids] = _EXCLUDED_SCORE
        yield _ScoreTile(
            query_ids,
            floors[:, None],
            needed[:, None],
            vec_ids,
            scores.astype(np.int64),
        )


def _build_score_histograms(
    bits: int, shift: int, strip: _ScoreTile
) -> list[np.ndarray]:
    """Count scores by query and bin, pruning bins that are too low to contain the k-th highest score."""
    n_bins = 1 << bits - shift
    # Underflow and overflow bins collect the out-of-range scores.
    bin_ids = np.clip((strip.scores - strip.floors >> shift) + 1, 0, n_bins + 1)
    bin_ids += np.arange(len(bin_ids))[:, None] * (n_bins + 2)
    counts = np.bincount(
        bin_ids.ravel(), minlength=len(bin_ids) * (n_bins + 2)
    ).reshape(len(bin_ids), -1)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < strip.needed))
    return [strip.query_ids[query_idx], bin_idx, counts[query_idx, bin_idx]]


def _narrow_score_ranges(
    search_state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    merged = histograms.groupBy("vec_id", "bin").agg(
        *aliased_columns(scores="sum(scores)")
    )
    cumulative = merged.withColumns(
        columns(
            above="sum(scores) OVER (PARTITION BY vec_id ORDER BY bin DESC) - scores"
        )
    )
    top_bins = cumulative.join(
        search_state.select("vec_id", "needed"), "vec_id"
    ).filter("above < needed")
    threshold_bins = top_bins.groupBy("vec_id").agg(
        *aliased_columns(bin="min(bin)", above="max(above)")
    )
    narrowed_cols = aliased_columns(
        floor=f"floor + shiftleft(bin, {shift})", needed="needed - above"
    )
    return search_state.join(threshold_bins, "vec_id").select(
        "vec_id", "embedding", *narrowed_cols
    )


def _select_top_k_candidates(strip: _ScoreTile) -> list[np.ndarray]:
    """Select the scores above the k-th highest, plus up to `needed` scores tied with it, smallest ids first."""
    is_tied = strip.scores == strip.floors
    query_idx, vec_idx = np.nonzero(
        (strip.scores > strip.floors)
        | (is_tied & (is_tied.cumsum(axis=1) <= strip.needed))
    )
    return [
        strip.query_ids[query_idx],
        strip.vec_ids[vec_idx],
        strip.scores[query_idx, vec_idx],
    ]
