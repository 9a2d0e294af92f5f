"""Approximate nearest neighbour search by cosine similarity, using windows along shifted Hilbert curves.

Vectors and queries are range-partitioned by their key on each curve and assigned a position along it. Each query
is compared with the vectors within a window of its positions, using int8-quantized components. This gives lower
and upper bounds on each cosine, and every top-k candidate is reranked on the original vectors. Where the bounds
prune too few candidates, as with near-duplicates, the whole page is scored on the original vectors instead. No
neighbour within a window is therefore missed.

The required window size depends on the data: a few dozen positions for clustered vectors, but a fixed fraction of
the dataset for unstructured ones. It is therefore calibrated by brute-force search on a sample of the queries.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.functions.text import digest
from adprism.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_binary_buffers,
)
from adprism.llm.hilbert import Curves
from adprism.llm.vectors import as_matrix, top_k_hits, clean_vectors
from adprism.operators.keys import salted_join
from adprism.operators.ordering import running_totals
from adprism.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BOUNDS_SCHEMA = "query_id long, vec_id long, low double, high double, curve int, page long, share int"
_BOUNDS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "low": pa.float64(),
        "high": pa.float64(),
        "curve": pa.int32(),
        "page": pa.int64(),
        "share": pa.int32(),
    }
)
_HIT_COLUMNS = ("vec_id", "score")
_TASK_KEYS = ["curve", "page", "share"]
_PAGE_SIZE_RANGE = range(256, 4097)
_SCORES_PER_BATCH = 1 << 21
# Upper bound on the floating-point error that summation order can introduce in a cosine.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the nearest neighbour search.

    The window is the smallest that reaches the target `recall` on a sample of at most `probes` queries, and spans
    at least `min_window` positions on each side. A page that yields more than `rerank_factor` * k candidates for a
    query is scored on the original vectors, and each task searches a page for about `readers_per_task` queries.
    These last two settings affect performance but not the result.
    """

    curves: int = 24
    recall: float = 0.95
    probes: int = 256
    min_window: int = 16
    rerank_factor: int = 4
    readers_per_task: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate k nearest neighbours in `vectors` as (query_id, rank, vec_id, score).

    Both inputs have the columns (vec_id, embedding). Only non-zero vectors that pass `clean_vectors` are used, and
    a query never matches its own id. The score is the exact cosine similarity, with shorter vectors zero-padded.
    Ties are broken by the smaller id. An empty input returns no rows.
    """
    vectors, queries = (
        clean_vectors(df).filter("exists(embedding, x -> x != 0)")
        for df in (vectors, queries)
    )
    # Duplicate queries share one search. Fetch one extra hit, because each of them must exclude its own id.
    fetch_k, queries = k + 1, materialize_as_parquet(queries)
    distinct_queries = queries.groupBy("embedding").agg(
        *aliased_columns(vec_id="min(vec_id)", is_query="true")
    )
    # Duplicate vectors have equal scores, so only their smallest ids need to be indexed.
    duplicate_rank = "row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
    indexed = (
        vectors.withColumn("copy", F.expr(duplicate_rank))
        .filter(f"copy <= {fetch_k}")
        .drop("copy")
    )
    points = materialize_as_parquet(
        indexed.withColumn("is_query", F.lit(False)).unionByName(distinct_queries)
    )

    dim, n_queries = points.selectExpr(
        "coalesce(max(size(embedding)), 1)", "count_if(is_query)"
    ).first()
    curves = Curves.draw(_mean_direction(points, dim), settings.curves, settings.seed)
    positions = _compute_curve_positions(points, curves)
    ground_truth = _find_probe_neighbours(points, dim, k, settings.probes)
    window = _calibrate_window(positions, ground_truth, settings)

    readers, entries = _assign_pages(positions, window)
    if n_queries > settings.readers_per_task:
        readers, entries = _salt_skewed_pages(
            readers, entries, settings.readers_per_task
        )
    bounds = _compute_score_bounds(
        readers, entries, dim, fetch_k, fetch_k * settings.rerank_factor
    )
    reranked = _rerank(bounds.filter("vec_id IS NOT NULL"), points, dim, fetch_k)
    rescored = _score_pages_exactly(
        bounds.filter("vec_id IS NULL"), entries, points, dim, fetch_k
    )
    hits = (
        reranked.union(rescored)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    hits_by_digest = (
        top_k_hits(hits, fetch_k)
        .join(_select_queries(points), "query_id")
        .select(*aliased_columns(asked=_vector_digest("query")), *_HIT_COLUMNS)
    )
    query_digests = queries.select(
        *aliased_columns(query_id="vec_id", asked=_vector_digest("embedding"))
    )
    query_hits = salted_join(
        query_digests,
        hits_by_digest,
        ["asked"],
        spread_by="query_id",
        how="inner",
        table_rows=fetch_k * n_queries,
    )
    neighbours = materialize_as_parquet(
        top_k_hits(query_hits.filter("vec_id <> query_id"), k)
    )

    n_recalled = neighbours.join(ground_truth, ["query_id", "vec_id"], "semi").count()
    logger.info(
        "windows of %d places found %d of the probes' %d neighbours",
        window,
        n_recalled,
        ground_truth.count(),
    )
    return neighbours


def _vector_digest(column: str) -> str:
    """Return a SQL digest that matches for vectors that `groupBy` treats as equal. Adding zero normalizes -0.0."""
    return digest(f"to_json(transform({column}, x -> x + 0D))")


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = as_matrix(vectors, dim)
    # Scale by the largest component first so that the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rowwise_cosine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of unit vectors.

    Unlike a matrix product, this gives a bit-identical result for a pair regardless of its position in the batch.
    """
    return (first * second).sum(axis=1).clip(-1, 1)


def _mean_direction(points: DataFrame, dim: int) -> np.ndarray:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _to_unit_vectors(batch["embedding"], dim).sum(axis=0)
            yield pa.record_batch(
                {
                    "axis": np.arange(dim),
                    "total": totals,
                    "vectors": np.full(dim, len(batch)),
                }
            )

    centroid = np.zeros(dim)
    partial_sums = points.select("embedding").mapInArrow(
        sum_batches, "axis long, total double, vectors long"
    )
    for axis, mean in (
        partial_sums.groupBy("axis").agg(F.sum("total") / F.sum("vectors")).collect()
    ):
        centroid[axis] = mean
    # Round away summation-order differences so that the curves do not depend on the partitioning.
    return centroid.round(6)


def _compute_curve_positions(points: DataFrame, curves: Curves) -> DataFrame:
    """Return one row per point and `curve`, with its int8-quantized `code` and its position, `place`.

    `place` is the running count of indexed vectors along the curve. `error` is the quantization error: the
    distance between the normalized point and its normalized code, rounded up.
    """
    dim = len(curves.centre)

    @F.arrow_udf("struct<code: binary, error: float, keys: array<long>>")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, dim)
        row_offsets = np.arange(len(vectors) + 1)
        codes = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - _normalize_codes(codes), axis=1).astype(
            np.float32
        )
        keys = curves.keys(unit_vectors)
        return to_struct_array(
            code=to_binary_array(codes, row_offsets * dim),
            error=np.nextafter(errors, np.float32(np.inf)),
            keys=to_list_array(keys.ravel(), row_offsets * keys.shape[1]),
        )

    encoded = materialize(
        points.select("vec_id", "is_query", encode("embedding").alias("encoded"))
    )
    keyed = encoded.selectExpr(
        "vec_id", "is_query", "posexplode(encoded.keys) AS (curve, key)"
    )
    ranked = running_totals(
        keyed,
        ["curve"],
        ["key", "vec_id", "is_query"],
        {"place": "bigint(NOT is_query)"},
    )
    positions = materialize_as_parquet(
        ranked.select("vec_id", "is_query", "curve", "place")
    )
    return positions.join(
        encoded.select("vec_id", "is_query", "encoded.code", "encoded.error"),
        ["vec_id", "is_query"],
    )


def _find_probe_neighbours(
    points: DataFrame, dim: int, k: int, max_probes: int
) -> DataFrame:
    sample = (
        points.filter("is_query")
        .orderBy(F.xxhash64("vec_id"))
        .limit(max_probes)
        .toArrow()
    )
    probe_ids = sample["vec_id"].to_numpy()
    probes = _to_unit_vectors(sample["embedding"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _exact_top_k(
                probe_ids,
                probes,
                batch["vec_id"].to_numpy(),
                _to_unit_vectors(batch["embedding"], dim),
                k + 1,
            )

    hits = points.filter("NOT is_query").mapInArrow(brute_force_search, _HITS_SCHEMA)
    return F.broadcast(
        materialize_as_parquet(top_k_hits(hits.filter("vec_id <> query_id"), k))
    )


def _calibrate_window(
    positions: DataFrame, ground_truth: DataFrame, settings: SearchSettings
) -> int:
    query_positions = positions.filter("is_query").select(
        "curve", *aliased_columns(query_id="vec_id", query_place="place")
    )
    true_neighbours = F.broadcast(query_positions.join(ground_truth, "query_id"))
    pairs = (
        positions.filter("NOT is_query")
        .join(true_neighbours, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
    )
    gaps = [
        row.gap
        for row in pairs.agg(
            *aliased_columns(gap="min(abs(place - query_place))")
        ).collect()
    ] or [0]
    return max(
        settings.min_window, int(np.quantile(gaps, settings.recall, method="higher"))
    )


def _assign_pages(positions: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Assign queries (`readers`) to every `page` their windows overlap, and vectors (`entries`) to their own page."""
    page_size = int(np.clip(window, _PAGE_SIZE_RANGE[0], _PAGE_SIZE_RANGE[-1]))
    pages_expr = f"explode(sequence(greatest(place - {window}, 0) div {page_size}, (place + {window}) div {page_size}))"
    columns = ["curve", "vec_id", "code", "error", *aliased_columns(share="0")]
    readers = positions.filter("is_query").select(
        *columns, *aliased_columns(page=pages_expr)
    )
    entries = positions.filter("NOT is_query").select(
        *columns, *aliased_columns(page=f"place div {page_size}")
    )
    return readers, entries


def _salt_skewed_pages(
    readers: DataFrame, entries: DataFrame, readers_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Spread each skewed page's queries over several salt values (`share`), replicating its vectors for each."""
    salt_counts = readers.groupBy("curve", "page").agg(
        *aliased_columns(shares=f"int(ceil(count(*) / {readers_per_task}))")
    )
    skewed_pages = materialize(salt_counts.filter("shares > 1"))
    n_skewed = skewed_pages.count()

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = salted_join(
            df, skewed_pages, ["curve", "page"], spread_by="vec_id", table_rows=n_skewed
        ).fillna(1, ["shares"])
        return joined.withColumn("share", F.expr(salt_expr)).drop("shares")

    return with_salt(readers, "pmod(hash(vec_id), shares)"), with_salt(
        entries, "explode(sequence(0, shares - 1))"
    )


def _search_pages(
    readers: DataFrame,
    entries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    readers, entries = (
        df.toDF(*df.columns).groupBy(*_TASK_KEYS) for df in (readers, entries)
    )
    return readers.cogroup(entries).applyInArrow(search, schema)


def _compute_score_bounds(
    readers: DataFrame, entries: DataFrame, dim: int, k: int, max_candidates: int
) -> DataFrame:
    """Return the top-k candidates for each query and page, with `low` and `high` bounds on the cosine.

    If there are more than `max_candidates`, a single row with a null `vec_id` marks the page for exact scoring.
    """

    def search_page(queries: pa.Table, page: pa.Table) -> pa.Table:
        if not len(queries) or not len(page):
            return _BOUNDS_ARROW_SCHEMA.empty_table()
        vec_ids, vectors, errors = _decode(page, dim)
        kth = min(k, len(page))
        batch_size = max(1, _SCORES_PER_BATCH // len(page))
        results = []
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            query_ids, query_vectors, query_errors = _decode(batch, dim)
            scores = query_vectors @ vectors.T
            margins = query_errors[:, None] + (errors + _ROUNDING_TOLERANCE)
            low, high = scores - margins, scores + margins
            is_candidate = high >= np.partition(low, -kth, axis=1)[:, [-kth]]
            exceeds_limit = is_candidate.sum(axis=1) > max_candidates
            is_candidate[exceeds_limit] = np.arange(len(page)) == 0
            query_idx, vector_idx = np.nonzero(is_candidate)
            pairs = [
                query_ids[query_idx],
                pa.array(vec_ids[vector_idx], mask=exceeds_limit[query_idx]),
                low[is_candidate],
                high[is_candidate],
            ]
            results.append(
                pa.table(
                    [*pairs, *batch.select(_TASK_KEYS).take(query_idx).columns],
                    schema=_BOUNDS_ARROW_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    return materialize_as_parquet(
        _search_pages(readers, entries, search_page, _BOUNDS_SCHEMA)
    )


def _rerank(bounds: DataFrame, points: DataFrame, dim: int, k: int) -> DataFrame:
    """Score each pair exactly, pruning those whose bounds show that k other vectors are closer to the query."""
    merged = bounds.groupBy("query_id", "vec_id").agg(
        *aliased_columns(low="max(low)", high="max(high)")
    )
    threshold = F.expr(
        f"nth_value(low, {k}) OVER (PARTITION BY query_id ORDER BY low DESC)"
    )
    candidates = merged.withColumn("to_beat", threshold).filter(
        "to_beat IS NULL OR high >= to_beat"
    )
    candidate_ids = materialize_as_parquet(candidates.select("query_id", "vec_id"))
    pairs = salted_join(
        candidate_ids, points.filter("NOT is_query"), ["vec_id"], "query_id"
    ).join(_select_queries(points), "query_id")

    @F.arrow_udf("double")
    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            _rowwise_cosine(_to_unit_vectors(first, dim), _to_unit_vectors(second, dim))
        )

    return pairs.select(
        "query_id", "vec_id", cosine("query", "embedding").alias("score")
    )


def _score_pages_exactly(
    query_pages: DataFrame, entries: DataFrame, points: DataFrame, dim: int, k: int
) -> DataFrame:
    """Return the exact top k within the page for each (query, page) pair in `query_pages`."""
    readers = query_pages.select("query_id", *_TASK_KEYS).join(
        _select_queries(points), "query_id"
    )
    entries = entries.join(
        query_pages.select(*_TASK_KEYS).distinct(), _TASK_KEYS, "semi"
    )
    entries = entries.select("vec_id", *_TASK_KEYS).join(
        points.filter("NOT is_query"), "vec_id"
    )

    def search_page(queries: pa.Table, page: pa.Table) -> pa.Table:
        query_arrays = queries["query_id"].to_numpy(), _to_unit_vectors(
            queries["query"], dim
        )
        return pa.table(
            _exact_top_k(
                *query_arrays,
                page["vec_id"].to_numpy(),
                _to_unit_vectors(page["embedding"], dim),
                k,
            )
        )

    return _search_pages(readers, entries, search_page, _HITS_SCHEMA)


def _select_queries(points: DataFrame) -> DataFrame:
    return points.filter("is_query").select(
        *aliased_columns(query_id="vec_id", query="embedding")
    )


def _normalize_codes(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(np.float64)
    return codes / np.linalg.norm(codes, axis=1, keepdims=True)


def _decode(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = (
        get_binary_buffers(rows["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, dim)
    )
    return (
        rows["vec_id"].to_numpy(),
        _normalize_codes(codes),
        rows["error"].to_numpy().astype(np.float64),
    )


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top k unit vectors by `_rowwise_cosine`, breaking ties by the smaller id."""
    k = min(k, len(vectors))
    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    top_indices = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k))
    for start in range(0, len(queries), batch_size):
        approx_scores = queries[start : start + batch_size] @ vectors.T
        is_candidate = (
            approx_scores
            >= np.partition(approx_scores, -k, axis=1)[:, [-k]] - _ROUNDING_TOLERANCE
        )
        for query_idx, rows in enumerate(map(np.flatnonzero, is_candidate), start):
            exact_scores = _rowwise_cosine(queries[query_idx], vectors[rows])
            order = np.lexsort((vec_ids[rows], -exact_scores))[:k]
            top_indices[query_idx, : len(order)], scores[query_idx, : len(order)] = (
                rows[order],
                exact_scores[order],
            )
    is_hit = top_indices >= 0
    hits = [
        query_ids.repeat(is_hit.sum(axis=1)),
        vec_ids[top_indices[is_hit]],
        scores[is_hit],
    ]
    return pa.record_batch(hits, schema=_HITS_ARROW_SCHEMA)
