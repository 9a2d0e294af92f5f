"""Shared vector search helpers for input cleaning, matrix conversion and ranking hits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return the (vec_id, embedding) rows with a non-null id and a vector free of null, NaN or infinite components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_vectors = vectors.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top k (query_id, vec_id, score) rows per query and add a 1-based `rank`, breaking ties by smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
