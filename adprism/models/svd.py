"""Truncated, uncentred SVD by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).

This needs only a few passes over the data, whereas MLlib's Lanczos solver needs one per basis vector.
"""

from functools import partial

import numpy as np
import pyarrow as pa

from adprism.models.convergence import NotConvergedError
from adprism.models.passes import TrainingRows
from adprism.models.sparse import dense_tiles, project, to_block

_N_OVERSAMPLES = 20
# The basis has converged once X'X maps only a small fraction of its leading directions outside its span. On a flat
# spectrum this residual starts out small, so it must also drop well below its peak, unless it is negligible.
_RESIDUAL_TOLERANCE = 2e-3
_RESIDUAL_DECAY = 0.2
_NEGLIGIBLE_RESIDUAL = 1e-4
# Eigenvalues below this fraction of the largest are treated as zero when determining the numerical rank.
_RANK_TOLERANCE = 1e-12


def truncated_svd(
    rows: TrainingRows, n_features: int, rank: int, seed: int, max_passes: int = 100
) -> np.ndarray:
    """Return the top `rank` right singular vectors, one per row.

    Vectors beyond the matrix's rank are zero. Signs are chosen so that each vector's largest-magnitude entry is positive.
    Raises `NotConvergedError` if the basis has not converged after `max_passes`.
    """
    basis = _orthonormalize(
        np.random.default_rng(seed).standard_normal(
            (min(rank + _N_OVERSAMPLES, n_features), n_features)
        )
    )
    peak_residual = 0.0
    for _ in range(max_passes):
        # Single precision halves the data sent to each task and is accurate enough to find the subspace.
        (gram_product,) = rows.total(
            partial(_multiply_by_gram, basis=basis.astype(np.float32)), [basis.shape]
        )
        subspace_energy = np.linalg.eigvalsh(basis @ gram_product.T)[-rank:].sum()
        total_energy = np.sqrt(
            np.linalg.eigvalsh(gram_product @ gram_product.T)[-rank:].clip(0)
        ).sum()
        basis = _orthonormalize(_orthonormalize(gram_product))
        residual = 1 - subspace_energy / total_energy
        peak_residual = max(peak_residual, residual)
        if residual <= np.clip(
            _RESIDUAL_DECAY * peak_residual, _NEGLIGIBLE_RESIDUAL, _RESIDUAL_TOLERANCE
        ):
            break
    else:
        raise NotConvergedError("the text components", max_passes)

    (gram,) = rows.total(
        partial(_projected_gram, basis=basis), [(len(basis), len(basis))]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    effective_rank = min(
        rank, np.count_nonzero(eigenvalues > _RANK_TOLERANCE * eigenvalues.max())
    )
    vectors = np.zeros((rank, n_features))
    vectors[:effective_rank] = eigenvectors.T[::-1][:effective_rank].copy() @ basis
    vectors[vectors.max(axis=1) < -vectors.min(axis=1)] *= -1
    return vectors


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Orthonormalize the rows using their small Gram matrix. Apply twice to ill-conditioned input."""
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    return (
        eigenvectors / np.sqrt(eigenvalues.clip(1e-15 * eigenvalues.max()))
    ).T @ vectors


def _multiply_by_gram(rows: pa.RecordBatch, basis: np.ndarray) -> list[np.ndarray]:
    """Compute basis @ X.T @ X. Each tile contains a small subset of the terms, so only those are updated."""
    product = np.zeros(basis.shape[::-1], basis.dtype)
    for tile, term_ids, compact_tile in dense_tiles(to_block(rows, basis.shape[1])):
        partial_sum = compact_tile.T @ (basis @ tile.T).T
        partial_sum += product.take(term_ids, axis=0)
        product[term_ids] = partial_sum
    return [product.T]


def _projected_gram(rows: pa.RecordBatch, basis: np.ndarray) -> list[np.ndarray]:
    projected = project(to_block(rows, basis.shape[1]), basis)
    return [projected @ projected.T]
