"""Brute-force, single-machine reference implementations of the metrics and models, for small inputs."""

import itertools

import numpy as np
import pandas as pd


def count_pairs_and_wins(df: pd.DataFrame) -> tuple[int, int]:
    a = df.actual.to_numpy()[:, None]
    b = df.actual.to_numpy()
    is_comparable = np.abs(a - b) >= 0.2 * np.maximum(
        np.maximum(np.abs(a), np.abs(b)), 1e-9
    )
    is_concordant = (df.score.to_numpy()[:, None] > df.score.to_numpy()) == (a > b)
    return int(is_comparable.sum()), int((is_comparable & is_concordant).sum())


def spearman(df: pd.DataFrame) -> float:
    return df.score.rank().corr(df.actual.rank())


def top_quartile_precision(df: pd.DataFrame) -> float:
    top_scored = df[df.score >= df.score.quantile(0.75)]
    return (top_scored.actual >= df.actual.quantile(0.75)).mean()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).T


def cluster_means(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def share_nearest_to_own_mean(points: np.ndarray, clusters: np.ndarray) -> float:
    return np.mean(
        squared_distances(points, cluster_means(points, clusters)).argmin(axis=1)
        == clusters
    )


def is_numbered_by_size(assignments: pd.DataFrame, label_col: str) -> bool:
    """Return whether clusters are numbered from 0 by descending size, with ties broken by lowest user id."""
    clusters = assignments.groupby(label_col).user_id.agg(["size", "min"])
    return clusters.sort_values(
        ["size", "min"], ascending=[False, True]
    ).index.tolist() == list(range(len(clusters)))


def kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, 1, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(30):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    total = 0.0
    for point, cluster in zip(points, clusters, strict=True):
        distance_sums = np.bincount(clusters, np.linalg.norm(points - point, axis=1))
        within = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        between = np.delete(distance_sums / sizes, cluster).min()
        if sizes[cluster] > 1 and max(within, between) > 0:
            total += (between - within) / max(within, between)
    return total / len(points)


def boosted_predictions(
    features: np.ndarray, labels: np.ndarray, n_trees: int
) -> np.ndarray:
    """Return in-sample gradient boosting predictions with max depth 3, learning rate 0.05 and an L2 penalty of 1."""
    predictions = np.full(len(labels), labels.mean())
    for _ in range(n_trees):
        residuals = labels - predictions
        leaves = [np.arange(len(labels))]
        for _depth in range(3):
            leaves = [
                child
                for indices in leaves
                for child in _find_best_split(features, residuals, indices)
            ]
        for indices in leaves:
            predictions[indices] += 0.05 * residuals[indices].sum() / (len(indices) + 1)
    return predictions


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, indices: np.ndarray
) -> list[np.ndarray]:
    splits = [
        [indices[values <= threshold], indices[values > threshold]]
        for values in features[indices].T
        for threshold in np.unique(values)
    ]
    candidates = [[indices], *(split for split in splits if min(map(len, split)) >= 1)]
    return max(
        candidates,
        key=lambda split: sum(
            residuals[child].sum() ** 2 / (len(child) + 1) for child in split
        ),
    )


def count_verdicts(
    scored_copies: pd.DataFrame,
) -> dict[tuple[str, str], tuple[int, int, int]]:
    """Count total, decided and correctly ranked pairs for each verdict and CTR gap band."""
    keys = itertools.product(("clear", "lean", "too close to call"), ("wide", "narrow"))
    counts = {key: np.zeros(3, int) for key in keys}
    for a, b in itertools.combinations(
        scored_copies.dropna(subset="combined").fillna("?").itertuples(), 2
    ):
        low, high = sorted([a.ctr, b.ctr])
        if a.offering_type == b.offering_type and high - low >= 0.2 * high:
            score_diff = round(10 * a.combined) - round(10 * b.combined)
            verdict = (
                "clear"
                if abs(score_diff) >= 80
                else "lean" if abs(score_diff) >= 30 else "too close to call"
            )
            agreement = score_diff * (a.ctr - b.ctr)
            counts[verdict, "wide" if high >= 2 * low else "narrow"] += (
                1,
                agreement != 0,
                agreement > 0,
            )
    return {key: tuple(totals.tolist()) for key, totals in counts.items()}
