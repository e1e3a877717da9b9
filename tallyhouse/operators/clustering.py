"""K-means clustering for low-dimensional, standardised features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

_GRID_STEPS = 16
_RANDOM_RESTARTS = 16
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def with_clusters(
    points: DataFrame, columns: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 0 in sorted order of the cluster centres.

    Each iteration is a Spark job, so good initialisation matters. The initial centres are the best
    of several restarts on a histogram of the points. Its bins widen exponentially away from the
    origin, so a few hundred per dimension cover any table. The centres are then refined on the
    full dataset. ``points`` is read several times, so checkpoint it first.
    """
    bin_exprs = [f"floor(asinh({column}) * {_GRID_STEPS})" for column in columns]
    bin_means, bin_counts = _group_means(points, columns, bin_exprs)
    if not len(bin_counts):
        return points.selectExpr("*", "0L AS cluster")

    centres = _choose_initial_centres(bin_means, bin_counts, n_clusters)
    for _ in range(_MAX_ITERATIONS):
        previous = centres
        centres, _ = _group_means(points, columns, [_nearest_centre(columns, centres)])
        if centres.shape == previous.shape and np.allclose(
            centres, previous, atol=_CONVERGENCE_TOLERANCE
        ):
            break
    return points.selectExpr("*", f"{_nearest_centre(columns, centres)} AS cluster")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape (points, centres)."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on a weighted summary of bounded size."""
    for _ in range(max_iterations):
        labels = _squared_distances(points, centres).argmin(axis=1)
        weighted_sums = np.zeros_like(centres)
        np.add.at(weighted_sums, labels, points * weights[:, None])
        sizes = np.bincount(labels, weights, len(centres))[:, None]
        new_centres = np.divide(
            weighted_sums, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _group_means(
    points: DataFrame, columns: Sequence[str], group_exprs: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each group, sorted by mean."""
    summary = points.groupBy(*map(expr, group_exprs)).agg(
        *map(avg, columns), count("*")
    )
    stats = np.array(
        sorted(row[len(group_exprs) :] for row in summary.collect()), dtype=float
    )
    stats = stats.reshape(-1, len(columns) + 1)
    return stats[:, :-1], stats[:, -1]


def _choose_initial_centres(
    bins: np.ndarray, counts: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the best centres from runs seeded with per-dimension quantiles or random bins."""
    if len(bins) <= n_clusters:
        return bins
    rng = np.random.default_rng(0)
    seeds = [
        rng.choice(bins, n_clusters, replace=False) for _ in range(_RANDOM_RESTARTS)
    ]
    for order in np.argsort(bins, axis=0).T:
        quantiles = (
            (np.cumsum(counts[order]) - counts[order]) * n_clusters // counts.sum()
        )
        buckets = [order[quantiles == quantile] for quantile in np.unique(quantiles)]
        seeds.append(
            np.array([np.average(bins[b], axis=0, weights=counts[b]) for b in buckets])
        )
    best_centres = min(
        (_refine_centres(bins, counts, seed, _MAX_ITERATIONS) for seed in seeds),
        key=lambda centres: counts @ _squared_distances(bins, centres).min(axis=1),
    )
    return np.unique(best_centres, axis=0)


def _nearest_centre(columns: Sequence[str], centres: np.ndarray) -> str:
    distances = ", ".join(
        " + ".join(
            f"pow({column} - ({value}D), 2)" for column, value in zip(columns, centre)
        )
        for centre in centres.tolist()
    )
    return f"array_position(array({distances}), array_min(array({distances}))) - 1"
