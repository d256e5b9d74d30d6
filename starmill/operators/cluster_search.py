"""Maximum inner product search within one tile, pruning target clusters by their score bounds."""

from collections.abc import Iterator

import numpy as np

TARGETS_PER_CLUSTER = 64
QUERIES_PER_BATCH = 8192


class ClusterIndex:
    """An index of small target clusters, each enclosed in an ellipsoid that bounds its scores.

    A query first scores the cluster with the highest upper bound, then every cluster whose bound
    reaches the k-th best score so far. The search is exact when `reach` is 1. Lower values shrink
    the ellipsoids, which can miss only targets that are outliers in the direction of the query.
    """

    def __init__(self, targets: np.ndarray, reach: float):
        self._targets = targets
        self._members = list(_bisect_recursively(targets, np.arange(len(targets))))
        self._cluster, self._place = np.empty((2, len(targets)), np.int64)
        for cluster_id, members in enumerate(self._members):
            self._cluster[members], self._place[members] = cluster_id, np.arange(
                len(members)
            )
        self._centres = np.array(
            [targets[members].mean(0) for members in self._members]
        ).T
        self._shapes = (
            reach**2
            * np.array(
                [_fit_bounding_ellipsoid(targets[m]).ravel() for m in self._members]
            ).T
        )

    def candidates(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        excluded_columns: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return rows, columns and scores that include each query's top `k` non-excluded targets.

        A query with fewer than `k` such targets gets all of them.
        """

        def score_cluster(cluster_id: int, rows: np.ndarray) -> np.ndarray:
            scores = (
                queries[rows] @ self._targets[self._members[cluster_id]].T
            ).astype(np.float32)
            excluded = np.flatnonzero(excluded_clusters == cluster_id)
            excluded = excluded[np.isin(excluded_rows[excluded], rows)]
            positions = (
                np.searchsorted(rows, excluded_rows[excluded]),
                self._place[excluded_columns[excluded]],
            )
            scores[positions] = -np.inf
            return scores

        excluded_clusters = self._cluster[excluded_columns]
        outer_products = (queries[:, :, None] * queries[:, None]).reshape(
            len(queries), -1
        )
        bounds = queries @ self._centres + np.sqrt(
            np.maximum(outer_products @ self._shapes, 0)
        )
        best_clusters = bounds.argmax(1)
        thresholds = np.full(len(queries), np.finfo(np.float32).min)
        for cluster_id in np.unique(best_clusters):
            if len(self._members[cluster_id]) >= k:
                rows = np.flatnonzero(best_clusters == cluster_id)
                thresholds[rows] = np.maximum(
                    thresholds[rows], np.sort(score_cluster(cluster_id, rows))[:, -k]
                )
        matches = []
        for cluster_id, members in enumerate(self._members):
            rows = np.flatnonzero(
                (bounds[:, cluster_id] >= thresholds) | (best_clusters == cluster_id)
            )
            scores = score_cluster(cluster_id, rows)
            row_idx, member_idx = np.nonzero(scores >= thresholds[rows, None])
            matches.append(
                (rows[row_idx], members[member_idx], scores[row_idx, member_idx])
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def _bisect_recursively(
    targets: np.ndarray, members: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield clusters by recursively splitting `members` at the median of the principal axis."""
    if len(members) <= TARGETS_PER_CLUSTER:
        yield members
        return
    centred = targets[members] - targets[members].mean(0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    for half in np.array_split(members[np.argsort(centred @ principal_axis)], 2):
        yield from _bisect_recursively(targets, half)


def _fit_bounding_ellipsoid(points: np.ndarray) -> np.ndarray:
    """Return the scatter matrix of `points`, scaled so that its ellipsoid encloses them all."""
    centred = points - points.mean(0)
    scatter = centred.T @ centred
    return (
        scatter
        * (centred @ np.linalg.pinv(scatter, hermitian=True) * centred).sum(1).max()
    )
