"""An inverted multi-index for unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector has its own codebook, and a cell pairs one codeword from each, so k codewords per half
give a grid of k * k cells. Each vector is assigned to its nearest cell.
"""

from typing import NamedTuple, Self

import numpy as np

_LLOYD_STEPS = 10
# Number of sample vectors searched by brute force to calibrate the traversal slack.
_CALIBRATION_QUERIES = 2048
# Distances are computed for this many vectors at a time.
_CHUNK_SIZE = 256


class MultiIndex(NamedTuple):
    """Two codebooks and a ``slack``: the extra squared distance a query probes beyond its nearest cell."""

    left: np.ndarray
    right: np.ndarray
    slack: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codewords: int,
        threshold: float,
        target_recall: float,
    ) -> Self:
        """Train the codebooks and choose the smallest slack that meets the target recall on two calibration sets.

        The first pairs each query with its least similar true neighbour in the sample. A sparse sample may have
        none, so the second uses a synthetic neighbour: the query rotated towards another vector until its cosine
        similarity to the original equals the threshold.
        """
        rng = np.random.default_rng(0)
        index = cls(
            *(
                _k_means(half, num_codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            ),
            slack=0.0
        )
        queries = sample[:_CALIBRATION_QUERIES]
        farthest = np.concatenate(
            [
                _find_farthest_neighbours(chunk, sample, threshold)
                for chunk in _split_into_chunks(queries)
            ]
        )
        has_neighbour = farthest != np.arange(len(queries))
        required_slacks = [
            index._slack_to_reach(
                queries[has_neighbour], sample[farthest[has_neighbour]]
            ),
            index._slack_to_reach(
                queries,
                _rotate_towards(
                    queries, rng.choice(sample, len(queries)), threshold, rng
                ),
            ),
        ]
        return index._replace(
            slack=max(
                np.quantile(slacks, target_recall, method="higher")
                for slacks in required_slacks
                if len(slacks)
            )
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector indices, cells) for all cells within the slack, ordered by vector and then by distance.

        This is a vectorised multi-sequence algorithm. With both halves' codewords sorted by distance, the
        visited cells form a prefix of each grid row, so the next nearest is the first unvisited cell of some row.
        """
        left, right = self._half_distances(vectors)
        left_order = left.argsort(axis=1, kind="stable")
        right_order = right.argsort(axis=1, kind="stable")
        left = np.sort(left)
        right = np.pad(np.sort(right), ((0, 0), (0, 1)), constant_values=np.inf)
        max_distances = left[:, 0] + right[:, 0] + self.slack + 1e-12
        row_ends = np.zeros(left.shape, np.int64)
        active = np.arange(len(vectors))
        visits = [np.empty((2, 0), np.int64)]
        while len(active):
            candidate_rows = slice(len(visits))
            frontier = (
                left[active, candidate_rows]
                + right[active[:, None], row_ends[active, candidate_rows]]
            )
            within_slack = frontier.min(axis=1) <= max_distances[active]
            active = active[within_slack]
            rows = frontier.argmin(axis=1)[within_slack]
            cells = (
                left_order[active, rows] * len(self.right)
                + right_order[active, row_ends[active, rows]]
            )
            visits.append(np.stack([active, cells]))
            row_ends[active, rows] += 1
        vector_idx, cells = np.concatenate(visits, axis=1)
        order = np.argsort(vector_idx, kind="stable")
        return vector_idx[order], cells[order]

    def _half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_dim = self.left.shape[1]
        return _distances(vectors[:, :left_dim], self.left), _distances(
            vectors[:, left_dim:], self.right
        )

    def _slack_to_reach(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        halves = zip(self._half_distances(queries), self._half_distances(neighbours))
        return sum(
            dist[np.arange(len(dist)), neighbour_dist.argmin(axis=1)] - dist.min(axis=1)
            for dist, neighbour_dist in halves
        )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are left unchanged."""
    vectors = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_CHUNK_SIZE, len(rows), _CHUNK_SIZE))


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect comparisons."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(points)[:num_clusters]
    for _ in range(_LLOYD_STEPS):
        nearest = np.concatenate(
            [
                _distances(chunk, centroids).argmin(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _find_farthest_neighbours(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> np.ndarray:
    similarities = queries @ sample.T
    similarities[similarities < threshold - 1e-12] = np.inf
    return similarities.argmin(axis=1)


def _rotate_towards(
    vectors: np.ndarray, targets: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    targets = targets + rng.normal(0, 1e-6, targets.shape)
    orthogonal = normalise_rows(
        targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
