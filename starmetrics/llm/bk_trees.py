"""Burkhard-Keller trees over 64-bit fingerprints, with vectorised level-by-level construction and search."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from starmetrics.llm.arrays import expand_ranges, find_in_sorted

# An edge is encoded as parent * _NUM_DISTANCES + the Hamming distance (0 to 64) to the child.
_NUM_DISTANCES = 65
# Maximum number of (query, node) visits processed in one search step.
_VISITS_PER_STEP = 2**17


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per bucket. Edge ``edges[e]`` points to node ``children[e]``; ``roots`` are sorted by bucket."""

    fingerprints: np.ndarray
    buckets: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, buckets: np.ndarray) -> Self:
        """Build one tree per bucket.

        The first node at each distance from a parent becomes its child; the rest go into that child's subtree.
        """
        _, roots, tree_ids = np.unique(buckets, return_index=True, return_inverse=True)
        nodes = np.arange(len(buckets))
        parents = roots[tree_ids]
        levels = [np.empty((2, 0), np.int64)]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + hamming(
                fingerprints[nodes], fingerprints[parents]
            )
            edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            levels.append(np.stack([edges, nodes[first_idx]]))
            parents = nodes[first_idx][edge_idx]
        edges, children = np.concatenate(levels, axis=1)
        order = np.argsort(edges)
        return cls(fingerprints, buckets, roots, edges[order], children[order])

    def search(
        self, queries: np.ndarray, buckets: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices for all nodes within ``radius`` of a query in the same bucket.

        By the triangle inequality, at a node at distance d only edges from d - radius to d + radius can match.
        """
        tree_ids = find_in_sorted(self.buckets[self.roots], buckets)
        stack = [(np.flatnonzero(tree_ids >= 0), self.roots[tree_ids[tree_ids >= 0]])]
        while stack:
            query_ids, nodes = stack.pop()
            distances = hamming(queries[query_ids], self.fingerprints[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]
            start_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            stop_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius + 1, _NUM_DISTANCES
            )
            visit_idx, edge_idx = expand_ranges(
                self.edges.searchsorted(start_keys), self.edges.searchsorted(stop_keys)
            )
            for start in range(0, len(edge_idx), _VISITS_PER_STEP):
                batch = slice(start, start + _VISITS_PER_STEP)
                stack.append(
                    (query_ids[visit_idx[batch]], self.children[edge_idx[batch]])
                )
