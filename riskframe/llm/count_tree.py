"""An R-tree over count vectors that finds all candidate matches for a set similarity query.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. The sum of the
element-wise minima of two vectors is an upper bound on the overlap of their sets. The upper corner of a bounding box
gives the same bound for every vector inside it, so a search can prune whole subtrees.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

NUM_TOKEN_GROUPS = 128
FANOUT = 8


def build_count_vectors(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the hashed tokens of each set by token group."""
    counts = np.bincount(
        set_ids * NUM_TOKEN_GROUPS + tokens % NUM_TOKEN_GROUPS,
        minlength=n_sets * NUM_TOKEN_GROUPS,
    )
    return counts.reshape(n_sets, NUM_TOKEN_GROUPS).astype(np.int32)


def meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the set pairs whose Jaccard similarity is at least ``threshold``."""
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores only what pruning needs: its upper corner and minimum set size."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(vectors, np.arange(len(vectors)))
        corners = vectors[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            offsets = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, offsets)
            min_sizes = np.minimum.reduceat(min_sizes, offsets)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, vectors: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and candidate indices of pairs whose similarity bound meets the threshold."""
        query_ids = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for corners, min_sizes in self._levels:
            query_ids = np.repeat(query_ids, FANOUT)
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            query_ids = query_ids[nodes < len(corners)]
            nodes = nodes[nodes < len(corners)]
            max_overlaps = np.minimum(vectors[query_ids], corners[nodes]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                max_overlaps, sizes[query_ids] + min_sizes[nodes], threshold
            )
            query_ids = query_ids[is_candidate]
            nodes = nodes[is_candidate]
        return query_ids, self._order[nodes]


def _bulk_load_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order vectors into compact subtrees by recursively splitting the widest dimension at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split = subtree_size * max(1, len(indices) // subtree_size // 2)
    indices = indices[
        np.argsort(
            vectors[indices, np.ptp(vectors[indices], axis=0).argmax()], kind="stable"
        )
    ]
    return np.concatenate(
        [
            _bulk_load_order(vectors, indices[:split]),
            _bulk_load_order(vectors, indices[split:]),
        ]
    )
