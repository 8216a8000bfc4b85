"""Learned space partitioning for nearest neighbour search (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions, so that near neighbours tend to share a partition.
A small classifier is then trained to predict which partitions contain a vector's neighbours. This extends the
partitioning to all vectors and ranks the partitions for a query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 15
_MIN_SAMPLE_PER_PART = 16
_SMOOTHING_STEPS = 30
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A softmax classifier that routes L2-normalized vectors to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_parts: int) -> Router:
        """Fit a router with as many partitions as the sample size supports, up to ``max_parts``."""
        n_partitions = min(max_parts, len(sample) // _MIN_SAMPLE_PER_PART)
        dim = sample.shape[1]
        if n_partitions < 2:
            return cls(np.zeros(dim), np.zeros((dim, 1)), np.zeros(1))
        graph = build_knn_graph(sample)
        normalized = _l2_normalize(sample)
        partition_ids = partition_graph(normalized, graph, n_partitions)
        targets = np.zeros((len(sample), n_partitions), np.float32)
        np.add.at(
            targets,
            (np.arange(len(sample))[:, None], partition_ids[graph]),
            1 / graph.shape[1],
        )
        centre = normalized.mean(axis=0)
        scale = max(np.linalg.norm(normalized - centre, axis=1).mean(), 1e-9)
        weights = _fit_softmax(
            np.column_stack([(normalized - centre) / scale, np.ones(len(sample))]),
            targets,
        )
        return cls(centre, weights[:-1] / scale, weights[-1])

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return a logit per vector and partition. Higher means more of the vector's neighbours are expected there."""
        return (_l2_normalize(vectors) - self.centre) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product, usually including the vector itself."""
    starts = range(0, len(vectors), _ROWS_PER_BATCH)
    kth = -1 - GRAPH_NEIGHBOURS
    similarities = (
        vectors[start : start + _ROWS_PER_BATCH] @ vectors.T for start in starts
    )
    return np.concatenate(
        [np.argpartition(block, kth, axis=1)[:, kth:].copy() for block in similarities]
    )


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Split a k-NN graph into balanced partitions with a small edge cut, using recursive spectral bisection."""
    partition_ids = np.zeros(len(graph), np.int64)

    def bisect(nodes: np.ndarray, first_partition: int, n_splits: int) -> None:
        partition_ids[nodes] = first_partition
        if n_splits > 1:
            sorted_nodes = nodes[
                np.argsort(_approximate_fiedler_vector(vectors, graph, nodes))
            ]
            n_left = n_splits // 2
            split_index = len(nodes) * n_left // n_splits
            bisect(sorted_nodes[:split_index], first_partition, n_left)
            bisect(
                sorted_nodes[split_index:], first_partition + n_left, n_splits - n_left
            )

    bisect(np.arange(len(graph)), 0, n_partitions)
    return partition_ids


def _approximate_fiedler_vector(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Approximate a subgraph's Fiedler vector by repeatedly smoothing its first principal component over the edges."""
    local_ids = np.full(len(graph), -1)
    local_ids[nodes] = np.arange(len(nodes))
    edges = np.stack(
        [np.repeat(local_ids[nodes], graph.shape[1]), local_ids[graph[nodes]].ravel()]
    )
    edges = edges[:, edges[1] >= 0]
    src, dst = edges.ravel(), edges[::-1].ravel()
    centred = vectors[nodes] - vectors[nodes].mean(axis=0)
    fiedler = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    degrees = np.maximum(np.bincount(src, minlength=len(nodes)), 1)
    for _ in range(_SMOOTHING_STEPS):
        fiedler = fiedler + np.bincount(src, fiedler[dst], len(nodes)) / degrees
        fiedler -= fiedler.mean()
    return fiedler


def _fit_softmax(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit softmax regression weights by minimising cross-entropy with full-batch Adam."""
    inputs = inputs.astype(np.float32)
    weights, mean, variance = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-6)
        )
    return weights.astype(np.float64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
