"""Interpolated Kneser-Ney bigram models over integer symbol ids, counted with Spark and queried within tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import lookup_indices
from riskframe.workspace import Materializer

DISCOUNT = 0.75
# Represents many different out-of-vocabulary words, so each occurrence before a symbol counts as a new context.
UNKNOWN_SYMBOL = 0


@dataclass(frozen=True)
class BigramCounts:
    """Counts of the retained bigrams, plus per-symbol totals and continuation counts computed before pruning."""

    before: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    n_followed: np.ndarray
    n_contexts: np.ndarray


def collect_bigram_counts(
    bigrams: DataFrame,
    vocab_sizes: Sequence[int],
    max_bigrams: int,
    materializer: Materializer,
) -> list[BigramCounts]:
    """Sum ``n`` by ``model``, ``before`` and ``symbol``. Model ``i`` has ``vocab_sizes[i]`` symbols.

    The driver collects only the ``max_bigrams`` most frequent bigrams, plus two rows per model and symbol.
    """
    counts = materializer(
        bigrams.groupBy("model", "before", "symbol").agg(F.sum("n").alias("n"))
    )
    top_bigrams = (
        counts.orderBy(F.desc("n"), "model", "before", "symbol")
        .limit(max_bigrams)
        .toArrow()
    )
    totals = counts.groupBy("model", "before").agg(F.sum("n")).toArrow()
    contexts = (
        counts.groupBy("model", "symbol")
        .agg(F.expr(f"sum(if(before = {UNKNOWN_SYMBOL}, n, 1))"))
        .toArrow()
    )

    def select_model(table: pa.Table, model: int) -> list[np.ndarray]:
        return [
            column.to_numpy()[table["model"].to_numpy() == model]
            for column in table.columns[1:]
        ]

    return [
        BigramCounts(
            *select_model(top_bigrams, i),
            *(np.bincount(*select_model(sums, i), n) for sums in (totals, contexts)),
        )
        for i, n in enumerate(vocab_sizes)
    ]


def compute_shared_backoff(class_counts: Sequence[BigramCounts]) -> np.ndarray:
    """Return the backoff distribution from continuation counts pooled across classes, with add-one smoothing."""
    pooled = 1.0 + sum(counts.n_contexts for counts in class_counts)
    return pooled / pooled.sum()


@dataclass(frozen=True)
class BigramModel:
    """P(symbol | before) is the discounted probability in ``shares`` (0 if absent) plus ``leftover * continuation``."""

    bigrams: np.ndarray
    shares: np.ndarray
    leftover: np.ndarray
    continuation: np.ndarray

    @classmethod
    def smooth(cls, counts: BigramCounts, backoff: np.ndarray) -> BigramModel:
        """Interpolate bigram, continuation and ``backoff`` probabilities using absolute discounting."""
        unigram_probs = np.maximum(counts.n_contexts - DISCOUNT, 0) / max(
            counts.n_contexts.sum(), 1
        )
        bigram_probs = (counts.counts - DISCOUNT) / counts.n_followed[counts.before]
        weights = 1 - np.bincount(counts.before, bigram_probs, len(backoff))
        bigrams = counts.before * len(backoff) + counts.symbols
        return cls(
            bigrams,
            np.append(bigram_probs, 0.0),
            weights,
            unigram_probs + (1 - unigram_probs.sum()) * backoff,
        )

    def probabilities(
        self, prev_symbols: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the conditional probability of each symbol given the previous symbol."""
        indices = lookup_indices(
            self.bigrams, prev_symbols * len(self.continuation) + symbols
        )
        return (
            self.shares[indices]
            + self.leftover[prev_symbols] * self.continuation[symbols]
        )
