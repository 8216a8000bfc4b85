"""Probability calibration for raw model scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.series import SeriesWindow
from riskframe.workspace import Materializer

_RATE_BUCKETS = 1 << 16
_NEWTON_STEPS = 60
_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling: a monotonically non-decreasing logistic mapping from scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> PlattCalibrator:
        """Fit on held-out scores. Fall back to the smoothed base rate if they are uninformative or a class is missing.

        ``counts`` holds frequency weights: the number of examples each entry represents.
        """
        counts = np.ones(len(labels)) if counts is None else counts
        n_positive = int((counts * labels).sum())
        n_negative = int(counts.sum()) - n_positive
        baseline = cls(0.0, float(np.log((n_positive + 1) / (n_negative + 1))))
        if not n_positive or not n_negative or np.ptp(scores) < 1e-12:
            return baseline
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = np.average(scores, weights=counts)
        std = np.sqrt(np.average((scores - mean) ** 2, weights=counts))
        design_matrix = np.column_stack([(scores - mean) / std, np.ones(len(scores))])

        def log_loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return float(
                np.sum(counts * (np.logaddexp(0.0, logits) - targets * logits))
            )

        weights = np.array([0.0, baseline.intercept])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (counts * probs * (1 - probs))
            ) @ design_matrix + _RIDGE * np.eye(2)
            step = np.linalg.solve(
                hessian, design_matrix.T @ (counts * (targets - probs))
            )
            current_loss = log_loss(weights)
            while log_loss(weights + step) > current_loss:
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-7:
                break
        slope = float(weights[0] / std)
        return cls(slope, float(weights[1] - slope * mean)) if slope > 0 else baseline

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


@dataclass(frozen=True)
class RateCalibrator:
    """Calibrator based on how far a text's total score deviates from that of a typical text of the same length.

    The deviation is divided by the text's size plus the smoothing term ``padding`` to avoid extreme rates on short texts.
    An empty text gets the same score as a typical one.
    """

    typical_rate: float
    padding: float
    curve: PlattCalibrator

    @classmethod
    def fit(
        cls,
        totals: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        padding: float,
    ) -> RateCalibrator:
        """Fit on held-out texts. The result does not depend on input order."""
        median_rate = (
            float(np.median(totals[lengths > 0] / lengths[lengths > 0]))
            if lengths.any()
            else 0.0
        )
        rates = (totals - median_rate * lengths) / (sizes + padding)
        order = np.lexsort((labels, rates))
        return cls(
            median_rate, padding, PlattCalibrator.fit(rates[order], labels[order])
        )

    @classmethod
    def fit_table(
        cls, df: DataFrame, padding: float, materializer: Materializer
    ) -> RateCalibrator:
        """Fit on a DataFrame of any size with ``total``, ``length``, ``size`` and ``label``, scanning it three times.

        All rows are used. Large inputs are aggregated to a count and mean rate per class in fine-grained buckets.
        """
        median_rate = _median(
            df.filter("length > 0").selectExpr("total / length AS value"), materializer
        )
        rate = (F.col("total") - median_rate * F.col("length")) / (
            F.col("size") + padding
        )
        n_texts, min_rate, max_rate = df.agg(
            F.count("*"), F.min(rate), F.max(rate)
        ).first()
        bucket = (
            rate
            if n_texts <= _RATE_BUCKETS
            else F.floor(
                (rate - min_rate) / (max_rate - min_rate or 1.0) * _RATE_BUCKETS
            )
        )
        buckets_df = df.groupBy(bucket, "label").agg(
            F.avg(rate).alias("rate"), F.count("*").alias("n")
        )
        bucket_stats = (
            buckets_df.select("rate", "label", "n")
            .toArrow()
            .sort_by([("rate", "ascending"), ("label", "ascending")])
        )
        return cls(
            median_rate,
            padding,
            PlattCalibrator.fit(
                *(column.to_numpy() for column in bucket_stats.columns)
            ),
        )

    def __call__(
        self, totals: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        return self.curve(
            (totals - self.typical_rate * lengths) / (sizes + self.padding)
        )


def _median(df: DataFrame, materializer: Materializer) -> float:
    """Return the exact median of the ``value`` column, or 0 if the DataFrame is empty."""
    window = SeriesWindow(
        materializer(df.groupBy("value").agg(F.count("*").alias("n"))), (), "value"
    )
    cumulative_df = window.running_sums(
        {"so_far": F.col("n")}, totals={"n_all": F.col("n")}
    )
    return (
        cumulative_df.filter("2 * so_far >= n_all AND 2 * (so_far - n) <= n_all")
        .agg(F.avg("value"))
        .first()[0]
        or 0.0
    )
