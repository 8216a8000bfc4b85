"""Find a boosted model's exact best round on a holdout set without ranking the rows for every round.

Class counts are aggregated map-side into a fine-grained margin histogram per round. This bounds each round's AUC at
a shuffle cost independent of the row count. Exact AUC is computed only for rounds that the bounds cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import array_literal
from riskframe.models.trees import BoostedTrees, Objective
from riskframe.operators import metrics

METRICS: dict[Objective, str] = {"binary": "auc", "regression": "rmse"}
BUCKETS_PER_LOGIT = 2048

_ROUNDS_PER_PASS = 256
_TOLERANCE = 1e-12

Scores = Mapping[int, float | None]


def find_best_round(
    score_candidates: Callable[[range], Scores],
    n_rounds: int,
    patience: int,
    maximize: bool,
    min_horizon: int = 0,
) -> tuple[int, float | None]:
    """Return the earliest best round (one-based) and its score, stopping after ``patience`` rounds without improvement.

    ``score_candidates`` scores the rounds that could be the best in a given range. Undefined scores are ignored.
    If early stopping is known not to trigger before ``min_horizon``, all rounds up to it are requested in one call.
    """
    best_round, best_score, n_evaluated = 1, None, 0
    while n_evaluated < (
        horizon := min(max(best_round + patience, min_horizon), n_rounds)
    ):
        for round_no, score in sorted(
            score_candidates(range(n_evaluated + 1, horizon + 1)).items()
        ):
            if score is not None and (
                best_score is None
                or (score > best_score if maximize else score < best_score)
            ):
                best_round, best_score = round_no, score
        n_evaluated = horizon
    return best_round, best_score


@dataclass(frozen=True)
class HoldoutValidator:
    """Evaluates a model on a holdout DataFrame with a ``label`` column and a ``values`` feature array column."""

    holdout: DataFrame
    model: BoostedTrees

    def best_round(self, patience: int) -> tuple[int, float | None]:
        """Return the round selected by early stopping and its exact AUC or RMSE."""
        n_rounds = len(self.model.trees)
        all_rounds = range(1, n_rounds + 1)
        if self.model.objective != "binary":
            rmse_by_round = self._scores_by_round(all_rounds)
            return find_best_round(
                lambda rounds: {n: rmse_by_round[n] for n in rounds},
                n_rounds,
                patience,
                maximize=False,
            )

        bounds = [
            row
            for round_batch in batched(all_rounds, _ROUNDS_PER_PASS)
            for row in self._auc_bounds(round_batch).collect()
        ]

        def get_candidate_rounds(rounds: range) -> list[int]:
            bounds_in_range = [row for row in bounds if row.round_no in rounds]
            best_lower_bound = (
                max((row.estimate - row.error for row in bounds_in_range), default=0)
                - _TOLERANCE
            )
            return sorted(
                row.round_no
                for row in bounds_in_range
                if row.estimate + row.error >= best_lower_bound
            )

        # Early stopping cannot trigger sooner than it would if the earliest candidate were the best round.
        min_horizon = 0
        while min_horizon < (
            horizon := min(get_candidate_rounds(all_rounds[:min_horizon]), default=1)
            + patience
        ):
            min_horizon = horizon
        return find_best_round(
            lambda rounds: self._scores_by_round(get_candidate_rounds(rounds)),
            n_rounds,
            patience,
            True,
            min_horizon,
        )

    def scores(self, rounds: Sequence[int]) -> list[float | None]:
        """Return the exact AUC or RMSE after each given round, or None where it is undefined."""
        scores_by_round = {}
        for round_batch in batched(rounds, _ROUNDS_PER_PASS):
            if self.model.objective == "binary":
                metric_df = metrics.auc(
                    self._margins(round_batch),
                    F.col("label") == 1,
                    "margin",
                    by="round_no",
                )
            else:
                metric_df = metrics.rmse(
                    self._margins(round_batch), "label", "margin", by="round_no"
                )
            scores_by_round.update(
                metric_df.select("round_no", METRICS[self.model.objective]).collect()
            )
        return [scores_by_round.get(round_no) for round_no in rounds]

    def _scores_by_round(self, rounds: Sequence[int]) -> Scores:
        return dict(zip(rounds, self.scores(rounds), strict=True))

    def _auc_bounds(self, rounds: Sequence[int]) -> DataFrame:
        """Return an AUC estimate and its maximum error per round, treating margins in the same bucket as ties.

        A bucket stores its min and max margin and its positive and negative counts. Each task emits one histogram
        per round. The task functions are closures, so executors do not need this package installed.
        """
        margin_fn, used_values = self.model.margin_function(rounds, F.col("values"))

        def merge_histograms(partials):
            """Merge ``(round_no, buckets)`` pairs into one histogram per round, sorted by ascending margin."""
            histograms = {}
            for round_no, buckets in partials:
                combined = np.concatenate(
                    [histograms.get(round_no, buckets[:0]), buckets]
                )
                min_margins, max_margins, positives, negatives = combined[
                    np.argsort(combined[:, 0])
                ].T
                starts = np.flatnonzero(
                    np.diff(np.floor(min_margins * BUCKETS_PER_LOGIT), prepend=-np.inf)
                )
                counts = [
                    np.add.reduceat(count, starts) for count in (positives, negatives)
                ]
                histograms[round_no] = np.column_stack(
                    [
                        min_margins[starts],
                        np.maximum.reduceat(max_margins, starts),
                        *counts,
                    ]
                )
            return histograms.items()

        def iter_row_buckets(batches):
            for batch in filter(len, batches):
                labels = batch["label"].to_numpy()
                for round_no, margins in zip(
                    rounds, margin_fn(batch["used"]).T, strict=True
                ):
                    yield round_no, np.column_stack(
                        [margins, margins, labels, 1 - labels]
                    )

        def build_partial_histograms(batches):
            for round_no, buckets in merge_histograms(iter_row_buckets(batches)):
                yield pa.RecordBatch.from_pydict(
                    {"round_no": [round_no], "buckets": [buckets.ravel()]}
                )

        def compute_bounds(batches):
            partials = (
                (round_no.as_py(), buckets.values.to_numpy().reshape(-1, 4))
                for batch in batches
                for round_no, buckets in zip(
                    batch["round_no"], batch["buckets"], strict=True
                )
            )
            for round_no, buckets in merge_histograms(partials):
                min_margins, max_margins, positives, negatives = buckets.T
                if n_pairs := positives.sum() * negatives.sum():
                    estimate = (
                        positives * (negatives.cumsum() - negatives / 2)
                    ).sum() / n_pairs
                    error = (positives * negatives / 2)[
                        min_margins < max_margins
                    ].sum() / n_pairs
                    yield pa.RecordBatch.from_pylist(
                        [{"round_no": round_no, "estimate": estimate, "error": error}]
                    )

        input_df = self.holdout.select("label", used_values.alias("used"))
        histograms_df = input_df.mapInArrow(
            build_partial_histograms, "round_no bigint, buckets array<double>"
        )
        return histograms_df.repartition("round_no").mapInArrow(
            compute_bounds, "round_no bigint, estimate double, error double"
        )

    def _margins(self, rounds: Sequence[int]) -> DataFrame:
        margins_df = self.holdout.select(
            "label", self.model.margins_after(rounds, F.col("values")).alias("margins")
        )
        exploded_df = margins_df.selectExpr(
            "label", "posexplode_outer(margins) AS (place, margin)"
        )
        return exploded_df.select(
            "label",
            "margin",
            array_literal(rounds, "array<int>")[F.col("place")].alias("round_no"),
        )
