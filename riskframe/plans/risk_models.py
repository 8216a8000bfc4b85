"""Second phase of the renewal job: train large-claim, any-claim and claim-amount models on repeated holdout splits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from itertools import groupby, product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import create_literal_df
from riskframe.models import boosting
from riskframe.models.boosting import BoostingSettings, FitResult
from riskframe.models.features import FeatureSpace
from riskframe.models.trees import BoostedTrees, Objective
from riskframe.operators import metrics
from riskframe.operators.splits import TimeSplit, holdout_flag, split_seed
from riskframe.plans.phases import Phase
from riskframe.plans.training_table import TrainingTable
from riskframe.workspace import store


@dataclass(frozen=True)
class TargetSpec:
    """Objective, training row filter and tree size limits for one target."""

    objective: Objective
    min_leaf_rows: int
    rows: str = "true"
    fewer_levels: int = 0


LARGE_CLAIM = "target1"
ANY_CLAIM = "target2"
CLAIM_AMOUNT = "target3"
TARGETS = {
    LARGE_CLAIM: TargetSpec("binary", min_leaf_rows=100),
    ANY_CLAIM: TargetSpec("binary", min_leaf_rows=30),
    # Under a quarter of terms have a claim amount, and a few large outliers would dominate the splits of deeper trees.
    CLAIM_AMOUNT: TargetSpec(
        "regression", min_leaf_rows=30, rows="target3 > 0", fewer_levels=2
    ),
}
_SCORES_SCHEMA = """
    target string, split_no int, n_rows bigint, n_holdout bigint, n_rounds int, metric string, score double,
    ended_by string
"""


@dataclass(frozen=True)
class ModelSettings:
    """Model training settings. Up to ``parallel_fits`` models are fitted concurrently, as memory allows.

    ``features`` restricts the models to a subset of the training table's features.
    """

    boosting: BoostingSettings = BoostingSettings()
    time_split: TimeSplit = TimeSplit()
    features: tuple[str, ...] | None = None
    n_splits: int = 5
    parallel_fits: int = 15


def in_holdout(split_no: int) -> Column:
    """Return whether a term is in the holdout set of the given split."""
    return holdout_flag("row_id", split_seed(split_no))


class RiskModels:
    """Models trained on a persisted training table, saved alongside it under ``models/<target>/split_<n>``."""

    def __init__(self, table: TrainingTable, settings: ModelSettings = ModelSettings()):
        self.table = table
        self.settings = settings
        self.periods = settings.time_split.ranges(table.latest_start)
        self.splits = range(1, settings.n_splits + 1)
        self.features = list(settings.features or table.features)
        if unknown_features := sorted(set(self.features) - set(table.features)):
            raise ValueError(
                f"These are not features of the training table: {', '.join(unknown_features)}"
            )

    def train_all(self, resume: bool = False) -> DataFrame:
        """Train all models, then save and return each one's row counts, best round, score and stopping reason."""
        self.train(TARGETS, resume=resume)
        rows = []
        for target, split_no in product(TARGETS, self.splits):
            fit = self.load(target, split_no)
            n_rows = fit.n_fitted + fit.n_holdout
            rows.append(
                (
                    target,
                    split_no,
                    n_rows,
                    fit.n_holdout,
                    fit.best_round,
                    fit.metric,
                    fit.score,
                    fit.ended_by,
                )
            )
        scores_df = create_literal_df(self.table.spark, rows, _SCORES_SCHEMA)
        store(
            scores_df, storage.join(self.table.work_folder, "models", "holdout_scores")
        )
        return scores_df

    def train(
        self,
        targets: Iterable[str],
        splits: Sequence[int] | None = None,
        resume: bool = False,
    ) -> None:
        """Fit and save one model per target and split, overwriting existing models.

        With ``resume``, skip models that were already fully saved for this table and these settings.
        """
        requested = product(targets, splits or self.splits)
        pending = [
            (t, n)
            for t, n in requested
            if not (resume and self._phase(t, n).is_complete(self._recipe(t)))
        ]
        if not pending:
            return
        features = FeatureSpace.from_categories(
            self.features, self.table.categorical, self.table.categories
        )
        pending_targets = {target for target, _ in pending}
        prepared_df = self._prepare(features, pending_targets)
        max_fits_by_filter = {
            row_filter: boosting.max_concurrent_fits(
                prepared_df.filter(row_filter), features
            )
            for row_filter in {TARGETS[target].rows for target in pending_targets}
        }
        # A trailing batch would have too few fits to keep the cores busy, so run all at once if memory allows.
        if (
            sum(
                Fraction(1, max_fits_by_filter[TARGETS[target].rows])
                for target, _ in pending
            )
            <= 1
        ):
            max_fits_by_filter = dict.fromkeys(max_fits_by_filter, len(pending))
        threads_by_filter = {
            row_filter: min(self.settings.parallel_fits, n_fits)
            for row_filter, n_fits in max_fits_by_filter.items()
        }
        for n_threads, tasks in groupby(
            pending, key=lambda task: threads_by_filter[TARGETS[task[0]].rows]
        ):
            self._fit_together(prepared_df, features, tasks, n_threads)

    def training_rows(self, target: str) -> DataFrame:
        """Return the training-period terms used for this target, including holdout rows."""
        return self.table.rows.filter(self.periods["train"].contains("perini")).filter(
            TARGETS[target].rows
        )

    def later_rows(self) -> DataFrame:
        """Return the terms that start after the training period. These are never used for fitting or early stopping."""
        return self.table.rows.filter(
            F.col("perini") > F.lit(self.periods["train"].last)
        )

    def load(self, target: str, split_no: int) -> FitResult:
        """Load a saved model with its holdout score. Raise if it is missing or was fitted on another training table."""
        phase = self._phase(target, split_no)
        manifest = phase.manifest()
        if manifest["recipe"]["table"] != self.table.build_id:
            raise ValueError(
                f"The model in {phase.folder} was fitted on an earlier training table; train it again"
            )
        model = BoostedTrees.load(self.table.spark, phase.path("model.json"))
        return FitResult(model, **manifest["fit"])

    def learning_curve(self, target: str, split_no: int) -> list[float | None]:
        """Return a saved model's exact holdout score after each boosting round."""
        return self.load(target, split_no).curve(
            self.training_rows(target).filter(in_holdout(split_no)), target
        )

    def ensemble(self, target: str) -> list[BoostedTrees]:
        """Load the saved models for a target, one per split."""
        return [self.load(target, split_no).model for split_no in self.splits]

    def training_predictions(
        self, target: str, split_no: int, prediction_col: str
    ) -> DataFrame:
        """Return ``row_id``, the target, ``in_holdout`` and a saved model's prediction for each training row."""
        prediction = (
            self.load(target, split_no).model.prediction().alias(prediction_col)
        )
        return self.training_rows(target).select(
            "row_id", target, in_holdout(split_no).alias("in_holdout"), prediction
        )

    def evaluate_out_of_time(
        self, target: str, split_no: int, folder: str
    ) -> DataFrame:
        """Return a saved classifier's AUC and Gini per test period. Write predictions and ROC points to ``folder``."""
        test_periods = {
            name: months for name, months in self.periods.items() if name != "train"
        }
        model = self.load(target, split_no).model
        predictions_df = self.later_rows().select(
            "row_id", "perini", target, model.prediction().alias("prob")
        )
        predictions_df = store(predictions_df, storage.join(folder, "predictions"))
        test_names = F.array(
            *[
                F.when(months.contains("perini"), name)
                for name, months in test_periods.items()
            ]
        )
        test_df = predictions_df.withColumn(
            "test_name", F.explode(F.array_compact(test_names))
        )

        is_positive = F.col(target) == 1
        store(
            metrics.roc_curve(test_df, is_positive, "prob", by="test_name"),
            storage.join(folder, "roc_points"),
        )
        bounds = [
            (name, months.first, months.last) for name, months in test_periods.items()
        ]
        periods_df = create_literal_df(
            self.table.spark,
            bounds,
            "test_name string, first_period int, last_period int",
        )
        scores_df = metrics.auc(test_df, is_positive, "prob", by="test_name")
        scores_df = scores_df.selectExpr(
            "test_name",
            "n_positive + n_negative AS n_rows",
            "n_positive",
            "auc",
            "gini",
        )
        return periods_df.join(scores_df, "test_name", "left").fillna(
            0, ["n_rows", "n_positive"]
        )

    def _prepare(self, features: FeatureSpace, targets: Iterable[str]) -> DataFrame:
        packed_features = (
            self.table.packed_features if self.features == self.table.features else {}
        )
        source_df = self.table.compact_rows if packed_features else self.table.rows
        train_df = source_df.filter(self.periods["train"].contains("perini"))
        row_filter = " OR ".join(
            f"({TARGETS[target].rows})" for target in sorted(targets)
        )
        return boosting.prepare_training_data(
            train_df,
            features,
            "row_id",
            ["row_id", *TARGETS],
            packed_features,
            row_filter,
        )

    def _fit_together(
        self,
        prepared_df: DataFrame,
        features: FeatureSpace,
        tasks: Iterable[tuple[str, int]],
        n_threads: int,
    ) -> None:
        with ThreadPoolExecutor(n_threads) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.table.spark)(self._fit),
                    prepared_df,
                    features,
                    *task,
                )
                for task in tasks
            ]
            try:
                for future in futures:
                    future.result()
            finally:
                pool.shutdown(cancel_futures=True)

    def _fit(
        self, prepared_df: DataFrame, features: FeatureSpace, target: str, split_no: int
    ) -> None:
        fit = boosting.fit(
            prepared_df.filter(TARGETS[target].rows),
            features,
            label=target,
            objective=TARGETS[target].objective,
            in_holdout=in_holdout(split_no),
            settings=self._boosting(target),
            seed=split_seed(split_no),
        )
        phase = self._phase(target, split_no)
        phase.begin()
        fit.model.save(self.table.spark, phase.path("model.json"))
        fit_metadata = {
            name: value for name, value in vars(fit).items() if name != "model"
        }
        phase.finish(self._recipe(target), metric=fit.metric, fit=fit_metadata)

    def _boosting(self, target: str) -> BoostingSettings:
        max_depth = max(
            1, self.settings.boosting.max_depth - TARGETS[target].fewer_levels
        )
        return replace(
            self.settings.boosting,
            min_leaf_rows=TARGETS[target].min_leaf_rows,
            max_depth=max_depth,
        )

    def _recipe(self, target: str) -> dict:
        return {
            "table": self.table.build_id,
            "features": self.features,
            "months": asdict(self.periods["train"]),
            "boosting": asdict(self._boosting(target)),
        }

    def _phase(self, target: str, split_no: int) -> Phase:
        return Phase(
            self.table.spark,
            storage.join(self.table.work_folder, "models", target, f"split_{split_no}"),
        )
