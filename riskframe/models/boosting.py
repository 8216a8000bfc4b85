"""MLlib gradient-boosted trees with early stopping on a holdout set.

MLlib bins the data once per fit and trains each round's tree on the gradients of the ensemble so far. The first tree
is the initial model, and every later tree is scaled by the learning rate. MLlib supports neither early stopping on
AUC with patience nor warm starts. Training therefore begins with a few hundred rounds and restarts with three times
as many if the holdout score is still improving. Using the same seed reproduces the earlier trees before adding more.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import ColumnNames, to_column, names
from riskframe.models.features import FeatureSpace
from riskframe.models.trees import BoostedTrees, Objective, Tree, extract_trees
from riskframe.models.validation import BUCKETS_PER_LOGIT, METRICS, HoldoutValidator
from riskframe.workspace import estimate_cache_bytes, get_shared_folder

MAX_ROUNDS = 5000

_GROWTH = 3
_MIN_SHARE = 1e-6
_MAX_OFFSET = 30.0
# Each partition costs two tasks and a full set of histograms per tree level, regardless of its row count.
# Keep partitions large, and exceed _AMPLE_TASKS only when memory requires it.
_MIN_ROWS_PER_TASK = 50_000
_AMPLE_TASKS = 24
_MAX_BYTES_PER_TASK = 256 << 20


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Training stops ``patience`` rounds after the best holdout score, or at ``round_limit``."""

    learning_rate: float = 0.01
    min_leaf_rows: int = 30
    feature_share: float = 0.5
    row_share: float = 0.8
    max_depth: int = 4
    max_bins: int = 32
    round_limit: int = MAX_ROUNDS
    patience: int = 100

    def __post_init__(self) -> None:
        if not 1 <= self.round_limit <= MAX_ROUNDS:
            raise ValueError(f"round_limit must be from 1 to {MAX_ROUNDS}")
        if self.patience < 1:
            raise ValueError("patience must be at least 1")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")


@dataclass(frozen=True)
class FitResult:
    """A model truncated to its best round, its holdout ``score`` (None if undefined) and the trees of later rounds."""

    model: BoostedTrees
    score: float | None
    later_trees: Sequence[Tree]
    ended_by: Literal["patience", "round_limit"]
    n_fitted: int
    n_holdout: int

    @property
    def best_round(self) -> int:
        """The number of boosting rounds in the final model."""
        return len(self.model.trees)

    @property
    def metric(self) -> str:
        """The name of the holdout evaluation metric."""
        return METRICS[self.model.objective]

    def curve(self, holdout_df: DataFrame, label: str) -> list[float | None]:
        """Return the exact score after each trained round. This ranks the holdout rows once per round."""
        full_model = replace(
            self.model, trees=[*self.model.trees, *self.later_trees]
        ).narrowed()
        eval_df = holdout_df.select(
            to_column(label).cast("double").alias("label"),
            full_model.features.values().alias("values"),
        )
        return HoldoutValidator(eval_df, full_model).scores(
            range(1, len(full_model.trees) + 1)
        )


def prepare_training_data(
    rows: DataFrame,
    features: FeatureSpace,
    row_key: ColumnNames,
    keep: ColumnNames,
    packed_features: Mapping[str, Sequence[str]] | None = None,
    needed: str = "true",
) -> DataFrame:
    """Assemble, partition and checkpoint feature vectors for reuse across fits. ``keep`` lists passthrough columns.

    MLlib samples rows per partition, so partitioning and sort order depend only on the unique ``row_key``. The same
    rows then produce the same model on any cluster, regardless of their storage layout.

    ``packed_features`` maps vector columns to the features they contain, which must come last. These stay sparse.
    Only rows matching the SQL predicate ``needed`` are assembled; the filter does not affect partition assignment.
    """
    get_shared_folder(rows.sparkSession)
    n_tasks = _choose_task_count(rows.count(), features)
    key = F.struct(*map(to_column, names(row_key))).alias("key")
    vector_columns = features.vector_parts(packed_features or {})
    # VectorAssembler emits sparse vectors when they are smaller, for example with many token columns.
    assembler = VectorAssembler(inputCols=list(vector_columns), outputCol="features")
    input_df = rows.filter(needed).select(
        key, *vector_columns.values(), *map(to_column, names(keep))
    )
    assembled_df = assembler.transform(input_df).drop(*vector_columns)
    # Drop the assembler's per-feature metadata, which would be serialized with every task of every fit.
    assembled_df = assembled_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": len(features.names)}}
    )
    return (
        assembled_df.repartition(n_tasks, "key")
        .sortWithinPartitions("key")
        .drop("key")
        .checkpoint()
    )


def max_concurrent_fits(prepared: DataFrame, features: FeatureSpace) -> int:
    """Estimate how many fits on this data the cluster can cache concurrently (at least 1).

    Each fit caches its own dense copy of the data and scans it once per tree level. Fits that evict each other's
    cached data would have to read it back from disk on every scan.
    """
    return max(
        1,
        estimate_cache_bytes(prepared.sparkSession)
        // _estimate_cached_bytes(max(prepared.count(), 1), features),
    )


def fit(
    prepared: DataFrame,
    features: FeatureSpace,
    label: str,
    objective: Objective,
    in_holdout: Column,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 0,
) -> FitResult:
    """Train on the non-holdout rows and truncate the model to the round with the best holdout score.

    ``prepared`` comes from ``prepare_training_data`` and is not reshuffled. ``label`` must be non-null, and 0 or 1 for
    the binary objective. Classifiers are calibrated so their mean probability matches the training positive rate.
    """
    labeled_df = prepared.select(
        "features",
        to_column(label).cast("double").alias("label"),
        in_holdout.alias("in_holdout"),
    )
    stat_exprs = ["count(y)", "count_if(y IS NULL)", "avg(y)", "min(y) < max(y)"]
    train_labels_df = labeled_df.selectExpr("if(in_holdout, NULL, label) AS y")
    n_train, n_holdout, label_mean, label_varies = train_labels_df.selectExpr(
        *stat_exprs
    ).first()
    train_df = labeled_df.filter("NOT in_holdout").withMetadata(
        "features", features.attributes(n_train)
    )
    holdout_df = labeled_df.filter("in_holdout").select(
        "label", vector_to_array(F.col("features")).alias("values")
    )

    n_rounds, stop_round = settings.patience, None
    while stop_round is None:
        n_rounds = min(_GROWTH * n_rounds, settings.round_limit)
        if label_varies:
            full_model = _train_ensemble(
                train_df,
                features,
                objective,
                replace(settings, round_limit=n_rounds),
                seed,
            )
        else:
            full_model = BoostedTrees(
                objective,
                features,
                _base_margin(objective, label_mean or 0.0),
                [0.0] * n_rounds,
            )
        best_round, score = HoldoutValidator(holdout_df, full_model).best_round(
            settings.patience
        )
        if (
            best_round + settings.patience <= n_rounds
            or n_rounds == settings.round_limit
        ):
            stop_round = min(best_round + settings.patience, n_rounds)

    model = full_model.up_to(best_round)
    if label_varies and objective == "binary":
        model = replace(
            model, base=_find_calibration_offset(train_df, model, label_mean)
        )
    ended_by = (
        "patience" if stop_round == best_round + settings.patience else "round_limit"
    )
    return FitResult(
        model,
        score,
        full_model.trees[best_round:stop_round],
        ended_by,
        n_train,
        n_holdout,
    )


def _estimate_cached_bytes(n_rows: int, features: FeatureSpace) -> int:
    """Estimate MLlib's cache size: per row, a 4-byte bin per feature plus label, sample weight and prediction objects."""
    return n_rows * (4 * len(features.names) + 200)


def _choose_task_count(n_rows: int, features: FeatureSpace) -> int:
    min_tasks_for_memory = math.ceil(
        _estimate_cached_bytes(n_rows, features) / _MAX_BYTES_PER_TASK
    )
    return max(1, min(n_rows // _MIN_ROWS_PER_TASK, _AMPLE_TASKS), min_tasks_for_memory)


def _train_ensemble(
    train_df: DataFrame,
    features: FeatureSpace,
    objective: Objective,
    settings: BoostingSettings,
    seed: int,
) -> BoostedTrees:
    estimator = (GBTClassifier if objective == "binary" else GBTRegressor)(
        maxIter=settings.round_limit,
        # The gradient of MLlib's squared error is twice the residual.
        stepSize=settings.learning_rate / (1 if objective == "binary" else 2),
        maxDepth=settings.max_depth,
        maxBins=max(
            [settings.max_bins, *[n_codes + 1 for n_codes in features.n_codes.values()]]
        ),
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        seed=seed * MAX_ROUNDS,
    )
    ensemble = estimator.fit(train_df)
    # MLlib's classifier margin is half the log-odds.
    weights = [
        weight * (2 if objective == "binary" else 1) for weight in ensemble.treeWeights
    ]
    return BoostedTrees(
        objective,
        features,
        0.0,
        extract_trees(train_df.sparkSession, ensemble, weights),
    )


def _base_margin(objective: Objective, label_mean: float) -> float:
    if objective == "regression":
        return label_mean
    positive_rate = min(max(label_mean, _MIN_SHARE), 1 - _MIN_SHARE)
    return math.log(positive_rate / (1 - positive_rate))


def _find_calibration_offset(
    train_df: DataFrame, model: BoostedTrees, share: float
) -> float:
    """Find the margin offset that gives a mean probability of ``share``, by bisection on a histogram of margins."""
    values_df = train_df.select(vector_to_array(F.col("features")).alias("values"))
    margin = model.margins_after([len(model.trees)], F.col("values"))[0]
    histogram_df = (
        values_df.select(F.round(margin * BUCKETS_PER_LOGIT).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    margins, counts = (
        np.array(sorted(histogram_df.collect())) / [BUCKETS_PER_LOGIT, 1]
    ).T
    low, high = -_MAX_OFFSET, _MAX_OFFSET
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_too_low = (
            np.average(1 / (1 + np.exp(-margins - mid)), weights=counts) < share
        )
        low, high = (mid, high) if is_too_low else (low, mid)
    return low
