"""Fitted boosted-tree models as plain data, with JSON serialization, truncation and vectorized batch inference."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import create_literal_df
from riskframe.models.features import FeatureSpace
from riskframe.workspace import temporary_folder

Objective = Literal["binary", "regression"]
# A leaf value or a split node: {"feature": 3, "at_most": 0.5 or "among": [0, 2], "yes": Tree, "no": Tree}.
Tree = float | dict[str, Any]
# Maps a batch of feature arrays to a matrix of margins, with one row per input array.
MarginFunction = Callable[[pa.Array], np.ndarray]


def extract_trees(
    spark: SparkSession, ensemble: MLWritable, weights: Sequence[float]
) -> list[Tree]:
    """Extract the trees from an MLlib ensemble's saved node table, scaling leaf values by each tree's weight."""
    with temporary_folder(spark, "ensemble") as folder:
        ensemble.save(storage.join(folder, "model"))
        rows = (
            spark.read.parquet(storage.join(folder, "model", "data"))
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes = {(row.treeID, row.id): row for row in rows}

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weights[tree_id] * node.prediction
        feature, split_values, n_categories = node.split
        condition = (
            {"at_most": split_values[0]}
            if n_categories < 0
            else {"among": sorted(map(int, split_values))}
        )
        return {
            "feature": feature,
            **condition,
            "yes": build_subtree(tree_id, node.leftChild),
            "no": build_subtree(tree_id, node.rightChild),
        }

    return [build_subtree(tree_id, 0) for tree_id in range(len(weights))]


def margin_to_prediction(objective: Objective, margin: Column) -> Column:
    """Convert a raw margin to a probability for the binary objective; return it unchanged for regression."""
    return 1 / (1 + F.exp(-margin)) if objective == "binary" else margin


@dataclass(frozen=True)
class BoostedTrees:
    """An additive model consisting of a base margin and one tree per boosting round."""

    objective: Objective
    features: FeatureSpace
    base: float
    trees: Sequence[Tree]

    def up_to(self, round_no: int) -> BoostedTrees:
        """Return the model truncated after the given round."""
        return replace(self, trees=self.trees[:round_no])

    def used_features(self) -> list[int]:
        """Return the indices of the features used in splits, or ``[0]`` if there are no splits."""
        return sorted(
            {feature for tree in self.trees for feature, _ in _iter_splits(tree)}
        ) or [0]

    def narrowed(self) -> BoostedTrees:
        """Return an equivalent model that reads only the ``used_features``."""
        used_indices = self.used_features()
        index_map = {
            old_index: new_index for new_index, old_index in enumerate(used_indices)
        }
        trees = [_reindex_features(tree, index_map) for tree in self.trees]
        return replace(self, features=self.features.subset(used_indices), trees=trees)

    def prediction(self) -> Column:
        """Return a non-null prediction column for a DataFrame that contains the model's feature columns."""
        return mean_prediction([self])

    def margins_after(self, rounds: Sequence[int], values: Column) -> Column:
        """Return an array of margins, one per requested round, for an array column of feature ``values``."""
        return _apply_margin_function(*self.margin_function(rounds, values))

    def margin_function(
        self, rounds: Sequence[int], values: Column
    ) -> tuple[MarginFunction, Column]:
        """Return the executor-side function behind ``margins_after`` and the subset of ``values`` it takes as input."""
        model = self.up_to(max(rounds))
        used_values = F.array(*[values[index] for index in model.used_features()])
        return (
            _build_margin_function(
                model.narrowed().trees, [(self.base, 0, end) for end in rounds]
            ),
            used_values,
        )

    def importances(self) -> list[float]:
        """Return normalized split counts per feature, halving a split's weight at each level of depth."""
        weights: Counter[int] = Counter()
        for tree in self.trees:
            for feature, depth in _iter_splits(tree):
                weights[feature] += 0.5**depth
        total = weights.total() or 1.0
        return [weights[index] / total for index in range(len(self.features.names))]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature list to a single JSON file."""
        storage.write_json(spark, path, {**vars(self), "features": vars(self.features)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a saved model. Its predictions are identical to the original's."""
        payload = storage.read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"There is no model at {path}")
        return cls(**{**payload, "features": FeatureSpace(**payload["features"])})


def mean_prediction(models: Sequence[BoostedTrees]) -> Column:
    """Average the ``predictions`` of an ensemble."""
    return F.aggregate(predictions(models), F.lit(0.0), lambda acc, x: acc + x) / len(
        models
    )


def predictions(models: Sequence[BoostedTrees]) -> Column:
    """Return an array of per-model predictions, computed in one pass. Models must share objective and features."""
    first_model = models[0]
    if any(
        (model.objective, model.features)
        != (first_model.objective, first_model.features)
        for model in models
    ):
        raise ValueError(
            "The models of an ensemble must have the same objective and features"
        )
    trees, spans = [], []
    for model in models:
        spans.append((model.base, len(trees), len(trees) + len(model.trees)))
        trees += model.trees
    combined_model = replace(first_model, trees=trees).narrowed()
    margins = _apply_margin_function(
        _build_margin_function(combined_model.trees, spans),
        combined_model.features.values(),
    )
    return F.transform(
        margins, lambda margin: margin_to_prediction(first_model.objective, margin)
    )


def rank_features(
    spark: SparkSession, models: Sequence[BoostedTrees], top: int | None = None
) -> DataFrame:
    """Rank features by mean importance across models, breaking ties by feature order.

    Returns the columns ``feature``, ``feature_no``, ``importance`` and ``place`` (the rank).
    """
    mean_importances = np.mean([model.importances() for model in models], axis=0)
    feature_names = models[0].features.names
    ranked_rows = [
        (feature_names[i], int(i) + 1, mean_importances[i], rank)
        for rank, i in enumerate(np.argsort(-mean_importances, kind="stable"), start=1)
    ]
    return create_literal_df(
        spark,
        ranked_rows[:top],
        "feature string, feature_no int, importance double, place int",
    )


def _iter_splits(tree: Tree, depth: int = 0) -> Iterator[tuple[int, int]]:
    if isinstance(tree, dict):
        yield tree["feature"], depth
        yield from _iter_splits(tree["yes"], depth + 1)
        yield from _iter_splits(tree["no"], depth + 1)


def _reindex_features(tree: Tree, index_map: Mapping[int, int]) -> Tree:
    if not isinstance(tree, dict):
        return tree
    branches = {
        side: _reindex_features(tree[side], index_map) for side in ("yes", "no")
    }
    return {**tree, "feature": index_map[tree["feature"]], **branches}


def _build_margin_function(
    trees: Sequence[Tree], spans: Sequence[tuple[float, int, int]]
) -> MarginFunction:
    """Build a function that adds ``base`` to the leaf values of ``trees[start:end]`` for each ``(base, start, end)``.

    The returned function is a closure, so executors do not need this package installed.
    """
    boundaries = {boundary for _, start, end in spans for boundary in (start, end)}
    leaf_index_type = np.min_scalar_type(
        max((len(list(_iter_splits(tree))) for tree in trees), default=0)
    ).type

    def is_in_categories(levels, categories):
        """Test membership by indexing a lookup table with the zero-based levels, at a constant cost per row."""
        lookup = np.zeros(max(categories, default=0) + 2, bool)
        lookup[categories] = True
        return lookup.take(levels.astype(np.intp), mode="clip")

    def find_leaf_indices(tree, columns, leaves):
        """Append the tree's leaves to ``leaves`` and return each row's index, using branchless small-integer math."""
        if not isinstance(tree, dict):
            leaves.append(tree)
            return leaf_index_type(len(leaves) - 1)
        feature_values = columns[tree["feature"]]
        mask = (
            feature_values <= tree["at_most"]
            if "at_most" in tree
            else is_in_categories(feature_values, tree["among"])
        )
        yes_indices = find_leaf_indices(tree["yes"], columns, leaves)
        no_indices = find_leaf_indices(tree["no"], columns, leaves)
        return no_indices - mask.view(np.uint8) * (no_indices - yes_indices)

    def predict_tree(tree, columns):
        leaves = []
        leaf_indices = find_leaf_indices(tree, columns, leaves)
        return np.array(leaves).take(leaf_indices)

    def compute_margins(batch: pa.Array) -> np.ndarray:
        columns = np.ascontiguousarray(
            batch.flatten().to_numpy().reshape(len(batch), -1).T
        )
        running_sum = np.zeros(len(batch))
        prefix_sums = {0: running_sum}
        for n_trees, tree in enumerate(trees, start=1):
            running_sum = running_sum + predict_tree(tree, columns)
            if n_trees in boundaries:
                prefix_sums[n_trees] = running_sum
        return np.column_stack(
            [
                base + (prefix_sums[end] - prefix_sums[start])
                for base, start, end in spans
            ]
        )

    return compute_margins


def _apply_margin_function(margin_fn: MarginFunction, values: Column) -> Column:
    @F.arrow_udf("array<double>")
    def tree_sums(batch: pa.Array) -> pa.Array:
        margins = margin_fn(batch)
        return pa.ListArray.from_arrays(
            np.arange(0, margins.size + 1, margins.shape[1], dtype=np.int32),
            margins.ravel(),
        )

    return tree_sums(values)
