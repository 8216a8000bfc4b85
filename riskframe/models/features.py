"""Convert named feature columns into the numeric arrays used by tree models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import to_column, quote_identifier

# Replaces null, NaN and infinity. It sorts below every valid value, so a single split can isolate missing values.
MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class FeatureSpace:
    """The ordered features of a model.

    ``n_codes`` maps each categorical feature to its number of zero-based codes. Trees can split on any subset of
    the codes, with one extra level for missing or unknown codes. All other features are treated as continuous.
    """

    names: Sequence[str]
    n_codes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_categories(
        cls,
        names: Sequence[str],
        source_columns: Mapping[str, str],
        encoding_df: DataFrame,
    ) -> FeatureSpace:
        """Build a feature space with one level per code from ``encoders.fit_category_encoding``.

        ``source_columns`` maps each encoded column to the column its encoding was fitted on.
        """
        cardinalities = dict(
            encoding_df.groupBy("column_name").agg(F.max("code") + 1).collect()
        )
        return cls(
            list(names),
            {
                name: cardinalities[source_columns[name]]
                for name in names
                if source_columns.get(name) in cardinalities
            },
        )

    def subset(self, indices: Sequence[int]) -> FeatureSpace:
        """Return the features at the given zero-based indices."""
        selected_names = [self.names[index] for index in indices]
        return FeatureSpace(
            selected_names,
            {
                name: self.n_codes[name]
                for name in selected_names
                if name in self.n_codes
            },
        )

    def values(self) -> Column:
        """Return each row's features as an array of finite doubles. Missing values are encoded, so no row is dropped."""
        return F.expr(f"array({', '.join(map(self._value, self.names))})")

    def vector_parts(
        self, packed_features: Mapping[str, Sequence[str]]
    ) -> dict[str, Column]:
        """Return named vector columns whose concatenation equals ``values``.

        The trailing features come from the vector columns in ``packed_features``. A null vector means that all of
        its features are missing.
        """
        packed_names = [
            name for feature_names in packed_features.values() for name in feature_names
        ]
        n_scalar = len(self.names) - len(packed_names)
        if list(self.names[n_scalar:]) != packed_names:
            raise ValueError(
                "The packed features must be the last ones, in their order"
            )
        sized_vectors = (
            [(array_to_vector(self.subset(range(n_scalar)).values()), n_scalar)]
            if n_scalar
            else []
        )
        for name, feature_names in packed_features.items():
            missing_vector = array_to_vector(
                F.array_repeat(F.lit(MISSING_SENTINEL), len(feature_names))
            )
            sized_vectors.append(
                (F.coalesce(to_column(name), missing_vector), len(feature_names))
            )
        return {
            f"__part_{i}": vector.alias(
                f"__part_{i}", metadata={"ml_attr": {"num_attrs": size}}
            )
            for i, (vector, size) in enumerate(sized_vectors)
        }

    def attributes(self, n_rows: float = math.inf) -> dict[str, Any]:
        """Build the column metadata that tells MLlib which features are categorical.

        MLlib rejects features with more levels than training rows, so those are treated as continuous.
        The metadata is serialized with every training task, so numeric features (the default) are omitted.
        """
        attrs: dict[str, list] = {}
        for index, name in enumerate(self.names):
            if self.n_codes.get(name, math.inf) < n_rows:
                attrs.setdefault("nominal", []).append(
                    {"idx": index, "num_vals": self.n_codes[name] + 1}
                )
        return {"ml_attr": {"attrs": attrs, "num_attrs": len(self.names)}}

    def _value(self, name: str) -> str:
        if name in self.n_codes:
            return f"if({quote_identifier(name)} >= 0 AND {quote_identifier(name)} < {self.n_codes[name]}, {quote_identifier(name)} + 1D, 0D)"
        return f"if(abs(double({quote_identifier(name)})) < {-MISSING_SENTINEL}D, double({quote_identifier(name)}), {MISSING_SENTINEL}D)"
