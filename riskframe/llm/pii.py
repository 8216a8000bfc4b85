"""Detect and redact PII using strict patterns plus a boosted-tree classifier over high-recall candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import to_column
from riskframe.llm.calibration import PlattCalibrator
from riskframe.llm.examples import bounded_sample
from riskframe.llm.flat_trees import FlatTrees
from riskframe.llm.pii_spans import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    KINDS,
    SPANS_TYPE,
    Span,
    extract_span_features,
)
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    to_matrix,
    unused_column_name,
    map_batches,
    sanitize_text,
)
from riskframe.workspace import temporary_materializer

_CALIBRATION_EVERY = 4
_CANDIDATES_PER_BATCH = 4096


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII as all base pattern matches plus candidates that meet the score threshold for their kind."""

    trees: FlatTrees
    scale: PlattCalibrator
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.98,
        max_examples: int = 20_000,
    ) -> PiiDetector:
        """Train on texts with ground-truth ``spans``, e.g. from ``pii_examples.generate_synthetic_examples``.

        At most ``max_examples`` candidates are used. Every fourth is held out to calibrate the scores and to select
        the lowest threshold, starting at 0.5, at which each kind reaches ``min_precision``. If a kind never reaches
        it or has no examples, none of its candidates are accepted.
        """
        schema = "kind string, features array<double>, label int"
        with temporary_materializer(examples.sparkSession, "pii") as materialize:
            # Examples often come from a Python UDF, and chaining two in one task needs two Python workers per core.
            # Executors retain all workers and reuse them in turn, so each would grow to a later job's peak memory.
            examples_df = materialize(
                examples.select(sanitize_text().alias("text"), "spans")
            )
            candidates_df = materialize(
                map_batches(examples_df, "text", _label_candidates, schema)
            )
            sample = bounded_sample(
                candidates_df, max_examples, "features", "label"
            ).toArrow()
        features = to_matrix(
            sample["features"], len(extract_span_features("?", Span(KINDS[0], 0, 1), 0))
        )
        kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()

        holdout_mask = np.arange(len(sample)) % _CALIBRATION_EVERY == 0
        trees = FlatTrees.fit(
            features[~holdout_mask],
            labels[~holdout_mask],
            n_trees=50,
            depth=5,
            learning_rate=0.35,
        )
        margins, kinds, labels = (
            trees.margins(features[holdout_mask]),
            kinds[holdout_mask],
            labels[holdout_mask],
        )
        calibrator = PlattCalibrator.fit(margins, labels)
        kind_masks = {kind: kinds == kind for kind in KINDS}
        return cls(
            trees,
            calibrator,
            {
                k: _select_threshold(
                    calibrator(margins[kind_masks[k]]),
                    labels[kind_masks[k]],
                    min_precision,
                )
                for k in KINDS
            },
        )

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``base_spans`` and its superset ``spans``, replacing existing columns with those names.

        Both are arrays of ``kind``, ``start`` and ``end``, sorted by start and then ``KINDS`` order. Base spans of
        different kinds may overlap. Added spans never overlap another span: higher score wins, then greater length.
        Each row is scanned independently and in full, so duplicates are preserved. Null or empty text has no spans.
        """
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            self._spans,
            f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each span from ``find`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged.

        All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
        """
        temp_col = unused_column_name(docs, "redacted")

        def redact_batch(texts: pa.Array) -> BatchColumns:
            row_spans = enumerate(self._spans(texts)["spans"])
            return {
                temp_col: [
                    _redact_spans(texts[row].as_py(), spans) if spans else None
                    for row, spans in row_spans
                ]
            }

        redacted_df = with_batch_columns(
            docs, sanitize_text(text_col), redact_batch, f"{temp_col} string"
        )
        return redacted_df.withColumn(
            text_col, F.coalesce(F.col(temp_col), to_column(text_col))
        ).drop(temp_col)

    def _spans(self, texts: pa.Array) -> BatchColumns:
        base = [[] for _ in range(len(texts))]
        accepted = [[] for _ in range(len(texts))]
        for pattern in BASE_PATTERNS:
            for row, span in pattern.find(texts):
                base[row].append(span)
        for batch in batched(_generate_candidates(texts), _CANDIDATES_PER_BATCH):
            rows, spans, features = zip(*batch, strict=True)
            scores = self.scale(self.trees.margins(np.array(features, float)))
            for row, span, score in zip(rows, spans, scores.tolist(), strict=True):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append((score, span))
        return {
            "base_spans": list(map(_sort_spans, base)),
            "spans": list(map(_select_spans, base, accepted)),
        }


def _generate_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, list[float]]]:
    """Yield the row index, span and features of every candidate pattern match."""
    get_text = cache(lambda row: texts[row].as_py())
    for pattern_idx, pattern in enumerate(CANDIDATE_PATTERNS):
        for row, span in pattern.find(texts):
            yield row, span, extract_span_features(get_text(row), span, pattern_idx)


def _label_candidates(examples: pa.RecordBatch) -> BatchColumns:
    ground_truth = [
        {Span(**span) for span in spans or ()}
        for spans in examples["spans"].to_pylist()
    ]
    candidates = list(_generate_candidates(examples["text"]))
    return {
        "kind": [span.kind for _, span, _ in candidates],
        "features": [list(map(float, features)) for _, _, features in candidates],
        "label": [int(span in ground_truth[row]) for row, span, _ in candidates],
    }


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _select_spans(base: list[Span], accepted: list[tuple[float, Span]]) -> list[Span]:
    ranked_spans = [
        span
        for _, span in sorted(
            accepted, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
        )
    ]
    selected = []
    covered = bytearray(max((span.end for span in base + ranked_spans), default=0))
    for idx, span in enumerate(base + ranked_spans):
        if idx < len(base) or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return _sort_spans(selected)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
