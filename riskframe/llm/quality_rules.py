"""Document quality filtering from text statistics: two fixed rules, then monotonic boosted trees for those that pass."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.llm.calibration import sigmoid
from riskframe.llm.examples import sample_labelled_texts
from riskframe.llm.flat_trees import FlatTrees
from riskframe.llm.tasks import BatchColumns, with_batch_columns, sanitize_text
from riskframe.llm.texts import (
    GOLDEN_RATIO_64,
    Spans,
    TextBatch,
    as_bytes,
    is_space,
    sorted_distinct,
    window_hashes,
)

REPEAT_WINDOW = 5

# Byte values counted by each statistic. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": [
        byte for byte in range(256) if not is_space(byte) and not 0x80 <= byte <= 0xBF
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(string.punctuation.encode()),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_stutters",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

# Each feature is a ratio of two statistics: (numerator, denominator).
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
DEFAULT_DIRECTIONS = {
    "symbol_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
    "distinct_share": 1,
}


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts with too few words, too much repetition, or a model score below ``min_score``."""

    trees: FlatTrees
    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        monotone_constraints: Mapping[str, int] = DEFAULT_DIRECTIONS,
        max_examples: int = 20_000,
    ) -> QualityRules:
        """Train on at most ``max_examples`` documents labelled good or bad in ``labels`` (``doc_id``, ``label``).

        The score is non-increasing in features constrained to -1 and non-decreasing in those constrained to 1.
        With no labels, every text scores 0.5, so only the fixed rules reject documents.
        """
        if unknown := set(monotone_constraints) - set(FEATURES):
            raise ValueError(f"Unknown features: {', '.join(sorted(unknown))}")
        stats_df = with_batch_columns(
            sample_labelled_texts(docs, labels, max_examples),
            sanitize_text(),
            measure,
            _STATISTICS_SCHEMA,
        )
        sample = (
            stats_df.drop("text")
            .orderBy(*STATISTICS, "label")
            .limit(max_examples)
            .toArrow()
        )
        columns = {name: sample[name].to_numpy() for name in sample.column_names}
        return cls(
            FlatTrees.fit(
                _build_feature_matrix(columns),
                columns["label"],
                [monotone_constraints.get(name, 0) for name in FEATURES],
            )
        )

    def judge(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``STATISTICS``, ``base_failed``, ``score`` and ``kept``, replacing existing columns with those names.

        Each row is scored independently on its full text, so duplicates are preserved and other columns are ignored.
        Null or empty text has no words and fails the fixed rules. The ``min_score`` threshold is inclusive.
        """
        schema = (
            f"{_STATISTICS_SCHEMA}, base_failed boolean, score double, kept boolean"
        )
        return with_batch_columns(docs, sanitize_text(text_col), self._verdicts, schema)

    def _verdicts(self, texts: pa.Array) -> BatchColumns:
        counts = measure(texts)
        too_short = counts["n_words"] < self.min_words
        failed = too_short | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        scores = sigmoid(self.trees.margins(_build_feature_matrix(counts)))
        return {
            **counts,
            "base_failed": failed,
            "score": scores,
            "kept": ~failed & (scores >= self.min_score),
        }


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_stutters`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once.
    """
    raw = as_bytes(texts)
    batch = TextBatch(raw)
    words = batch.words()
    hashes = batch.hashes(words)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in raw]
    )
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw]
    is_consecutive_duplicate = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_lines": np.array([len(text_lines) for text_lines in lines]),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
        "n_repeat_words": np.bincount(
            words.owners[_repeated_window_mask(hashes, words)], minlength=len(raw)
        ),
        "n_distinct_words": np.array(
            [
                len(sorted_distinct(word_hashes))
                for word_hashes in np.split(hashes, words.offsets[1:-1])
            ]
        ),
        "n_stutters": np.bincount(
            words.owners[1:][is_consecutive_duplicate], minlength=len(raw)
        ),
    }


def _repeated_window_mask(hashes: np.ndarray, words: Spans) -> np.ndarray:
    ngram_hashes, is_full = window_hashes(hashes, words, REPEAT_WINDOW)
    text_ngram_keys = ngram_hashes + words.owners.view(np.uint64) * GOLDEN_RATIO_64
    sorted_keys = np.sort(text_ngram_keys[is_full])
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = np.flatnonzero(
        is_full & np.asarray(pc.is_in(pa.array(text_ngram_keys), duplicate_keys))
    )
    covered = np.zeros(len(hashes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in FEATURES.values()
        ]
    )
