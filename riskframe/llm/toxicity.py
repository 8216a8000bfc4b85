"""Toxicity scoring based on the likelihood ratio between a toxic and a non-toxic language model.

Both are interpolated Kneser-Ney bigram models that back off to the same counts, pooled over the classes. An n-gram
unseen in one class therefore still gets a small probability from the shared backoff distribution.

The models also share a vocabulary of discriminative terms: words and stems that are much more frequent in toxic
texts. Each word maps to the most discriminative term among itself and its stems, and out-of-vocabulary words map to
a single unknown symbol. With a full vocabulary, differences in language and topic between the two classes' examples
would outweigh the few words that make a text toxic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.calibration import RateCalibrator
from riskframe.llm.examples import sample_labelled_texts
from riskframe.llm.kneser_ney import (
    UNKNOWN_SYMBOL,
    BigramCounts,
    BigramModel,
    collect_bigram_counts,
    compute_shared_backoff,
)
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    map_batches,
    sanitize_text,
)
from riskframe.llm.texts import GOLDEN_RATIO_64, TextBatch, as_bytes, lookup_indices
from riskframe.workspace import Materializer, temporary_materializer

STEM_BYTES = (6, 5, 4)
# A term is discriminative if its lift (toxic rate / non-toxic rate) and G-test statistic both reach these thresholds.
MIN_LIFT = 8.0
MIN_G_STATISTIC = 15.0

_FOLDS = 4
_PADDING_WORDS = 30
_OWNER_BITS = np.uint64(20)
_IS_SEPARATOR = np.array(
    [
        byte < 128 and chr(byte) not in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
# UTF-8 lead byte to sequence length, for Latin-1 symbols and for general punctuation and symbols.
_WIDE_SEPARATORS = {0xC2: 2, 0xE2: 3}


class _TokenizedBatch:
    """Texts tokenized into lower-cased words. ``forms`` holds term hashes: one row for words, one per stem length."""

    def __init__(self, texts: pa.Array):
        batch = TextBatch(as_bytes(pc.utf8_lower(texts)))
        separator_mask = _IS_SEPARATOR.take(batch.data)
        for lead_byte, length in _WIDE_SEPARATORS.items():
            separator_mask[
                np.flatnonzero(batch.data == lead_byte)[:, None] + np.arange(length)
            ] = True
        self.spans = words = batch.runs_between(separator_mask)
        lengths = words.ends - words.starts
        stems = [
            batch.leading_bytes(words.starts, np.minimum(lengths, n))
            | np.uint64(n << 56)
            for n in STEM_BYTES
        ]
        self.forms = (
            np.stack([batch.hashes(words), *stems]) * GOLDEN_RATIO_64 >> _OWNER_BITS
        )

    def bigrams(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each word. A text's first word follows ``UNKNOWN_SYMBOL``."""
        ranks = lookup_indices(vocabulary, self.forms.ravel()).reshape(self.forms.shape)
        best_ranks = (
            np.where(ranks >= 0, ranks, len(vocabulary)).min(axis=0).astype(np.int64)
        )
        symbols = np.where(best_ranks < len(vocabulary), best_ranks + 1, UNKNOWN_SYMBOL)
        prev_symbols = np.roll(symbols, 1)
        prev_symbols[self.spans.offsets[:-1][self.spans.counts > 0]] = UNKNOWN_SYMBOL
        return prev_symbols, symbols


@dataclass(frozen=True)
class ModelPair:
    """The non-toxic and toxic bigram models and their shared vocabulary, sorted by descending G-statistic."""

    vocabulary: np.ndarray
    ordinary: BigramModel
    toxic: BigramModel

    @classmethod
    def from_counts(
        cls, vocabulary: np.ndarray, non_toxic: BigramCounts, toxic: BigramCounts
    ) -> ModelPair:
        """Build both class models, smoothed toward their pooled counts."""
        backoff = compute_shared_backoff([non_toxic, toxic])
        return cls(
            vocabulary,
            BigramModel.smooth(non_toxic, backoff),
            BigramModel.smooth(toxic, backoff),
        )

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio (toxic over non-toxic) and word count."""
        words = _TokenizedBatch(texts)
        bigrams = words.bigrams(self.vocabulary)
        word_log_ratios = np.log(
            self.toxic.probabilities(*bigrams) / self.ordinary.probabilities(*bigrams)
        )
        return (
            np.bincount(words.spans.owners, word_log_ratios, len(texts)).astype(float),
            words.spans.counts,
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Calibrates the per-word log-likelihood ratio into the probability that a text is toxic."""

    models: ModelPair
    scale: RateCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int | None = None,
        max_terms: int = 100_000,
        max_bigrams: int = 2_000_000,
    ) -> ToxicityClassifier:
        """Train on every document labelled toxic or non-toxic in ``labels`` (``doc_id``, ``label``).

        All words and bigrams are counted in Spark. The models keep at most ``max_terms`` discriminative terms and
        ``max_bigrams`` bigrams, chosen by frequency; the pruned probability mass goes to the backoff. Calibration
        uses out-of-fold scores from four more model pairs, which are counted in the same passes.
        If either class has no examples, every text is scored with the smoothed toxic base rate. The training data is
        sampled only if ``max_examples`` is set.
        """
        with temporary_materializer(docs.sparkSession, "toxicity") as materialize:
            examples = sample_labelled_texts(docs, labels, max_examples)
            examples = materialize(
                examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
            )
            vocabularies = _build_vocabularies(examples, max_terms, materialize)
            schema = "model int, before long, symbol long, n long"
            bigrams = map_batches(
                examples, "text", partial(_count_bigrams, vocabularies), schema
            )
            vocab_sizes = [
                len(vocabulary) + 1 for vocabulary in vocabularies for _ in (0, 1)
            ]
            counts = collect_bigram_counts(
                bigrams, vocab_sizes, max_bigrams, materialize
            )
            *fold_models, models = map(
                ModelPair.from_counts, vocabularies, counts[0::2], counts[1::2]
            )
            scored = map_batches(
                examples,
                "text",
                partial(_score_out_of_fold, fold_models),
                "ratio double, n long, label int",
            )
            calibration_df = materialize(scored).selectExpr(
                "ratio AS total", "n AS length", "n AS size", "label"
            )
            return cls(
                models,
                RateCalibrator.fit_table(calibration_df, _PADDING_WORDS, materialize),
            )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``log_ratio_per_word`` and ``score`` (0 to 1) columns.

        Each row is scored independently on its full text, so duplicate rows are kept and other columns have no effect.
        A text that is null or has no words gets a ratio of 0 and the score of a typical example.
        """
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            self._scores,
            "log_ratio_per_word double, score double",
        )

    def _scores(self, texts: pa.Array) -> BatchColumns:
        ratios, lengths = self.models.log_ratios(texts)
        return {
            "log_ratio_per_word": ratios / np.maximum(lengths, 1),
            "score": self.scale(ratios, lengths, lengths),
        }


def _count_terms(examples: pa.RecordBatch) -> BatchColumns:
    """Count term occurrences per ``cell`` (``2 * fold + label``). Each distinct word is counted once per text."""
    words = _TokenizedBatch(examples["text"])
    cell_mask = (np.uint64(1) << _OWNER_BITS) - np.uint64(1)
    cells = (2 * examples["fold"].to_numpy() + examples["label"].to_numpy()).astype(
        np.uint64
    )
    first_indices = np.unique(
        words.forms[0] << _OWNER_BITS | words.spans.owners.view(np.uint64),
        return_index=True,
    )[1]
    packed_keys = (
        words.forms[:, first_indices] << _OWNER_BITS
        | cells[words.spans.owners[first_indices]]
    )
    keys, counts = np.unique(packed_keys, return_counts=True)
    return {
        "term": (keys >> _OWNER_BITS).view(np.int64),
        "cell": (keys & cell_mask).astype(np.int32),
        "n": counts,
    }


def _build_vocabularies(
    examples: DataFrame, max_terms: int, materialize: Materializer
) -> list[np.ndarray]:
    """Build a vocabulary of discriminative terms with each fold held out in turn, then one from all examples."""
    cols = [f"n_{cell}" for cell in range(2 * _FOLDS)]
    by_term = map_batches(
        examples, "text", _count_terms, "term long, cell int, n long"
    ).groupBy("term")
    terms = materialize(
        by_term.agg(
            *[
                F.expr(f"sum(if(cell = {cell}, n, 0)) AS {name}")
                for cell, name in enumerate(cols)
            ]
        )
    )
    totals = np.array(
        [total or 0 for total in terms.agg(*map(F.sum, cols)).first()]
    ).reshape(_FOLDS, 2)

    n_non_toxic, n_toxic = (F.expr(" + ".join(cols[label::2])) for label in (0, 1))
    total_non_toxic, total_toxic = totals.sum(axis=0).astype(float).tolist()
    prefiltered = terms.filter(
        (n_toxic > 1)
        & (n_toxic * total_non_toxic >= n_non_toxic * total_toxic * MIN_LIFT / 2)
    )
    top_terms = prefiltered.orderBy(n_toxic.desc(), "term").limit(max_terms).toArrow()
    counts = np.column_stack([top_terms[name].to_numpy() for name in cols]).reshape(
        -1, _FOLDS, 2
    )
    candidates = top_terms["term"].to_numpy().astype(np.uint64)
    train_masks = [np.arange(_FOLDS) != held_out for held_out in range(_FOLDS + 1)]
    return [
        candidates[
            _select_discriminative_terms(
                counts[:, mask].sum(axis=1), totals[mask].sum(axis=0)
            )
        ]
        for mask in train_masks
    ]


def _select_discriminative_terms(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the indices of the discriminative terms, sorted by descending G-statistic.

    ``counts`` holds each term's non-toxic and toxic count, and ``totals`` holds the class totals over all terms.
    """
    if not totals.all():
        return np.zeros(0, np.int64)
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * totals / totals.sum()
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    rates = counts / totals
    indices = np.flatnonzero(
        (g_statistic >= MIN_G_STATISTIC) & (rates[:, 1] >= MIN_LIFT * rates[:, 0])
    )
    return indices[np.argsort(-g_statistic[indices], kind="stable")]


def _count_bigrams(
    vocabularies: list[np.ndarray], examples: pa.RecordBatch
) -> BatchColumns:
    """Count bigrams per ``model``, whose id is ``2 * held_out + label`` for the held-out fold and class label."""
    words = _TokenizedBatch(examples["text"])
    folds, labels = (
        examples[name].to_numpy().astype(np.int64)[words.spans.owners]
        for name in ("fold", "label")
    )
    shape = (2 * len(vocabularies), *[1 + max(map(len, vocabularies))] * 2)
    flat_indices = [
        np.ravel_multi_index(
            (2 * held_out + labels, *words.bigrams(vocabulary)), shape
        )[folds != held_out]
        for held_out, vocabulary in enumerate(vocabularies)
    ]
    distinct, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return dict(
        zip(
            ("model", "before", "symbol", "n"),
            (*np.unravel_index(distinct, shape), counts),
            strict=True,
        )
    )


def _score_out_of_fold(
    unseen_by: list[ModelPair], examples: pa.RecordBatch
) -> BatchColumns:
    ratios = np.zeros(len(examples))
    lengths = np.zeros(len(examples), np.int64)
    for fold, models in enumerate(unseen_by):
        in_fold = examples["fold"].to_numpy() == fold
        ratios[in_fold], lengths[in_fold] = models.log_ratios(
            examples["text"].filter(in_fold)
        )
    return {"ratio": ratios, "n": lengths, "label": examples["label"]}
