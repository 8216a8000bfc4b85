"""Compression-based quality scoring: text compresses better with a dictionary trained on similar text."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.calibration import RateCalibrator
from riskframe.llm.examples import bounded_sample, sample_labelled_texts
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    to_matrix,
    map_batches,
    sanitize_text,
)
from riskframe.llm.texts import as_bytes
from riskframe.workspace import temporary_materializer

# Compress in blocks; otherwise, in a long text, matches against earlier content would displace dictionary matches.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 110 << 10
LEVEL = 3
_PADDING_BYTES = 60
_MIN_TRAINING_BYTES = 8 * BLOCK_BYTES
_FOLDS = 3


@dataclass(frozen=True)
class Dictionaries:
    """A pair of Zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes = field(repr=False)
    good: bytes = field(repr=False)

    @classmethod
    def build(
        cls, blocks: list[pa.Table], holdout_fold: int | None = None
    ) -> Dictionaries:
        """Train the dictionaries on the bad and good blocks, excluding ``holdout_fold`` if given."""
        return cls(
            *(
                _train_dictionary(
                    table["block"].filter(table["fold"].to_numpy() != holdout_fold)
                )
                for table in blocks
            )
        )

    def measure(self, text: bytes) -> tuple[int, int, int]:
        """Return the bytes the good dictionary saves over the bad, the raw size, and the size with the good one."""
        blocks = [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in _get_compressors(self)
        )
        return bad_size - good_size, len(text), good_size


@dataclass(frozen=True)
class CompressionClassifier:
    """Converts compression savings into the probability that a text is good.

    Savings are normalised by compressed size. If normalised by raw size, highly repetitive text, which neither
    dictionary helps, would score almost like good text.
    """

    dictionaries: Dictionaries
    scale: RateCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_blocks: int = 10_000,
    ) -> CompressionClassifier:
        """Fit on at most ``max_examples`` documents marked good or bad in ``labels`` (``doc_id``, ``label``).

        Each dictionary is trained on at most ``max_blocks`` blocks, sampled from anywhere in these texts.
        Calibration is out-of-fold: each text is compressed with dictionaries that were not trained on it. If either
        class has no examples, every text gets the smoothed positive rate.
        """
        with temporary_materializer(docs.sparkSession, "compression") as materializer:
            examples = sample_labelled_texts(docs, labels, max_examples)
            examples = materializer(
                examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
            )
            blocks = [
                _sample_blocks(examples.filter(F.col("label") == label), max_blocks)
                for label in (0, 1)
            ]
            fold_dictionaries = [
                Dictionaries.build(blocks, fold) for fold in range(_FOLDS)
            ]

            def measure_out_of_fold(batch: pa.RecordBatch) -> BatchColumns:
                texts = as_bytes(batch["text"])
                folds = batch["fold"].to_pylist()
                sizes = [
                    fold_dictionaries[fold].measure(text)
                    for fold, text in zip(folds, texts, strict=True)
                ]
                return {"sizes": sizes, "label": batch["label"]}

            stats = map_batches(
                examples, "text", measure_out_of_fold, "sizes array<long>, label int"
            ).toArrow()
        calibrator = RateCalibrator.fit(
            *to_matrix(stats["sizes"], 3).T, stats["label"].to_numpy(), _PADDING_BYTES
        )
        return cls(Dictionaries.build(blocks), calibrator)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``saving_per_byte`` and ``score`` (0 to 1), overwriting existing columns with these names.

        Each row is scored independently on its full text, so duplicates are preserved and other columns are ignored.
        A null or empty text has zero savings and gets the score of a typical example.
        """
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            self._scores,
            "saving_per_byte double, score double",
        )

    def _scores(self, texts: pa.Array) -> BatchColumns:
        savings, lengths, sizes = np.array(
            list(map(self.dictionaries.measure, as_bytes(texts)))
        ).T
        return {
            "saving_per_byte": savings / np.maximum(lengths, 1),
            "score": self.scale(savings, lengths, sizes),
        }


def _sample_blocks(examples: DataFrame, max_blocks: int) -> pa.Table:
    texts = examples.filter("text != ''").selectExpr(
        "fold", "CAST(text AS BINARY) AS raw"
    )
    blocks_expr = f"transform(sequence(1, length(raw), {BLOCK_BYTES}), start -> substring(raw, start, {BLOCK_BYTES}))"
    return bounded_sample(
        texts.selectExpr("fold", f"explode({blocks_expr}) AS block"),
        max_blocks,
        "block",
        "fold",
    ).toArrow()


def _train_dictionary(blocks: pa.ChunkedArray) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated blocks if there is too little data."""
    samples = blocks.to_pylist()
    if sum(map(len, samples)) < _MIN_TRAINING_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL
    ).as_bytes()


@lru_cache(maxsize=_FOLDS)
def _get_compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    zstd_dicts = map(
        zstandard.ZstdCompressionDict, (dictionaries.bad, dictionaries.good)
    )
    return [
        zstandard.ZstdCompressor(LEVEL, dictionary, write_dict_id=False)
        for dictionary in zstd_dicts
    ]
