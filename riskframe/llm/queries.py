"""Predefined corpus queries over a directory containing ``documents``, ``labels``, ``pages`` and ``embeddings``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.byte_bpe import ByteBpe
from riskframe.llm.compression import CompressionClassifier
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.line_dedup import dedup_lines
from riskframe.llm.neighbours import PartitionIndex
from riskframe.llm.packing import Packer
from riskframe.llm.pii import PiiDetector
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.pii_spans import BASE_KINDS
from riskframe.llm.quality_rules import QualityRules
from riskframe.llm.toxicity import ToxicityClassifier
from riskframe.llm.url_filter import ALLOW, BLOCK, ListedRule, UrlFilter, mine_rules
from riskframe.sources.datasets import read_table

DECISION_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 1
N_NEIGHBOURS = 20
QUERY_EVERY = 20
LISTED_URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def classify_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    For rule mining, a page is labelled bad if a listed rule blocks it, or if no listed rule matches and its id is
    labelled toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages")
    flagged = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS flagged"
    )
    verdicts = pages.select(
        "page_id",
        UrlFilter(LISTED_URL_RULES).listed_rule("url")["verdict"].alias("verdict"),
    )
    is_bad = F.coalesce(F.col("verdict") == BLOCK, F.col("flagged"), F.lit(False))
    labels = verdicts.join(flagged, "page_id", "left").select(
        "page_id", is_bad.alias("label")
    )
    classified = UrlFilter(LISTED_URL_RULES, mine_rules(pages, labels)).judge(pages)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 25% of the ids for evaluation."""
    docs = _documents(spark, sf_dir)
    held_out = _id_checksum() % 4 == 2
    classifier = ToxicityClassifier.fit(
        docs, read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out, "log_ratio_per_word")


def detect_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the base patterns."""
    docs = _documents(spark, sf_dir)

    def format_spans(spans: str) -> Column:
        return F.expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        F.expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    detections = PiiDetector.fit(generate_synthetic_examples(docs)).find(docs)
    return detections.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents")).drop("ids")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens or a smaller power of two, and checksum each chunk's token ids."""
    packer = Packer.from_file(
        _tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT_ID,
        power_of_two_tails=True,
    )
    chunks = packer.pack(docs)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = PartitionIndex.build(vectors)
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return index.search(
        query_vectors, N_NEIGHBOURS, index.probes_for(query_vectors, N_NEIGHBOURS)
    )


def score_compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the ids for evaluation."""
    docs = _documents(spark, sf_dir)
    held_out = _id_checksum() % 5 == 0
    classifier = CompressionClassifier.fit(
        docs, read_labels(spark, sf_dir, "quality").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out, "saving_per_byte")


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    bpe = ByteBpe.from_rank_file(_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip(_documents(spark, sf_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    clusters = JaccardJoin().classes(_documents(spark, sf_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    docs = _documents(spark, sf_dir)
    evaluated = QualityRules.fit(docs, read_labels(spark, sf_dir, "quality")).judge(
        docs
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "score")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def _tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))


def _select_predictions(
    scored: DataFrame, held_out: Column, raw_score_col: str
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        raw_score_col,
    )
