"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns and keep ``n_chars`` in sync with the text.
Every stage accepts nulls in any column, duplicate rows and empty input; see its operator for how they are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.expressions import to_column
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.line_dedup import dedup_lines
from riskframe.llm.pii import PiiDetector
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.quality_rules import QualityRules
from riskframe.llm.queries import build_packing_manifest, read_labels
from riskframe.workspace import materialize, temporary_materializer


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules fitted on the labels. Null and empty texts are dropped."""
    rules = QualityRules.fit(docs, read_labels(spark, sf_dir, "quality"))
    return _apply_to_text(docs, lambda df: rules.judge(df).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that lose all their lines."""
    should_keep = (F.col("n_removed_lines") == 0) | (
        F.col("n_removed_lines") < F.col("n_lines")
    )
    return _apply_to_text(docs, lambda df: dedup_lines(df).filter(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return JaccardJoin().keep_first(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return _apply_to_text(
        docs, PiiDetector.fit(generate_synthetic_examples(docs)).redact
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per segment with its token IDs."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = STAGES
    with temporary_materializer(spark, "corpus") as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "packed-corpus")


def _apply_to_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator, nesting all other columns in a struct so its output columns cannot overwrite them."""
    passthrough_cols = [name for name in docs.columns if name != "text"]
    result_df = operator(
        docs.select(
            "doc_id",
            "text",
            F.struct(*map(to_column, passthrough_cols)).alias("others"),
        )
    )
    output_cols = {name: F.col("others")[name] for name in passthrough_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in passthrough_cols:
        output_cols["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result_df.select(*[output_cols[name].alias(name) for name in docs.columns])
