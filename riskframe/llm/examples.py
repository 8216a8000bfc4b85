"""Selection of labelled training examples, either in full or as a bounded, deterministic sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tasks import sanitize_text
from riskframe.operators.joins import prefiltered_join


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash, so the result is independent of partitioning and row order."""
    key_hash = F.xxhash64(*keys)
    candidates = rows.filter(
        F.pmod(key_hash, F.lit(max(rows.count(), 1))) < 2 * max_rows
    )
    return candidates.orderBy(key_hash, *keys).limit(max_rows)


def sample_labelled_rows(
    rows: DataFrame, labels: DataFrame, key: str, max_examples: int
) -> DataFrame:
    """Return the rows for at most ``max_examples`` labelled keys, with their ``label``. Only keys are shuffled.

    ``labels`` has the columns ``key`` and ``label``. Null keys and labels other than 0 and 1 are ignored, and a key
    that has both labels counts as 1.
    """
    matched_labels = _max_label_per_key(labels, key).join(
        rows.select(key).distinct(), key
    )
    return rows.join(
        F.broadcast(bounded_sample(matched_labels, max_examples, key)), key
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = None
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs for all labelled documents, or for at most ``max_examples``."""
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    if max_examples is not None:
        return (
            sample_labelled_rows(texts, labels, "doc_id", max_examples)
            .select("text", "label")
            .distinct()
        )
    # Deduplicate by digest so that the full texts are shuffled only once, by doc_id.
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    labelled = texts.drop("text").join(_max_label_per_key(labels, "doc_id"), "doc_id")
    deduped_ids = labelled.groupBy(F.col("digest").alias("wanted"), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        prefiltered_join(texts, deduped_ids, "doc_id")
        .distinct()
        .filter("digest = wanted")
        .select("text", "label")
    )


def _max_label_per_key(labels: DataFrame, key: str) -> DataFrame:
    valid_labels = labels.select(key, F.col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    return valid_labels.groupBy(key).agg(F.max("label").alias("label"))
