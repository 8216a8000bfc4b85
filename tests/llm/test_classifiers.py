"""Tests for the toxicity and compression classifiers. The insults are synthetic nonsense words."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from riskframe.llm import examples, queries
from riskframe.llm.calibration import PlattCalibrator, RateCalibrator, sigmoid
from riskframe.llm.compression import CompressionClassifier
from riskframe.llm.examples import sample_labelled_texts
from riskframe.llm.kneser_ney import (
    BigramModel,
    collect_bigram_counts,
    compute_shared_backoff,
)
from riskframe.llm.toxicity import ToxicityClassifier
from riskframe.workspace import temporary_materializer
from tests.helpers import assert_rows_equal, get_data_folder, rank_auc
from tests.llm.corpus import EDGE_CASE_DOCS, LABELS_SCHEMA, generate_text

CLASSIFIERS = [ToxicityClassifier, CompressionClassifier]


def generate_toxic_text(seed, insults=("zug", "blarghish", "blarghen", "blarghy")):
    rng = Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_detects_toxicity_by_word_and_stem_at_any_text_length(table, docs):
    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n))
        for n in range(400)
    ]
    classifier = ToxicityClassifier.fit(
        docs(rows), table(LABELS_SCHEMA, [(n, int(n % 8 == 0)) for n in range(300)])
    )
    unseen_rows = [
        (800, generate_toxic_text(1, ["«BLARGHISSIMO»"])),
        (
            808,
            generate_text(2, 3000)
            + " "
            + " ".join(map(generate_toxic_text, range(500, 800))),
        ),
        (801, generate_text(3, 20_000) + " zug"),
        (802, None),
    ]
    scored_df = classifier.score(docs(rows[300:] + unseen_rows))
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.3"),
        [(n, n % 8 == 0) for n, _ in rows[300:] + unseen_rows],
    )


def test_compression_classifier_detects_low_quality_text_at_any_position(table, docs):
    def corrupt_text(text):
        return text.upper().replace(" ", "!! ")

    rows = [
        (n, corrupt_text(generate_text(n)) if n % 4 == 0 else generate_text(n))
        for n in range(400)
    ]
    classifier = CompressionClassifier.fit(
        docs(rows), table(LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(300)])
    )
    unseen_rows = [
        (800, generate_text(800, 1000) + corrupt_text(generate_text(801, 20_000))),
        (801, generate_text(802, 20_000)),
        (802, ""),
    ]
    scored_df = classifier.score(docs(rows[300:] + unseen_rows))
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.3"),
        [(n, n % 4 > 0) for n, _ in rows[300:] + unseen_rows],
    )


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_fits_on_edge_cases_and_scores_every_row(table, awkward, kind):
    labels_df = table(
        LABELS_SCHEMA,
        [(1, 1), (2, 0), (4, 0), (5, 1), (6, 0), (7, None), (8, 1), (8, 0), (None, 1)],
    )
    scored_pdf = kind.fit(awkward, labels_df).score(awkward).drop("text").toPandas()
    assert (
        len(scored_pdf) == len(EDGE_CASE_DOCS)
        and scored_pdf.score.between(0, 1).all()
        and set(scored_pdf.label) == {"mine"}
    )


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_falls_back_to_prior_for_single_class_or_empty_training_set(table, docs, kind):
    docs_df = docs([(n, generate_text(n)) for n in range(3)])
    assert_rows_equal(
        kind.fit(docs_df, table(LABELS_SCHEMA, [(0, 1), (1, 1)]))
        .score(docs_df)
        .select("score"),
        [(0.75,)] * 3,
    )
    untrained = kind.fit(docs([]), table(LABELS_SCHEMA, []))
    assert_rows_equal(untrained.score(docs_df).select("score"), [(0.5,)] * 3)
    assert untrained.score(docs([])).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "judgeable"),
    # Exclude low-quality documents derived from toxic text: they keep the toxic label even if no toxic word remains.
    [
        (queries.score_toxicity, "toxic", "quality = 1 OR toxic = 0"),
        (queries.score_compression_quality, "quality", "true"),
    ],
)
def test_queries_are_accurate_on_held_out_documents(spark, query, label, judgeable):
    folder = get_data_folder("sf0.1")
    labels_df = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .where(judgeable)
        .withColumnRenamed(label, "label")
    )
    held_out_pdf = (
        query(spark, folder).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    assert rank_auc(held_out_pdf.label, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == held_out_pdf.label).groupby(
        held_out_pdf.label
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    "query", [queries.score_toxicity, queries.score_compression_quality]
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path, query
):
    folder = get_data_folder("sf0.001")
    scored_df = query(spark, folder)
    flip_exprs = [
        f"if(held_out, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    ]
    labels_df = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .join(scored_df, "doc_id")
        .selectExpr("doc_id", *flip_exprs)
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{folder}/documents.parquet").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(query(spark, str(tmp_path)), scored_df)


def test_toxicity_classifier_trains_on_all_labelled_documents(spark, monkeypatch):
    monkeypatch.setattr(
        examples, "bounded_sample", lambda *args: pytest.fail("A sample was drawn")
    )
    train_df = spark.range(998).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "1 AS label"
    )
    classifier = ToxicityClassifier.fit(train_df, train_df.select("doc_id", "label"))
    # With a single class, the score is (n + 1) / (n + 2), which reveals the number of training examples.
    assert classifier.score(train_df).first().score == pytest.approx(
        999 / 1000, abs=1e-12
    )


@pytest.mark.parametrize("n_texts", [3000, 3001, 70_000])
def test_dataframe_calibration_matches_in_memory_calibration(spark, table, n_texts):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, n_texts)
    lengths = np.arange(n_texts) % 301
    totals = (rng.normal(labels, 1.0) * lengths).round()
    rows = zip(
        totals.tolist(),
        lengths.tolist(),
        lengths.tolist(),
        labels.tolist(),
        strict=True,
    )
    with temporary_materializer(spark, "test") as materialize:
        actual = RateCalibrator.fit_table(
            table("total double, length long, size long, label int", rows),
            30,
            materialize,
        )
    expected = RateCalibrator.fit(totals, lengths, lengths, labels, 30)
    assert actual.typical_rate == expected.typical_rate
    assert actual(totals, lengths, lengths) == pytest.approx(
        expected(totals, lengths, lengths), abs=1e-8
    )


def test_sample_is_bounded_and_independent_of_partitioning(table, docs):
    docs_df = docs([(n, str(n)) for n in range(500)])
    labels_df = table(LABELS_SCHEMA, [(n, n % 2) for n in range(1000)])
    sample = sample_labelled_texts(docs_df, labels_df, 40).collect()
    assert len(sample) == 40
    assert_rows_equal(
        sample_labelled_texts(docs_df.coalesce(1), labels_df.repartition(5), 40), sample
    )


@pytest.mark.parametrize("max_bigrams", [100, 2], ids=["whole", "pruned"])
def test_kneser_ney_probabilities_match_formula_and_sum_to_one(
    spark, table, max_bigrams
):
    rows = [(0, 0, 0, 5), (0, 0, 0, 1), (0, 0, 1, 2), (0, 1, 0, 1), (1, 0, 2, 4)]
    with temporary_materializer(spark, "test") as materialize:
        counts = collect_bigram_counts(
            table("model int, before long, symbol long, n long", rows),
            [3, 3],
            max_bigrams,
            materialize,
        )
    contexts, symbols = np.divmod(np.arange(9), 3)
    model = BigramModel.smooth(counts[0], compute_shared_backoff(counts))
    probabilities = model.probabilities(contexts, symbols).reshape(3, 3)
    assert (
        probabilities.sum(axis=1) == pytest.approx([1, 1, 1])
        and probabilities.min() > 0
    )
    if max_bigrams == 100:
        assert probabilities[0, 1] == pytest.approx(
            1.25 / 8 + 1.5 / 8 * (1.25 / 9 + 1.5 / 9 * 3 / 16)
        )


def test_platt_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(5, 2, 20_000)
    calibrator = PlattCalibrator.fit(
        raw_scores, (rng.random(20_000) < sigmoid(1.5 * raw_scores - 9)).astype(int)
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx(
        (1.5, -9), rel=0.05
    )
