from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.flat_trees import FlatTrees
from riskframe.llm.quality_rules import QualityRules
from tests.helpers import assert_rows_equal, get_data_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LABELS_SCHEMA,
    generate_text,
    load_sample_documents,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(
    table, docs, awkward
):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\n",
        "é|\t",
        "\n",
        "\r\n",
        "same-start-1 ",
        "same-start-2 ",
    ]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += [
        (98, f"a b c d e {generate_text(1, 40)} a b c d e"),
        (99, f"a b c d e {generate_text(1, 39)} a b c d e"),
    ]
    corpus = awkward.unionByName(docs(rows), allowMissingColumns=True)
    result = QualityRules.fit(
        corpus, table(LABELS_SCHEMA, [(None, 1), (4, None), (5, 7)])
    ).judge(corpus)
    expected = [reference_quality_metrics(*row) for row in EDGE_CASE_DOCS + rows]
    assert_rows_equal(
        result.select(*BASE_COLUMNS, "kept"), [(*row, not row[-1]) for row in expected]
    )


def test_trees_reject_unseen_low_quality_documents_that_pass_base_rules(table, docs):
    rows = [
        (n, generate_text(n).replace(" ", " | ") if n % 5 == 0 else generate_text(n))
        for n in range(300)
    ]
    rules = QualityRules.fit(
        docs(rows), table(LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(100)])
    )
    result = rules.judge(docs(rows)).select("doc_id", "base_failed", "kept")
    assert_rows_equal(result, [(n, False, n % 5 > 0) for n, _ in rows])


def test_handles_empty_corpus_and_rejects_unknown_feature(table, docs):
    assert (
        QualityRules.fit(docs([]), table(LABELS_SCHEMA, [(1, 1)]))
        .judge(docs([]))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="shoe_size"):
        QualityRules.fit(docs([]), table(LABELS_SCHEMA, []), {"shoe_size": 1})


def test_query_matches_reference_metrics_and_quality_labels(spark):
    folder = get_data_folder("sf0.01")
    result = queries.apply_quality_rules(spark, folder)
    assert_rows_equal(
        result.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in load_sample_documents()],
    )
    labelled = (
        result.where("NOT base_failed")
        .join(queries.read_labels(spark, folder, "quality"), "doc_id")
        .toPandas()
    )
    assert (labelled.kept == labelled.label).mean() > 0.99


@pytest.mark.parametrize("direction", [1, -1])
def test_score_is_monotonic_in_constrained_feature(direction):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        direction * (features[:, 0] - 0.5)
        + 0.4 * np.sin(20 * features[:, 0])
        + features[:, 1]
        - 0.5
    )
    labels = (signal + rng.normal(0, 0.1, 3000) > 0).astype(int)
    grid = np.repeat(features[:100], 50, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 50), 100)

    def compute_margin_deltas(model):
        return direction * np.diff(model.margins(grid).reshape(100, 50))

    constrained = FlatTrees.fit(features, labels, [direction, 0, 0])
    assert (
        compute_margin_deltas(constrained).min() > -1e-9
        and compute_margin_deltas(constrained).sum(axis=1).min() > 1
    )
    assert compute_margin_deltas(FlatTrees.fit(features, labels)).min() < -0.5
