from __future__ import annotations

import re

import pytest

import corpus_pipeline
from riskframe import workspace
from riskframe.workspace import materialize
from tests.helpers import assert_rows_equal, get_data_folder, get_physical_plan
from tests.llm.corpus import generate_text
from tests.llm.test_packing import assert_packed

DOCS_SCHEMA = "doc_id bigint, text string, lang string, kept string, n_chars bigint"


def write_inputs(table, folder, texts, bad=()):
    rows = [
        (doc_id, text, None, "mine", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    table(DOCS_SCHEMA, rows).write.parquet(str(folder / "documents.parquet"))
    labels = [(doc_id, int(doc_id not in bad)) for doc_id in texts if doc_id < 100]
    table("doc_id bigint, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )


def test_each_stage_affects_only_its_target_documents(spark, table, tmp_path):
    def generate_line(seed):
        return generate_text(seed, 200).replace("\n", " ")

    low_quality = {
        n: generate_text(n).replace(" ", " ### ") for n in (*range(40, 60), 100)
    } | {101: None, 102: "too short"}
    texts = {n: generate_text(n) for n in range(40)} | low_quality
    texts |= {
        103: generate_text(3),
        104: f"{generate_text(104)}\n{generate_text(4)}",
        105: generate_line(105),
        106: generate_line(105) + " more",
    }
    # The email address is synthetic.
    texts |= {107: generate_text(107) + " jo@mailbox.test"}
    write_inputs(table, tmp_path, texts, bad=low_quality)
    expected_changes = [
        (low_quality, {}),
        ([103], {104: generate_text(104)}),
        ([106], {}),
        ([], {107: generate_text(107) + " [EMAIL]"}),
    ]

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes, strict=False
    ):
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == table(DOCS_SCHEMA, []).dtypes
        assert_rows_equal(
            docs,
            [(doc_id, text, None, "mine", len(text)) for doc_id, text in texts.items()],
        )
    assert_packed(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), texts.items(), 2048
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_other_columns(spark, awkward, name):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, awkward, get_data_folder("sf0.001")
    )
    assert result.columns == awkward.columns
    assert {
        value for row in result.drop("doc_id", "text").collect() for value in row
    } == {"mine"}


def test_empty_corpus_produces_no_sequences(spark, table, tmp_path):
    write_inputs(table, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pii_redaction_uses_one_python_worker_per_core(spark, docs, monkeypatch):
    plans, original_store = [], workspace.store
    monkeypatch.setattr(
        workspace,
        "store",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_store(df, path),
    )
    materialize(
        corpus_pipeline.redact_pii(
            spark, docs([(n, generate_text(n)) for n in range(5)]), ""
        )
    )
    assert max(len(re.findall("EvalPython|MapInArrow", plan)) for plan in plans) == 1
