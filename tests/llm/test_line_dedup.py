from __future__ import annotations

from random import Random

import pytest

from riskframe.llm import queries, queries_sql
from riskframe.llm.line_dedup import dedup_lines
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
)
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text


def reference_line_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - width + 1):
            window = tuple(lines[i] for i in non_blank_indices[start : start + width])
            if window in seen:
                removed_indices.update(non_blank_indices[start : start + width])
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, deduplicated_text, len(non_blank_indices), len(removed_indices))
        )
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(docs):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\ns\np\nq\nr"),
    ]
    expected = [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\n\ny", 6, 4),
        (3, "a\nb\nz\nc\nd", 5, 0),
        (4, "p\nq\nr\ns", 7, 3),
    ]
    assert_rows_equal(dedup_lines(docs(rows)), expected)


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(docs, width):
    rng = Random(0)
    lines = ["a", "b", "ab", "A", "a ", "", " \r", "é"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 12))))
        for doc_id in range(300)
    ]
    assert_rows_equal(dedup_lines(docs(rows), width), reference_line_dedup(rows, width))


def test_preserves_edge_case_rows_and_empties_only_null_id_duplicate(awkward):
    result_df = dedup_lines(awkward)
    assert result_df.columns == [*awkward.columns, "n_lines", "n_removed_lines"]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, generate_text(8)) else text, "mine")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "document"), expected)


def test_handles_empty_corpus_and_uses_no_python_udfs(docs):
    assert dedup_lines(docs([])).collect() == []
    assert "Python" not in get_physical_plan(dedup_lines(docs([(1, "a")])))


def test_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(
        queries.line_dedup(spark, folder), queries_sql.LINE_DEDUP, folder, ["documents"]
    )
