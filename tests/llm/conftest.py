from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, DOCS_SCHEMA


@pytest.fixture
def docs(table):
    """``docs(rows)`` builds a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: table(DOCS_SCHEMA, rows).repartition(3)


@pytest.fixture
def awkward(docs):
    """Return the edge-case documents with extra columns that collide with operators' internal or output columns."""
    colliding_columns = (
        "score",
        "label",
        "key",
        "size",
        "ids",
        "spans",
        "document",
        "computed",
        "work",
        "others",
        "a.b",
    )
    return docs(EDGE_CASE_DOCS).selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in colliding_columns]
    )
