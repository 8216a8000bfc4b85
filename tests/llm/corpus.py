"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import os
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.helpers import get_data_folder

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

_SYLLABLES = "an er in on the re st ou al ti ma ko".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic words, ten per line. Texts from different seeds have no passages in common."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_sample_documents(scale: str = "sf0.01") -> list[tuple[int, str]]:
    """Load the sample corpus as ``(doc_id, text)`` pairs."""
    rows = pq.read_table(f"{get_data_folder(scale)}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def get_tokenizer_path(filename: str) -> Path:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


# Null, empty, blank and very long texts, special characters, a duplicate row, a duplicate id, and null ids.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (4, "one"),
    (
        5,
        "İß ΣΑΣ e\u0301 \u0301x \u00a0\u2028\x85\x1c 😀 中文\x00 it's  <|endoftext|> ½ ٣\r\n",
    ),
    (6, generate_text(6, 220_000)),
    (7, "x" * 30_000),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(8)),
    (None, generate_text(10)),
    (-(2**63), generate_text(11)),
]
