from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import queries
from riskframe.llm.packing import Packer, Piece, solve_subset_sum
from tests.helpers import assert_rows_equal, get_data_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_text,
    load_sample_documents,
    get_tokenizer_path,
)

WORD_TOKENIZER = "word_bpe_49k.json"


def assert_packed(pieces, rows, capacity, tokenizer=WORD_TOKENIZER):
    """Assert that each token is packed exactly once into gap-free sequences within capacity. Return their lengths."""
    encode = Tokenizer.from_file(str(get_tokenizer_path(tokenizer))).encode
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected and max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_every_token_of_edge_case_rows_exactly_once(awkward, tokenizer):
    packer = Packer.from_file(
        get_tokenizer_path(tokenizer), 1, capacity=100, pool_tokens=300
    )
    assert_packed(packer.pack(awkward).collect(), EDGE_CASE_DOCS, 100, tokenizer)


def test_packing_is_independent_of_row_order_within_partition(docs):
    packer = Packer.from_file(get_tokenizer_path(WORD_TOKENIZER), 1, capacity=64)
    docs_df = docs(
        [(n % 50, generate_text(n, n % 30)) for n in range(200)]
    ).repartition(1)
    assert_rows_equal(
        packer.pack(docs_df),
        packer.pack(docs_df.sortWithinPartitions("text").checkpoint()),
    )
    assert packer.pack(docs([])).collect() == []


def test_packs_sample_corpus_with_little_padding_and_few_splits(spark):
    folder = get_data_folder("sf0.01")
    rows = load_sample_documents()
    pieces = queries.build_packing_manifest(
        spark.read.parquet(f"{folder}/documents.parquet")
    ).collect()
    lengths = assert_packed(pieces, rows, 2048)
    assert sum(
        2048 - length for length in lengths if length.bit_count() > 1
    ) < 0.0005 * sum(lengths)
    assert sum(length for length in lengths if length < 2040) < 2048
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.02 * len(rows)
    assert_rows_equal(
        queries.pack_documents(spark, folder), [piece[:-1] for piece in pieces]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=10), st.integers(0, 40))
def test_subset_sum_matches_brute_force_optimum(lengths, capacity):
    selected = solve_subset_sum(
        sorted(Counter(lengths).items(), reverse=True), capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150), max_size=12))
def test_power_of_two_tails_make_every_sequence_length_a_power_of_two(lengths):
    documents = [
        Piece(doc_id, 0, length, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(
        Packer("", 1, capacity=64, max_slack=0, power_of_two_tails=True).sequences(
            documents
        )
    )
    tail_lengths = [size for size in (32, 16, 8, 4, 2, 1) if sum(lengths) & size]
    assert [sum(piece.length for piece in pieces) for pieces in sequences] == [64] * (
        sum(lengths) // 64
    ) + tail_lengths
    token_positions = [
        (piece.doc_id, piece.start + n)
        for pieces in sequences
        for piece in pieces
        for n in range(piece.length)
    ]
    assert sorted(token_positions) == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


@pytest.mark.parametrize(
    ("lengths", "max_slack", "expected"),
    [
        ([5, 4, 3, 3, 3, 2], 10, [[5, 3, 2], [4, 3, 3]]),
        ([6, 6, 6], 10, [[6], [6], [6]]),
        ([6, 6, 6], 1, [[6, 4], [6, 2]]),
        ([20, 23], 0, [[10], [10], [10], [10], [3]]),
    ],
    ids=["beats first fit", "never cuts", "cuts to fill", "long documents"],
)
def test_produces_expected_sequences(lengths, max_slack, expected):
    documents = [
        Piece(doc_id, 0, length, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = Packer("", 1, capacity=10, max_slack=max_slack).sequences(documents)
    assert [[piece.length for piece in pieces] for pieces in sequences] == expected
