"""Byte-level BPE encoding and decoding using a SentencePiece model built directly from a rank file.

Each byte maps to a Unicode private-use character, and each token becomes a piece scored by its negated rank.
SentencePiece merges the highest-scoring pair first and breaks ties left to right, matching rank-based BPE.
"""

from __future__ import annotations

import base64
import codecs
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskframe.expressions import to_column
from riskframe.llm.id_memo import TokenIdCache
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    to_list_array,
    sanitize_text,
)
from riskframe.llm.texts import Spans, TextBatch, as_bytes, counts_to_offsets

# Standard byte-level pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_OF_BYTE = "".join(chr(0xE000 + byte) for byte in range(256))
_BYTE_OF_CHARACTER = {
    ord(character): byte for byte, character in enumerate(_CHARACTER_OF_BYTE)
}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer defined by a serialized SentencePiece ``model`` and a pre-tokenization pattern.

    Methods process each row independently and in full, regardless of length. All rows and columns are preserved,
    except that output columns overwrite those with the same name. Special-token strings are encoded as plain text.
    """

    model: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the file."""
        ranked_tokens = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"The ranks in {path} must run from 0 without gaps")
        return cls(
            serialise_model([base64.b64decode(token) for _, token in ranked_tokens]),
            pattern,
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column of token IDs. Null or empty text produces an empty array."""
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            lambda texts: {"ids": _get_codec(self).encode(texts)},
            "ids array<int>",
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a binary ``decoded`` column, which is null if the ID array is null or contains a null or unknown ID."""
        return with_batch_columns(
            df,
            to_column(ids_col),
            lambda id_lists: {"decoded": _get_codec(self).decode(id_lists)},
            "decoded binary",
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass through the Python worker."""
        return with_batch_columns(
            docs,
            sanitize_text(text_col),
            self._both_ways,
            "ids array<int>, decoded binary",
        )

    def _both_ways(self, texts: pa.Array) -> BatchColumns:
        ids = _get_codec(self).encode(texts)
        return {"ids": ids, "decoded": _get_codec(self).decode(ids)}


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialize a byte-level SentencePiece BPE model with normalization disabled. ``tokens`` must be sorted by rank."""
    if len({token for token in tokens if len(token) == 1}) != 256:
        raise ValueError("A byte-level vocabulary must hold every single byte")
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_characters(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    # The model format requires an <unk> piece, even though no input can produce it.
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = [
        _encode_protobuf_field(option, 0)
        for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    ]
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(
            _MODEL_NORMALIZER,
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


def _bytes_to_characters(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", _CHARACTER_OF_BYTE)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: bytes | float) -> bytes:
    """Encode a protobuf field as its tag (field number and wire type) followed by its value."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


class _Codec:
    """Per-worker encoder and decoder that holds the loaded model."""

    def __init__(self, bpe: ByteBpe):
        self._pattern = regex.compile(bpe.pattern)
        self._processor = SentencePieceProcessor(model_proto=bpe.model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        tokens = [
            piece.translate(_BYTE_OF_CHARACTER).encode("latin-1") for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._memo = TokenIdCache(self._merge)

    def encode(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch(as_bytes(texts))
        return to_list_array(*self._memo.encode(batch, self._pre_tokens(texts, batch)))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = pa.array(
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _pre_tokens(self, texts: pa.Array, batch: TextBatch) -> Spans:
        """Compute pre-token byte spans from the regex match lengths. Matches must cover the text without gaps."""
        lengths_per_text = [
            list(map(len, self._pattern.findall(text, concurrent=False)))
            for text in texts.to_pylist()
        ]
        lengths = np.fromiter(chain.from_iterable(lengths_per_text), np.int64)
        counts = list(map(len, lengths_per_text))
        if lengths.sum() != pc.sum(pc.utf8_length(texts)).as_py():
            raise ValueError("The split pattern must match every character of a text")
        preceding_separators = 1 + np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(lengths) + preceding_separators
        byte_offsets = np.flatnonzero(batch.data & 0xC0 != 0x80)
        return Spans(
            byte_offsets[ends - lengths], byte_offsets[ends], counts_to_offsets(counts)
        )

    def _merge(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Apply BPE merges. An in-vocabulary pre-token maps to a single ID, even if no merge sequence produces it."""
        merged = self._processor.encode(
            list(map(_bytes_to_characters, pre_tokens)), num_threads=1
        )
        return [
            [self._ranks[raw]] if raw in self._ranks else ids
            for raw, ids in zip(pre_tokens, merged, strict=True)
        ]


@lru_cache(maxsize=1)
def _get_codec(bpe: ByteBpe) -> _Codec:
    return _Codec(bpe)
