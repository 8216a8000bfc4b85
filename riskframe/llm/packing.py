"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document longer than a sequence is first split into full sequences, and the remainder is buffered in a pool. Each
subsequent sequence starts with the longest buffered piece and adds the multiset of buffered lengths that best fills
it, found exactly by subset-sum dynamic programming over an integer bitset.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.id_memo import TokenIdCache
from riskframe.llm.tasks import (
    arrow_schema,
    configure_session,
    iter_batch_slices,
    sanitize_text,
)
from riskframe.llm.texts import TextBatch, as_bytes

ID_BYTES = 4
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

_SEQUENCES_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 256
_SPACING_PROBE = "One  two,\tthree\n\nfour's 56\r\x0b\x0c(é) "


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece from ``start`` (inclusive) to ``end`` (exclusive)."""
        ids = self.ids[ID_BYTES * start : ID_BYTES * end]
        return Piece(self.doc_id, self.start + start, end - start, self.doc_tokens, ids)


@dataclass(frozen=True)
class Packer:
    """Packs documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is a serialized ``tokenizers`` tokenizer. If the best fit leaves more than ``max_slack``
    positions unused, another piece is split to fill them. Each task buffers up to ``pool_tokens`` tokens for packing.

    ``power_of_two_tails`` is for trainers that accept shorter, unpadded sequences whose length is a power of two.
    When set, each task's leftover tokens are split into such sequences by the binary decomposition of their count.
    """

    tokenizer_json: str = field(repr=False)
    end_id: int
    capacity: int = 2048
    max_slack: int = 8
    pool_tokens: int = 1 << 22
    power_of_two_tails: bool = False

    @classmethod
    def from_file(
        cls, tokenizer_path: str | Path, end_id: int, **options: int
    ) -> Packer:
        """Create a packer from a tokenizer file on the driver. Executors do not need a copy of the file."""
        return cls(Path(tokenizer_path).read_text(encoding="utf-8"), end_id, **options)

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with its ``ids``, ``start`` in the document and ``offset`` in ``sequence_id``.

        Every input token appears in exactly one piece. Only ``doc_id`` and ``text`` are read. Null or empty text
        yields only ``end_id``, duplicate rows are packed once per occurrence, and a null ``doc_id`` stays null.
        Among pieces of equal length, the one with the smaller ``doc_id`` is used first.

        Each task packs its own partition, so there is no shuffle and only its final sequences can be far from full.
        Rows are sorted within partitions to make retries deterministic. Sequence ids are unique but not consecutive.
        """
        configure_session(docs.sparkSession)
        sorted_df = docs.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        ).sortWithinPartitions("doc_id", "text")
        return sorted_df.mapInArrow(
            partial(self._pack_task, fields=arrow_schema(PIECES_SCHEMA)), PIECES_SCHEMA
        )

    def sequences(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack a stream of whole documents."""
        pool = _PiecePool()
        for document in documents:
            remainder_start = document.length - document.length % self.capacity
            for start in range(0, remainder_start, self.capacity):
                yield [document.part(start, start + self.capacity)]
            if remainder_start < document.length:
                pool.add(document.part(remainder_start, document.length))
            while pool.n_tokens > max(self.pool_tokens, self.capacity):
                yield self._fill(pool)
        while pool.n_tokens:
            if (
                self.power_of_two_tails
                and pool.n_tokens < self.capacity - self.max_slack
            ):
                yield _fill_exactly(pool, 1 << pool.n_tokens.bit_length() - 1)
            else:
                yield self._fill(pool)

    def _fill(self, pool: _PiecePool) -> list[Piece]:
        longest = pool.take(pool.lengths[-1])
        remaining_capacity = self.capacity - longest.length
        lengths = solve_subset_sum(
            pool.counts_up_to(remaining_capacity), remaining_capacity
        )
        pieces = [longest, *map(pool.take, lengths)]
        slack = remaining_capacity - sum(lengths)
        if slack > self.max_slack and pool.n_tokens:
            pieces.append(pool.cut(slack))
        return pieces

    def _documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = _get_encoder(self.tokenizer_json)
        end_bytes = self.end_id.to_bytes(ID_BYTES, "little")
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), encoder.encode(rows["text"]), strict=True
            ):
                n_tokens = len(ids) // ID_BYTES + 1
                yield Piece(doc_id, 0, n_tokens, n_tokens, ids + end_bytes)

    def _pack_task(
        self, batches: Iterator[pa.RecordBatch], fields: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for sequences in batched(
            enumerate(self.sequences(self._documents(batches)), first_id),
            _SEQUENCES_PER_BATCH,
        ):
            rows = []
            for sequence_id, pieces in sequences:
                offset = 0
                for piece in pieces:
                    rows.append((*piece, sequence_id, offset))
                    offset += piece.length
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=fields)


def solve_subset_sum(counts: Iterable[tuple[int, int]], capacity: int) -> list[int]:
    """Select lengths from ``(length, count)`` pairs with the largest sum within ``capacity``, preferring earlier ones.

    Bit ``s`` of the bitset is set if a subset of the lengths seen so far sums to ``s``. Backtracking through earlier
    states recovers the fewest copies of each length needed for the best sum.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    states = []
    for length, count in counts:
        states.append((length, reachable))
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining > 0:
            reachable |= (
                reachable << length * min(group_size, remaining)
            ) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(states):
        while not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _fill_exactly(pool: _PiecePool, n_tokens: int) -> list[Piece]:
    """Take exactly ``n_tokens`` tokens from a pool with at least that many. Split a piece only if there is no exact fit."""
    lengths = solve_subset_sum(pool.counts_up_to(n_tokens), n_tokens)
    pieces = list(map(pool.take, lengths))
    slack = n_tokens - sum(lengths)
    return [*pieces, pool.cut(slack)] if slack else pieces


class _PiecePool:
    """Buffer of pieces not yet packed, indexed by length."""

    def __init__(self):
        self.n_tokens = 0
        self.lengths: list[int] = []
        self._waiting: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._waiting:
            insort(self.lengths, piece.length)
        self._waiting.setdefault(piece.length, deque()).append(piece)
        self.n_tokens += piece.length

    def take(self, length: int) -> Piece:
        piece = self._waiting[length].popleft()
        if not self._waiting[length]:
            del self._waiting[length], self.lengths[bisect_left(self.lengths, length)]
        self.n_tokens -= length
        return piece

    def cut(self, length: int) -> Piece:
        """Take the first ``length`` tokens of the longest piece, which must be longer. The rest stays in the pool."""
        longest = self.take(self.lengths[-1])
        self.add(longest.part(length, longest.length))
        return longest.part(0, length)

    def counts_up_to(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(length, count)`` up to ``max_length``, longest first to save short pieces for filling gaps."""
        eligible_lengths = self.lengths[: bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._waiting[length]))
            for length in reversed(eligible_lengths)
        )


class _Encoder:
    """Encodes texts as token id bytes, caching ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *ids_per_word = self._id_lists(
            [_SPACING_PROBE.encode(), *_SPACING_PROBE.encode().split()]
        )
        self._memo = (
            TokenIdCache(self._id_lists)
            if text_ids
            == [token_id for word_ids in ids_per_word for token_id in word_ids]
            else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo is None:
            id_lists = pa.array(self._id_lists(as_bytes(texts)), pa.list_(pa.int32()))
            ids, offsets = id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        else:
            batch = TextBatch(as_bytes(texts))
            ids, offsets = self._memo.encode(batch, batch.words())
        return [
            ids[start:end].astype("<u4").tobytes()
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]

    def _id_lists(self, texts: list[bytes]) -> list[list[int]]:
        id_lists = []
        for batch in batched(map(bytes.decode, texts), 1024):
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return id_lists


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    # Each task has one core, so prevent the tokenizers library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(Tokenizer.from_str(tokenizer_json))
