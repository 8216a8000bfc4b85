"""A cache of token ids by word, so that a worker tokenizes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from riskframe.llm.texts import Spans, TextBatch, counts_to_offsets, ranges


class TokenIdCache:
    """Caches token ids by 64-bit word hash. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        tokenize: Callable[[list[bytes]], list[list[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, batch: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and each text's offset into those ids."""
        if self._hashes.nbytes + self._runs.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        encoded = pa.array(batch.hashes(words)).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        sort_order = np.argsort(unique_hashes)
        positions = np.searchsorted(self._hashes, unique_hashes[sort_order])
        runs = np.empty(len(unique_hashes), np.int64)
        runs[sort_order] = self._runs[positions]

        is_miss = self._hashes[positions] != unique_hashes[sort_order]
        if is_miss.any():
            misses = sort_order[is_miss]
            word_idx = np.empty(len(unique_hashes), np.int64)
            word_idx[codes] = np.arange(len(codes))
            bounds = zip(
                words.starts[word_idx[misses]].tolist(),
                words.ends[word_idx[misses]].tolist(),
                strict=True,
            )
            runs[misses] = self._append(
                self._tokenize([batch.raw[start:end] for start, end in bounds])
            )
            self._hashes = np.insert(
                self._hashes, positions[is_miss], unique_hashes[misses]
            )
            self._runs = np.insert(self._runs, positions[is_miss], runs[misses])

        starts = (runs >> 32)[codes]
        counts = (runs & 0xFFFFFFFF)[codes]
        return (
            self._ids[ranges(starts, counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _append(self, id_lists: list[list[int]]) -> np.ndarray:
        """Store id lists and return a packed run for each: start offset in the upper 32 bits, length in the lower."""
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        starts = len(self._ids) + counts_to_offsets(counts)[:-1]
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(id_lists), np.int32)]
        )
        return starts << 32 | counts

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self._hashes, self._runs = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int64
        )
        self._ids = np.zeros(0, np.int32)
