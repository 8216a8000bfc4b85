"""Vectorized extraction and hashing of words, lines and word n-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finaliser, and its increment.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a ``TextBatch``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBatch:
    """Texts concatenated into one byte buffer, with a newline before and after each."""

    def __init__(self, texts: Sequence[bytes]):
        self.offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.raw = b"\n".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        self._eight_bytes_from = np.ndarray(
            len(self.raw) - 7, "<u8", self.raw, strides=(1,)
        )

    def runs_between(self, separator_mask: np.ndarray) -> Spans:
        """Return the spans of consecutive non-separator bytes. ``separator_mask`` must include all whitespace."""
        boundaries = np.flatnonzero(separator_mask[1:] != separator_mask[:-1]) + 1
        return self.spans(boundaries[0::2], boundaries[1::2])

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace."""
        return self.runs_between(is_space(self.data))

    def lines(self) -> Spans:
        """Return line spans, splitting on line feeds and keeping empty lines."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        return self.spans(newlines[:-1] + 1, newlines[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        return self._eight_bytes_from[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each span."""
        lengths = spans.ends - spans.starts
        hashes = mix64(self.leading_bytes(spans.starts, lengths))
        long_ids = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_ids] - 1) // 8
        span_ids = np.repeat(long_ids, n_extra)
        offsets = 8 * ranges(1, n_extra)
        block_hashes = mix64(
            self.leading_bytes(
                spans.starts[span_ids] + offsets, lengths[span_ids] - offsets
            )
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(block_hashes + offsets.view(np.uint64)),
            counts_to_offsets(n_extra)[:-1],
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def window_hashes(
    word_hashes: np.ndarray, words: Spans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text.

    Return the hashes and a mask of the n-grams that are full length.
    """
    n_words = len(word_hashes)
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(n_words)
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step + n_words] * (remaining > step)
    return mix64(hashes), remaining >= width


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster on hashes than ``np.unique``, which builds a hash table first."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()
