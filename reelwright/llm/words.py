"""Vectorized word splitting and hashing for a batch of texts, backed by flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelwright.llm.batches import (
    flatten_bytes,
    dictionary_encode_segments,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Two large odd constants: the base of the polynomial span hash, and the multiplier used to mix its bits.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLER = 0xBF58476D1CE4E5B9


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


class WordBatch:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Words are indexed across the whole batch. Text i spans words `bounds[i]` to `bounds[i + 1]`, and word j
    spans bytes `starts[j]` to `ends[j]` of `data`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_runs(self.in_word, self.text_offsets)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def _dictionary(self) -> tuple[pa.Array, np.ndarray]:
        return dictionary_encode_segments(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    @property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, comparable only within this batch."""
        return self._dictionary[1]

    @cached_property
    def hashes(self) -> np.ndarray:
        vocabulary, ids = self._dictionary
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )[ids]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty word span, independent of its position or batch."""
        prefix_sums, inverse_powers = self._polynomial
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(_SCRAMBLER)
        return (hashes ^ (hashes >> 29)).view(np.int64)

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and their count per span. A shorter, non-empty span is one shingle."""
        sizes = ends - starts
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        shingle_starts = concat_ranges(starts, counts)
        return (
            self.span_hashes(
                shingle_starts,
                shingle_starts + np.repeat(np.minimum(sizes, width), counts),
            ),
            counts,
        )

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets of non-blank lines, in the same format as `bounds`."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        return sorted_distinct(np.concatenate([line_starts, self.bounds]))

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_offsets))
