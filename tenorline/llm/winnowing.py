"""Winnowing: the fingerprint of a window of words is the minimum hash of its k-grams.

Identical windows have the same fingerprint at any position, so texts that share a window share a
fingerprint. Adjacent windows usually share one too, so there are far fewer fingerprints than words.
See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting".
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm import hashing, ragged, words

# In periodic text all windows have the same fingerprint. Cap the run length to keep rows small.
MAX_RUN_WINDOWS = 64

_SPACE = ord(" ")
_OCTET = 8


class Fingerprints(NamedTuple):
    """Fingerprint runs: each ``hash`` covers ``windows`` adjacent windows from word ``start``."""

    hash: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> "Fingerprints":
        return Fingerprints(*(field[mask] for field in self))


class WordBatch:
    """The words of a batch of texts, lowercased and stripped of punctuation.

    Words are indexed across the whole batch, and ``offsets`` marks the text boundaries.
    """

    def __init__(self, texts: pa.Array):
        joined, self._text_offsets = words.normalize_and_concat(texts)
        self._data = np.frombuffer(joined + b" " * _OCTET, np.uint8)
        boundaries = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._hashes = self._hash_words()
        self.offsets = np.searchsorted(self._starts, self._text_offsets)

    def winnow(self, window_size: int, ngram_size: int) -> Fingerprints:
        """Fingerprint every window of ``window_size`` words that lies within a single text."""
        ngram_size = min(ngram_size, window_size)
        counts = np.maximum(np.diff(self.offsets) - window_size + 1, 0)
        starts = ragged.concat_ranges(self.offsets[:-1], counts)
        ngram_hashes = self._hashes
        for i in range(1, ngram_size):
            ngram_hashes = hashing.combine(ngram_hashes[:-1], self._hashes[i:])
        min_hashes = reduce(
            np.minimum,
            (ngram_hashes[starts + i] for i in range(window_size - ngram_size + 1)),
        )
        is_run_start = ragged.run_start_mask(min_hashes)
        is_run_start[ragged.lengths_to_offsets(counts[counts > 0])[:-1]] = True
        is_run_start[::MAX_RUN_WINDOWS] = True
        run_starts = np.flatnonzero(is_run_start)
        # Minima are biased towards zero, so rehash them, salted to distinguish window sizes.
        hashes = hashing.combine(min_hashes[run_starts], np.uint64(window_size))
        return Fingerprints(
            hashes, starts[run_starts], np.diff(run_starts, append=len(min_hashes))
        )

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words as bytes, with one space after every word."""
        word_indices = ragged.concat_ranges(starts, lengths)
        sizes = self._ends[word_indices] - self._starts[word_indices] + 1
        data = self._data[ragged.concat_ranges(self._starts[word_indices], sizes)]
        return ragged.to_binary(
            data, ragged.lengths_to_offsets(sizes)[ragged.lengths_to_offsets(lengths)]
        )

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and length of each word span, including surrounding separators."""
        row = ragged.row_indices_at(self.offsets, starts)
        span_start = np.maximum(
            np.append(0, self._ends)[starts], self._text_offsets[row]
        )
        next_word_start = np.append(self._starts, len(self._data))[ends]
        return (
            span_start - row,
            np.minimum(next_word_start, self._text_offsets[row + 1] - 1) - span_start,
        )

    def _hash_words(self) -> np.ndarray:
        """Hash words by length and first and last 8 bytes. A collision only costs a comparison."""
        uint64_view = np.ndarray(
            len(self._data) - _OCTET + 1, "<u8", self._data, strides=(1,)
        )
        lengths = self._ends - self._starts
        excess_bits = (8 * np.maximum(_OCTET - lengths, 0)).view(np.uint64)
        prefixes = uint64_view[self._starts] << excess_bits
        suffixes = (
            uint64_view[np.maximum(self._starts, self._ends - _OCTET)] << excess_bits
        )
        return hashing.combine(prefixes + lengths.view(np.uint64), suffixes)
