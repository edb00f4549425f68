"""Split batches of texts into words: maximal runs of bytes other than ASCII whitespace.

To split on punctuation as well, normalize the texts first.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm import ragged

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


class TokenizedTexts(NamedTuple):
    """Words encoded as indices into the batch's ``vocabulary``, with per-text ``offsets``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def mark_word_starts(space_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of every word, given a whitespace mask."""
    after_boundary = np.append(True, space_mask)
    after_boundary[offsets] = True
    return after_boundary[:-1] & ~space_mask


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    counts = np.add.reduceat(np.append(mask, False), offsets, dtype=np.int32)[:-1]
    return np.where(np.diff(offsets) > 0, counts, 0).astype(np.int64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Split each text into words, lowercasing ASCII letters."""
    space_mask = is_space(data)
    start_mask = mark_word_starts(space_mask, offsets)
    word_bytes = data[~space_mask]
    word_bytes |= is_between(word_bytes, "A", "Z").view(np.uint8) << 5
    word_offsets = np.append(np.flatnonzero(start_mask[~space_mask]), len(word_bytes))
    encoded = ragged.to_binary(word_bytes, word_offsets).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64),
        ragged.lengths_to_offsets(count_true_per_row(start_mask, offsets)),
        encoded.dictionary,
    )


def normalize_and_concat(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Normalize and concatenate the texts, returning the bytes and per-text offsets.

    ASCII letters are lowercased, and non-alphanumeric ASCII is replaced with spaces. A space is
    also appended to each text as a separator, so no word spans two texts.
    """
    data, offsets = ragged.from_binary(texts)
    joined = (
        np.insert(data, offsets[1:], ord(" ")).tobytes().translate(_NORMALIZATION_TABLE)
    )
    return joined, offsets + np.arange(len(offsets))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair of 31-bit codes a zero-based id, in order of first appearance."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
