"""Extract quality model features from each line and its adjacent lines."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm import ragged, words

# The fraction of bytes in each class is a feature. Unlisted bytes form an additional symbol class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_NUM_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, c in enumerate(_BYTE_CLASSES, 1) if byte in c), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_LINE_FEATURES = _NUM_CLASSES + 7

NUM_FEATURES = 3 * _NUM_LINE_FEATURES


class LineFeatures(NamedTuple):
    """Per-line feature vectors and byte lengths, with ``offsets`` marking document boundaries."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute per-line features. Appends a newline to each text, so an empty text has one line."""
    data, text_offsets = ragged.from_binary(texts)
    data = np.insert(data, text_offsets[1:], ord("\n"))
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    lengths = np.diff(line_offsets)
    offsets = np.searchsorted(line_offsets, text_offsets + np.arange(len(text_offsets)))

    classes = _BYTE_TO_CLASS[data]
    byte_ratios = [
        words.count_true_per_row(classes == c, line_offsets) / lengths
        for c in range(_NUM_CLASSES)
    ]

    codes, word_offsets, vocabulary = words.split_words(data, line_offsets)
    word_lengths = np.diff(ragged.from_binary(vocabulary)[1])[codes]
    text_indices = ragged.row_indices(word_offsets[offsets])
    prev_codes = np.where(
        ragged.run_start_mask(text_indices), len(vocabulary), np.roll(codes, 1)
    )
    text_bigram_codes = words.factorize_pairs(
        text_indices, words.factorize_pairs(prev_codes, codes)
    )
    word_masks = (
        word_lengths <= 3,
        word_lengths >= 12,
        codes == prev_codes,
        ~ragged.run_start_mask(np.maximum.accumulate(text_bigram_codes)),
    )
    word_counts = np.maximum(np.diff(word_offsets), 1)
    word_ratios = [
        words.count_true_per_row(mask, word_offsets) / word_counts
        for mask in word_masks
    ]

    # Ratios are more informative on longer lines, and the square root amplifies rare symbols.
    length_weights = np.log(lengths) / 4
    scaled_ratios = np.sqrt(byte_ratios + word_ratios) * length_weights
    ends_sentence = (lengths > 1) & (data[line_offsets[1:] - 2] == ord("."))
    features = np.column_stack(
        [*scaled_ratios, length_weights, ends_sentence, np.ones(len(lengths))]
    )
    return LineFeatures(features.astype(np.float32), lengths, offsets)


def add_neighbour_features(lines: LineFeatures) -> np.ndarray:
    """Append the previous and next lines' features, zero-padded at document boundaries."""
    prev_features = np.roll(lines.features, 1, axis=0)
    next_features = np.roll(lines.features, -1, axis=0)
    prev_features[lines.offsets[:-1]] = 0
    next_features[lines.offsets[1:] - 1] = 0
    return np.hstack([lines.features, prev_features, next_features])
