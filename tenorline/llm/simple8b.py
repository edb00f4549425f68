"""Simple-8b integer codec, based on Anh and Moffat, "Index compression using 64-bit words" (2010).

The top four bits of a word are its selector, which determines how many IDs are packed into the
60-bit payload. Selector 0 is an escape: it holds only the top four bits of the ID in the next word.
No word spans two blocks of ``BLOCK_IDS`` IDs, so decoding can start at any block.
"""

import numpy as np

from tenorline.llm import ragged

BLOCK_IDS = 1024

# IDs per word and bits per ID, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE, _SINGLE = 0, 15
_PAYLOAD_MASK = (1 << 60) - 1
_BARRIER = 255


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``ids``, returning the packed words and the word offsets of the blocks."""
    positions, selectors = _greedy_words(ids)
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = positions[word_idx]
        packed = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            packed |= ids[slot:][starts].astype(np.uint64) << slot * BITS[selector]
        words[word_idx] |= packed & _PAYLOAD_MASK

    single_idx = np.flatnonzero(selectors == _SINGLE)
    top_bits = ids[positions[single_idx]].astype(np.uint64) >> 60
    escape_idx = single_idx[top_bits > 0]
    words = np.insert(words, escape_idx, top_bits[top_bits > 0])
    positions = np.insert(positions, escape_idx, positions[escape_idx])
    return words, np.searchsorted(
        positions, np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    )


def decode(words: np.ndarray, id_type: np.dtype | str = "<u8") -> np.ndarray:
    """Decode the IDs from the words of one or more complete blocks."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = ragged.lengths_to_offsets(COUNTS[selectors])
    ids = np.empty(offsets[-1], id_type)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = offsets[word_idx]
        packed = words[word_idx]
        bit_width = BITS[selector]
        for slot in range(COUNTS[selector]):
            ids[slot:][starts] = packed >> slot * bit_width & (1 << bit_width) - 1
    escape_idx = np.flatnonzero(selectors == _ESCAPE)
    ids[offsets[escape_idx]] |= (words[escape_idx] << 60).astype(id_type)
    return ids


def _greedy_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index in ``ids`` and its selector, using greedy packing."""
    selectors = _best_selectors(ids)
    is_word_start = np.zeros(len(selectors), bool)
    # Advance all blocks in lockstep, one word at a time, until each reaches its end-of-block sentinel.
    cursors = np.arange(0, len(selectors), BLOCK_IDS + 1)
    while (steps := COUNTS[selectors[cursors]]).any():
        is_word_start[cursors] = steps > 0
        cursors += steps
    word_starts = np.flatnonzero(is_word_start)
    return word_starts - word_starts // (BLOCK_IDS + 1), selectors[word_starts]


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each ID, with a zero-count one after each block."""
    # Float conversion only rounds IDs above 2^53, which need their own word anyway.
    bit_widths = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    block_ends = np.append(np.arange(BLOCK_IDS, len(ids), BLOCK_IDS), len(ids))
    bit_widths = np.insert(bit_widths, block_ends, _BARRIER)
    selectors = np.full(len(bit_widths), _SINGLE, np.uint8)
    selectors[bit_widths == _BARRIER] = _ESCAPE
    max_widths = bit_widths.copy()
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        for lookahead in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths[:-lookahead],
                bit_widths[lookahead:],
                out=max_widths[:-lookahead],
            )
        fits = max_widths <= BITS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors
